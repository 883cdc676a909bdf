"""Readers, writers, catalog registration, landed-file loading and file listing."""
