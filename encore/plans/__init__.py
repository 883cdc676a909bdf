"""The subscriber workloads: analyst queries, star schema, features, models and views."""
