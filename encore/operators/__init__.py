"""General operators over DataFrames: joins that survive skew, keyed dedup, global
row indexes, data-quality rules, table changes and history, layout and statistics."""
