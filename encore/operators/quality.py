"""Named row rules: drop rows that break them, or keep them and count the breaks.

A rule is a boolean Column or SQL expression text; a NULL result counts as broken. Counting uses one
aggregation (``count_if`` per rule), or ``observe`` when the rows are written anyway,
so checking rules never needs a second pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


Rule = Column | str


def holds(rule: Rule) -> Column:
    """True only when the rule is true (NULL is a break)."""
    return F.coalesce(F.expr(rule) if isinstance(rule, str) else rule, F.lit(False))


def expect_or_drop(df: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Rows that pass every rule."""
    if not rules:
        return df
    return df.where(reduce(lambda a, b: a & b, [holds(r) for r in rules.values()]))


def observe_rules(df: DataFrame, rules: dict[str, Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule failure counts (and the row count) that fill in when ``df`` is
    next consumed by an action; the rows themselves are unchanged."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(~holds(r)).alias(f"failed_{k}") for k, r in rules.items()]
    return df.observe(obs, *metrics), obs


def rule_counts(df: DataFrame, rules: dict[str, Rule], dataset: str) -> DataFrame:
    """(dataset, rule, passed, failed) for each rule over every row of ``df``."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(~holds(r)).alias(f"_f{i}") for i, r in enumerate(rules.values())])
    parts = [agg.select(F.lit(dataset).alias("dataset"), F.lit(k).alias("rule"),
                        (F.col("_rows") - F.col(f"_f{i}")).alias("passed"),
                        F.col(f"_f{i}").alias("failed"))
             for i, k in enumerate(rules)]
    return reduce(DataFrame.unionByName, parts)
