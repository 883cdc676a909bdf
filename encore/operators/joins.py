"""Joins of a fact table with a keyed dimension.

These are plain equi-joins. Adaptive execution broadcasts a side that proves small and splits
the partitions of a hot key by their size, which suits a member with a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, sk: str,
               out: str, default: int = 0) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``fact_key = dim_key`` and add surrogate key
    ``out`` taken from ``dim.sk``, ``default`` when there is no match.

    ``dim_key`` must identify the dimension rows, so each fact row appears once.
    """
    keys = dim.select(F.col(dim_key).alias(fact_key), F.col(sk).alias(out))
    return fact.join(keys, fact_key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(default).cast("bigint")))
