"""Keep one row per key by a total order, without a per-key window.

``latest_by_key`` picks, per key, the row that is greatest in a given column order
(NULL losing) using ``max`` of a struct. ``max`` combines map-side, so a hot key is
reduced inside every input task before the shuffle instead of being gathered into
one task as a ``row_number()`` window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task reduces, about; they take some 100 MB there.
ROWS_PER_TASK = 400_000


def by_key(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Deal the ``rows`` rows of ``df`` out by ``keys``, so that they can be reduced where they are.

    For rows that are mostly one to a key, where combining them before the shuffle only costs a sort.
    The tasks grow in number with the rows, not in size."""
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), *keys)


def latest_by_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys group together): the row that is
    greatest on ``order`` compared left to right, NULL losing. Rows still tied are
    compared on their remaining columns, so the choice is fully determined.
    Output keeps ``df``'s columns and order."""
    rest = [c for c in df.columns if c not in keys]
    first = [c for c in dict.fromkeys(order) if c in rest] if all(isinstance(c, str) for c in order) else []
    named = [] if first else [(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)]
    # a column travels once: the order's own columns lead, the others follow
    packed = F.struct(*named, *first, *[c for c in rest if c not in first])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return reduced.select(*[F.col(k) for k in keys],
                          *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)
