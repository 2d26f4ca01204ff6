"""Next-row and previous-row lookups that stay balanced under hot keys.

A plain ``lead``/``lag`` over ``Window.partitionBy(key)`` sends every row of a
key to one task.  When one session or one account holds a large share of the
data that task becomes the whole job.  Here the window is partitioned by the
key *and* a bucket that is monotone in the sort order (a block of sequence
numbers, an hour of start time).  Rows at a bucket edge take their neighbour
from a small per-bucket summary: the first (or last) row of every bucket,
shifted by one bucket with a window over the summary.  The result equals the
plain window; each task holds one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__nb_bucket"
_EDGE = "__nb_edge"
_NEXT = "__nb_neighbour"


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    names: Sequence[str],
    direction: str = "next",
) -> DataFrame:
    """Add, for each row, ``values`` of the following (or preceding) row.

    ``order`` gives the ascending sort inside each key; ``bucket`` must never
    decrease along that order.  New columns are called ``names`` and are null
    when there is no neighbour.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    fwd = direction == "next"
    shift = F.lead if fwd else F.lag
    d = df.withColumn(_B, bucket)
    w_in = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.select(
        "*",
        shift(F.lit(1)).over(w_in).isNull().alias(_EDGE),
        *[shift(F.col(v)).over(w_in).alias(n) for v, n in zip(values, names)],
    )
    # The summary packs every input column (after the sort key), so both
    # branches read the same columns and share the upstream shuffle stages.
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    edge_row = F.min(packed) if fwd else F.max(packed)
    summary = d.groupBy(*keys, _B).agg(edge_row.alias("__row"))
    w_b = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.select(*keys, _B, shift("__row").over(w_b).alias(_NEXT))
    d = d.join(summary, [*keys, _B], "left")
    out = [
        F.when(F.col(_EDGE), F.col(f"{_NEXT}.v{i}")).otherwise(F.col(n)).alias(n)
        for i, n in enumerate(names)
    ]
    keep = [c for c in df.columns]
    return d.select(*keep, *out)
