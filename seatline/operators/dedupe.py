"""Newest version per key: the change-log reduction every staged table starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order``, remaining columns breaking ties.

    Implemented as a grouped ``max`` over a struct whose leading fields are the
    ordering, so Spark aggregates partially before the shuffle (map-side combine):
    replays and duplicate deliveries collapse in the task that read them, and only
    one candidate per key and partition crosses the network. A NULL ordering field
    ranks lowest, as struct comparison puts NULL first.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(n) for c, n in zip(order_cols, order_names)],
        *[F.col(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
