"""Latest row per key (SCD type 1), latest-lookup enrichment and top-k.

``latest_by_key`` is the pipeline's one deduplication primitive. It is written
as ``row_number() == 1`` over a window so Catalyst plans a ``WindowGroupLimit``
on both sides of the shuffle: each map task keeps only its best row per key
before exchanging, so a key that holds a large share of the rows (a race polled
all weekend) does not ship its history to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _desc(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: OrderSpec,
                  tie_break: OrderSpec = ()) -> DataFrame:
    """Keep, per distinct key, the whole row that is greatest under ``order_by``.

    All orderings are descending with NULLs last. NULL keys form one group, as in
    ``GROUP BY``. ``tie_break`` columns extend the order so the winner is deterministic
    even when the business order ties (for example two files loaded in one batch).
    """
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*[_desc(c) for c in (*order_by, *tie_break)])
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def enrich_latest(df: DataFrame, lookup: DataFrame, on: str, order_by: OrderSpec,
                  columns: Sequence[str], tie_break: OrderSpec = ()) -> DataFrame:
    """Left-join ``columns`` of the newest ``lookup`` row per ``on`` key.

    The lookup is reduced to one row per key first, so corrections never multiply
    rows and unmatched rows survive with NULLs. A NULL key never matches.
    Spark picks broadcast or shuffle join from the reduced lookup's measured size.
    """
    current = latest_by_key(lookup.where(F.col(on).isNotNull()), [on], order_by, tie_break)
    return df.join(current.select(on, *columns), on=on, how="left")


def top_k(df: DataFrame, order_by: OrderSpec, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows under ``order_by`` (Column expressions carry their own direction),
    with a 1-based rank. Planned as ``TakeOrderedAndProject``: each task keeps its own
    top ``k`` and only those reach the final merge."""
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    # The window runs over at most k rows that already sit in one partition.
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
