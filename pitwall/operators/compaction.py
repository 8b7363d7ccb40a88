"""Which loads of the payload history the current datasets still come from.

The history keeps every poll of every race. Only the newest row of each business key ever
reaches the current results and dimensions, so a load that supplies none of them can be
archived: leaving it out changes no dataset, now or after later loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import curated, flatten

LOAD = ["file_path", "load_date_time"]

# The rows that each count is about: how they come from payloads, their key and what picks the newest.
SUPPLIED = {
    "current_results": (flatten.race_results, ["race_id", "driver_id"], curated.FACT_ORDER),
    "current_drivers": (flatten.race_drivers, ["driver_id"], curated.DIM_ORDER),
    "current_teams": (flatten.race_teams, ["team_id"], curated.DIM_ORDER),
    "current_circuits": (flatten.race_circuits, ["circuit_id"], curated.DIM_ORDER[:-1]),
}


def load_usage(raw: DataFrame) -> DataFrame:
    """Per load (file and load time) its stored rows and how many current rows come from it."""
    counts = raw.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("stored_rows"))
    supplied = None
    for name, (rows, keys, order) in SUPPLIED.items():
        one = curated.newest(rows(raw), keys, order).select(
            *LOAD, *[F.lit(int(other == name)).cast("long").alias(other) for other in SUPPLIED])
        supplied = one if supplied is None else supplied.unionByName(one)
    totals = supplied.groupBy(*LOAD).agg(*[F.sum(name).alias(name) for name in SUPPLIED])
    used = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in SUPPLIED]
    # A load without any current row has no totals.
    return counts.join(totals, LOAD, "left").select(*LOAD, "stored_rows", *used,
                                                    F.col("current_results").isNotNull().alias("kept"))


def split_history(raw: DataFrame, usage: DataFrame, compacted: str, archive: str) -> None:
    """Writes the kept loads, identical rows once, and all other loads to two new tables."""
    kept = usage.where("kept").select(*LOAD)
    raw.join(kept, LOAD, "left_semi").distinct().write.parquet(compacted)
    raw.join(kept, LOAD, "left_anti").write.parquet(archive)
