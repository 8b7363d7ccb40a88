"""pitwall: an incremental, layered motor-racing results pipeline on Spark.

Raw race payloads (nested JSON) and circuit track-type lookup files (CSV) are
ingested incrementally, flattened into typed bronze tables, resolved to the
latest row per key (dimensions and a result fact), checked, and aggregated into
driver, team and circuit summaries. Every step is a DataFrame transformation so
Catalyst plans it and the same code runs on a laptop or a large cluster.

Layout:
    functions  -- column expressions (strict integer and date parsing, text checks)
    sources    -- table readers, landed-file readers, fetch requests and landing
    operators  -- batch DataFrame -> DataFrame transformations
    streaming  -- checkpointed incremental ingest, fan-out and merges
    plans      -- end-to-end jobs: one function per named job taking (spark, root)
"""

__version__ = "0.1.0"
