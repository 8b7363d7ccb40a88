"""Property tests over small generated inputs (all values made up by the generator)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.operators import curated, flatten, summaries
from pitwall.operators.latest import enrich_latest, latest_by_key
from tests.builders import payload, raw_df, result

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5), st.integers(0, 3), st.integers(0, 99)),
    min_size=1, max_size=30)


@SETTINGS
@given(rows=rows_strategy, seed=st.integers(0, 1000))
def test_latest_by_key_idempotent_and_order_free(spark, rows, seed):
    df = spark.createDataFrame(rows, "k string, o1 int, o2 int, v int")
    once = latest_by_key(df, ["k"], ["o1", "o2"], ["v"])
    twice = latest_by_key(once, ["k"], ["o1", "o2"], ["v"])
    shuffled = latest_by_key(df.orderBy(F.rand(seed)).repartition(3), ["k"], ["o1", "o2"], ["v"])
    a, b, c = (sorted(x.collect(), key=str) for x in (once, twice, shuffled))
    assert a == b == c
    assert len(a) == len({r[0] for r in rows})
    best = {}
    for k, o1, o2, v in rows:
        best[k] = max(best.get(k, (o1, o2, v)), (o1, o2, v))
    assert {r.k: (r.o1, r.o2, r.v) for r in a} == best


@SETTINGS
@given(base=st.lists(st.sampled_from(["x", "y", "z", None]), min_size=0, max_size=12),
       lookup=st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(0, 4), st.sampled_from(["p", "q"])),
                       max_size=10))
def test_enrich_latest_preserves_rows(spark, base, lookup):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(base)], "k string, i int")
    lk = spark.createDataFrame(lookup, "k string, t int, val string")
    out = enrich_latest(df, lk, "k", ["t"], ["val"], tie_break=["val"])
    assert out.count() == len(base)
    assert sorted(r.i for r in out.collect()) == list(range(len(base)))


@SETTINGS
@given(races=st.lists(st.lists(st.tuples(st.sampled_from(["d1", "d2", "d3", "d4"]), st.sampled_from(["t1", "t2"]),
                                         st.sampled_from(["1", "2", "3", "7", "NC"]),
                                         st.sampled_from([0.0, 1.0, 12.5, 25.0, None])),
                               min_size=1, max_size=4, unique_by=lambda x: x[0]),
                      min_size=1, max_size=4))
def test_team_points_equal_driver_points_without_null_ids(spark, races):
    rows = [payload(i, 2024, f"r{i}", f"2024-03-{i + 1:02d}", "alpha", "1:00",
                    [result(d, d.upper(), t, p, pts) for d, t, p, pts in res]) for i, res in enumerate(races)]
    raw = raw_df(spark, rows)
    fact = curated.fact_results(flatten.race_results(raw))
    teams = curated.dim_teams(flatten.race_teams(raw))
    drivers = curated.dim_drivers(flatten.race_drivers(raw))
    recon = summaries.points_reconciliation(summaries.team_summary(fact, teams),
                                            summaries.driver_summary(fact, drivers, teams))
    assert all(r.matches for r in recon.collect())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(order=st.permutations(list(range(6))), cut=st.integers(1, 5), replay=st.integers(0, 5))
def test_bucketed_merge_equals_batch_fact(spark, order, cut, replay):
    import datetime as dt
    import tempfile

    from pitwall.streaming.merge import merge_batch, read_merged
    from tests.builders import UTC

    base = dt.datetime(2024, 6, 1, tzinfo=UTC)
    loads = [payload(i, 2024, f"r{i % 3}", f"2024-03-{i % 3 + 1:02d}", "alpha", "1:00",
                     [result("ana", "Ana", "red", str(1 + i % 4), float(i)), result("ben", "Ben", "red", "5", 1.0)],
                     load_time=base + dt.timedelta(minutes=7 * i)) for i in range(6)]
    arrival = [loads[i] for i in order]
    batches = [arrival[:cut], arrival[cut:], [arrival[replay]]]
    schema = flatten.race_results(raw_df(spark, [])).schema
    path = tempfile.mkdtemp(prefix="pitwall-prop-merge-") + "/fact"
    for batch_id, rows in enumerate(b for b in batches if b):
        merge_batch(spark, flatten.race_results(raw_df(spark, rows)), batch_id, path,
                    ["race_id", "driver_id"], curated.FACT_ORDER, schema, buckets=4)
    merged = read_merged(spark, path, schema).withColumnRenamed("load_date_time", "refreshed_at").select(
        *curated.FACT_COLUMNS)
    expected = curated.fact_results(flatten.race_results(raw_df(spark, loads)))
    assert sorted(merged.collect()) == sorted(expected.collect())
