"""Small hand-made inputs with known answers, and multi-bucket runs of the distributed plans.

The game events, numbers and edge cases below are made up for the tests; the
expected values follow from the definitions of the operators.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamloom.operators import lateness as L
from streamloom.operators import projections as X
from streamloom.operators.joins import as_of_rule_join, interval_join, window_join
from streamloom.operators.windows import busiest_window, count_trigger, count_where, global_count_window, windowed
from streamloom.plans.prefix import Running, running
from streamloom.plans.sessions import sessions
from tests.conftest import assert_same

T0 = dt.datetime(2031, 5, 6)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ms(m: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m)


REG, ON = "PlayerRegistered", "PlayerOnline"
GAME = [(1, 0, "ivo", REG), (2, 1, "pia", REG), (3, 1, "ivo", ON), (4, 4, "lena", REG), (5, 5, "pia", ON), (6, 5, "omar", REG),
        (7, 5, "finn", REG), (8, 9, "lena", ON), (9, 10, "zoe", REG), (10, 13, "omar", ON), (11, 14, "jun", REG)]


@pytest.fixture(scope="module")
def game(spark):
    rows = [(i, at(s), at(s), n, t) for i, s, n, t in GAME]
    return spark.createDataFrame(rows, "event_id long, ts timestamp, arrival_ts timestamp, nickname string, "
                                       "event_type string")


def regs():
    return count_where(F.col("event_type") == "PlayerRegistered")


def by_start(df, col):
    return [(int((r["window_start"] - T0).total_seconds()), r[col]) for r in df.orderBy("window_start").collect()]


def test_tumbling_three_seconds(game):
    out = windowed(game, "ts", "3 seconds", aggs={"registrations": regs()})
    assert by_start(out, "registrations") == [(0, 2), (3, 3), (9, 1), (12, 1)]


def test_tumbling_by_type(game):
    out = windowed(game, "ts", "3 seconds", keys=["event_type"])
    got = {(r["event_type"], int((r["window_start"] - T0).total_seconds())): r["events"] for r in out.collect()}
    assert [got[("PlayerRegistered", s)] for s in (0, 3, 9, 12)] == [2, 3, 1, 1]
    assert ("PlayerRegistered", 6) not in got
    assert [got[("PlayerOnline", s)] for s in (0, 3, 9, 12)] == [1, 1, 1, 1]


def test_sliding(game):
    out = windowed(game, "ts", "3 seconds", "1 second", aggs={"registrations": regs()})
    got = [c for s, c in by_start(out, "registrations") if s >= 0]
    assert got == [2, 1, 1, 3, 3, 2, 0, 1, 1, 1, 0, 1, 1, 1]


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 2])
def test_sessions_not_keyed(game, rows_per_bucket):
    out = sessions(game, "ts", "1 second", counts={"registrations": F.col("event_type") == "PlayerRegistered"},
                   bucket="3 seconds", rows_per_bucket=rows_per_bucket)
    got = sorted((int((r[0] - T0).total_seconds()), int((r[1] - T0).total_seconds()), r[2]) for r in out.collect())
    assert got == [(0, 2, 2), (4, 6, 3), (9, 11, 1), (13, 15, 1)]


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 3])
def test_global_count_window(game, rows_per_bucket):
    out = global_count_window(game, 10, ["arrival_ts", "event_id"],
                              {"registrations": F.col("event_type") == "PlayerRegistered"},
                              rows_per_bucket=rows_per_bucket)
    assert [tuple(r) for r in out.collect()] == [(1, 10, 6, 10)]


def test_busiest_window(game):
    reg = game.where(F.col("event_type") == "PlayerRegistered")
    out = busiest_window(reg, "ts", "2 seconds", "1 second")
    assert by_start(out, "registrations") == [(4, 3)]


def test_wrapping_multiply(spark):
    df = spark.createDataFrame([(1,), (-3,), (2**62,), (2**63 - 1,), (-(2**63),)], "n long")
    got = [r[0] for r in df.select(X.wrapping_multiply("n", 10)).collect()]
    want = [((v * 10 + 2**63) % 2**64) - 2**63 for v in (1, -3, 2**62, 2**63 - 1, -(2**63))]
    assert got == want


def test_units_of(spark):
    df = spark.createDataFrame([("lamp", 2), ("rug", 1), ("none", 0), ("neg", -1), ("null", None)],
                               "sku string, quantity int")
    assert [r.sku for r in X.units_of(df).orderBy("sku", "unit").collect()] == ["lamp", "lamp", "rug"]


def test_window_join_edges(spark):
    left = spark.createDataFrame([("k", 1, ms(1000)), ("k", 2, ms(5000))], "key string, lid int, lts timestamp")
    right = spark.createDataFrame([("k", 1, ms(4999)), ("k", 2, ms(5000))], "key string, rid int, rts timestamp")
    out = window_join(left, right, "key", "5 seconds", "lts", "rts")
    assert sorted((r.lid, r.rid) for r in out.collect()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("inclusive,want", [(False, [3001, 6999]), (True, [3000, 3001, 6999, 7000])])
def test_interval_join_bounds(spark, inclusive, want):
    left = spark.createDataFrame([("k", ms(5000))], "key string, lts timestamp")
    right = spark.createDataFrame([("k", ms(m)) for m in (3000, 3001, 6999, 7000)] + [(None, ms(5000))],
                                  "key string, rts timestamp")
    out = interval_join(left, right, "key", "-2 seconds", "2 seconds", "lts", "rts",
                        lower_inclusive=inclusive, upper_inclusive=inclusive)
    assert sorted(int(r.rts.timestamp() * 1000) for r in out.collect()) == want


def test_rule_join_edges(spark):
    adds = spark.createDataFrame([(1, ms(1000), 1), (2, ms(3000), 2), (3, ms(4000), 3)],
                                 "event_id long, ts timestamp, quantity int")
    rules = spark.createDataFrame([(1, ms(2000), 2)], "rule_id long, effective_ts timestamp, threshold int")
    out = as_of_rule_join(adds, rules, bucket="1 second")
    out = out.withColumn("threshold", F.coalesce("threshold", F.lit(0))).where(F.col("quantity") > F.col("threshold"))
    assert sorted((r.event_id, r.threshold) for r in out.collect()) == [(1, 0), (3, 2)]


def test_rule_join_ties_take_larger_id(spark):
    adds = spark.createDataFrame([(1, ms(5000), 4)], "event_id long, ts timestamp, quantity int")
    rules = spark.createDataFrame([(1, ms(2000), 9), (2, ms(2000), 1), (3, ms(9000), 7)],
                                  "rule_id long, effective_ts timestamp, threshold int")
    out = as_of_rule_join(adds, rules, bucket="1 second").collect()
    assert [(r.rule_id, r.threshold) for r in out] == [(2, 1)]


def test_cart_ratio(spark):
    from streamloom.jobs.carts import ratio_over

    df = spark.createDataFrame([("cart", 1, ms(1)), ("cart", 2, ms(2)), ("view", 3, ms(3)), ("cart", 4, ms(4))],
                               "source string, event_id long, ts timestamp")
    out = ratio_over(df, ["ts", "event_id"], rows_per_bucket=1)
    assert [round(r.cart_pct, 2) for r in out.orderBy("ts").collect()] == [100.0, 100.0, 66.67, 75.0]


def _user_rows(spark, types_quantities, step_minutes=1.0):
    rows = [(i + 1, "u", t, q, at(i * 60 * step_minutes), f"s{i}") for i, (t, q) in enumerate(types_quantities)]
    return spark.createDataFrame(rows, "event_id long, user_id string, event_type string, quantity int, "
                                       "ts timestamp, sku string")


def test_route_null_goes_main(spark):
    df = spark.createDataFrame([("Alice",), ("Bob",), (None,)], "user_id string")
    out = X.route(df, F.col("user_id") == "Alice").collect()
    assert {(r.user_id, r.route) for r in out} == {("Alice", "side"), ("Bob", "main"), (None, "main")}


@pytest.mark.parametrize("purge,want", [(False, [5, 10]), (True, [5, 5])])
def test_count_triggers(spark, purge, want):
    rows = [(i, ms(1000 + i), 1) for i in range(12)]
    df = spark.createDataFrame(rows, "event_id long, arrival_ts timestamp, quantity int")
    out = count_trigger(df, "arrival_ts", "1 minute", 5, ["arrival_ts", "event_id"], purge=purge,
                        value=F.col("quantity").cast("long"), rows_per_bucket=3)
    assert [r.events for r in out.orderBy("firing").collect()] == want


def test_lateness_model(spark):
    order = [1000, 5000, 2000, 2100, 3100, 20000]
    rows = [(i, ms(m), ms(100 * i)) for i, m in enumerate(order)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp, arrival_ts timestamp")
    per = L.late_rows_per_window(df, "500 milliseconds", "3 seconds", rows_per_bucket=2)
    got = {int(r.window_start.timestamp() * 1000): (r.kept, r.dropped) for r in per.collect()}
    assert got == {0: (1, 2), 3000: (2, 0), 18000: (1, 0)}


def test_java_hash_partition(spark):
    from streamloom.functions.hashing import hash_partition

    df = spark.createDataFrame([("Bob",), ("Alice",), (None,)], "u string")
    assert [r[0] for r in df.select(hash_partition("u", 8)).collect()] == [66965 % 8, 63350368 % 8, 0]


# Multi-bucket runs of the prefix scan over real tables: the same answers with tiny buckets.


def test_watermark_trace_many_buckets(spark, sf):
    from streamloom.jobs.carts import WATERMARK_TRACE_SQL
    from streamloom.sources.tables import read_table

    carts = read_table(spark, sf, "cart_events").select("event_id", "arrival_ts", "ts")
    out = L.watermark_trace(carts, "30 seconds", rows_per_bucket=50).select(
        "event_id", "arrival_ts", "ts", "watermark_before", "behind_ms", "late")
    assert_same(out, sf, WATERMARK_TRACE_SQL)


def test_sessions_many_buckets(spark, sf):
    from streamloom.jobs.games import REGISTRATIONS_SESSION_SQL
    from streamloom.sources.tables import read_table

    ev = read_table(spark, sf, "server_events")
    out = sessions(ev, "ts", "1 minute", counts={"events": None,
                                                  "registrations": F.col("event_type") == "PlayerRegistered"},
                   bucket="10 minutes", rows_per_bucket=100)
    assert_same(out, sf, REGISTRATIONS_SESSION_SQL)


def test_running_helper_exclusive_max(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 3, 9, 1, 9, 2])], "i long, v long")
    out = running(df, ["i"], [Running("m", F.col("v"), how="max", include_current=False)], rows_per_bucket=2)
    assert [r.m for r in out.orderBy("i").collect()] == [None, 5, 5, 9, 9, 9]


def test_odd_timestamp_does_not_stretch_buckets(spark):
    from streamloom.plans.prefix import BUCKET, _bucket_by, cut_points

    df = spark.range(10_000).select((F.lit(1_700_000_000_000_000) + F.col("id")).alias("t")).union(
        spark.createDataFrame([(0,), (None,)], "t long"))
    cuts = cut_points(df, F.col("t"), 500)
    sizes = {r[BUCKET]: r["count"] for r in _bucket_by(df, F.col("t"), cuts).groupBy(BUCKET).count().collect()}
    assert sizes.pop(None) == 1 and len(sizes) >= 15 and max(sizes.values()) <= 1500
    out = running(df, ["t"], [Running("n", F.lit(1).cast("long"))], rows_per_bucket=500)
    assert [r.n for r in out.orderBy("t").collect()] == list(range(1, 10_003))


def test_inline_sources(spark):
    from streamloom.sources.inline import from_rows, sequence

    assert [r.n for r in sequence(spark, 1, 5).collect()] == [1, 2, 3, 4, 5]
    assert from_rows(spark, [(1, "a")], "k long, v string").collect()[0].v == "a"


class _MarkerResource:
    """Writes a marker file on setup and on teardown (a stand-in for a held connection)."""

    folder = None

    def __init__(self):
        import uuid

        self.name = uuid.uuid4().hex

    def setup(self):
        open(f"{self.folder}/open-{self.name}", "w").close()

    def teardown(self):
        open(f"{self.folder}/close-{self.name}", "w").close()


def test_lifecycle_once_per_task(spark, tmp_path):
    import os

    from streamloom.operators.udfs import map_with_lifecycle, tenfold_frame

    class Marker(_MarkerResource):
        folder = str(tmp_path)

    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("n"))
    out = map_with_lifecycle(df, tenfold_frame, "n long, tenfold long", Marker)
    assert sorted(r.tenfold for r in out.collect()) == [10 * i for i in range(1000)]
    names = os.listdir(tmp_path)
    assert sum(n.startswith("open-") for n in names) == 4 == sum(n.startswith("close-") for n in names)


def test_lifecycle_teardown_on_failure(spark, tmp_path):
    import os

    from streamloom.operators.udfs import map_with_lifecycle

    class Marker(_MarkerResource):
        folder = str(tmp_path)

    def fail(batch):
        raise RuntimeError("made-up failure for the test")

    df = spark.range(0, 10, numPartitions=1).select(F.col("id").alias("n"))
    with pytest.raises(Exception):
        map_with_lifecycle(df, fail, "n long", Marker).collect()
    names = os.listdir(tmp_path)
    assert sum(n.startswith("open-") for n in names) == sum(n.startswith("close-") for n in names) >= 1
