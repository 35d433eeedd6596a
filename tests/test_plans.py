"""Plan checks: native jobs keep Python out of the plan, filters reach the scan, keyed scans stay partitioned."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from streamloom.jobs import carts as C
from streamloom.jobs import games as G
from streamloom.jobs import numbers as N


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


NATIVE = [G.registrations_tumbling, G.registrations_sliding, G.events_tumbling_by_type, G.player_sessions,
          G.game_durations, G.matchmaking_wait, G.active_players_per_window, G.server_entity_ids,
          G.event_time_millis, C.quantity_alerts, C.dynamic_threshold_alerts, C.cart_catalog_window_join,
          C.cart_catalog_interval_join, C.running_cart_count, C.high_quantity_count, C.running_type_counts,
          C.bounded_cart_history, C.ttl_cart_history, C.explode_cart_quantity, C.cart_event_time_count,
          C.watermark_trace, C.late_rows_per_window, C.lateness_quantiles, C.user_activity_sessions,
          C.top_skus_per_day, C.user_hash_codes, N.number_doubled, N.parity_running_sum, N.flatmap_range,
          N.source_stats_mergeable]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_no_python_in_native_jobs(spark, sf, job):
    plan = plan_of(job(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [C.running_cart_count, C.high_quantity_count, C.running_type_counts,
                                 C.user_activity_sessions, G.player_sessions, C.top_skus_per_day])
def test_keyed_jobs_never_gather_on_one_task(spark, sf, job):
    assert "SinglePartition" not in plan_of(job(spark, sf))


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = plan_of(C.quantity_alerts(spark, sf))
    pushed = plan.split("PushedFilters: ")[1].splitlines()[0]
    assert "EqualTo(event_type,AddToShoppingCartEvent)" in pushed and "GreaterThan(quantity,2)" in pushed
    assert "ReadSchema: struct<event_id:bigint,event_type:string,ts:timestamp,user_id:string,sku:string,quantity:int>" in plan
    plan = plan_of(G.game_durations(spark, sf))
    assert "player_ids" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_top_k_limits_before_the_shuffle(spark, sf):
    plan = plan_of(C.top_skus_per_day(spark, sf))
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange")


def test_global_scan_is_bucketed(spark, sf):
    from pyspark.sql import functions as F

    from streamloom.plans.prefix import Running, running
    from streamloom.sources.tables import read_table

    carts = read_table(spark, sf, "cart_events").select("event_id", "arrival_ts", "ts")
    out = running(carts, ["arrival_ts", "event_id"], [Running("m", F.col("ts"), how="max")], rows_per_bucket=1000)
    plan = plan_of(out)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "hashpartitioning(__prefix_bucket" in plan


@pytest.mark.parametrize("job,extra", [(C.ttl_cart_history, "__tb"), (C.bounded_cart_history, "__blk")])
def test_history_windows_hash_on_key_and_bucket(spark, sf, job, extra):
    plan = plan_of(job(spark, sf))
    assert any("hashpartitioning(user_id#" in line and extra in line for line in plan.splitlines())


def test_one_odd_time_leaves_slices_of_a_hot_key_even(spark):
    from streamloom.plans import prefix

    rows = spark.range(20_000).selectExpr("if(id % 4 = 0, 'a', if(id % 4 = 1, concat('k', id), 'b')) as k",
                                          "if(id = 0, -1000000000000, id) as t", "id")
    hot = prefix.hot_keys(rows, ["k"], F.col("t"), 100)
    counts = {(r.k, r[1]): r["count"] for r in prefix.bucket_hot_keys(rows, ["k"], F.col("t"), hot)
              .where(prefix.HOT).groupBy("k", prefix.BUCKET).count().collect()}
    assert {k for k, _ in counts} == {"a", "b"} and len(counts) > 120
    assert max(counts.values()) <= 250
    got = prefix.running(rows, ["t", "id"], [prefix.Running("n", F.lit(1))], keys=["k"], rows_per_bucket=100)
    want = prefix.running(rows, ["t", "id"], [prefix.Running("n", F.lit(1))], keys=["k"])
    assert got.exceptAll(want).isEmpty() and got.count() == 20_000
