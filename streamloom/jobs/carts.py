"""Jobs over shopping-cart events and product views.

Each job takes ``(spark, base_dir)``, reads its tables from ``base_dir`` and
returns the result DataFrame.  ``*_SQL`` constants state the same result in
plain SQL over the stored tables, as an independent check.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom import schemas as S
from streamloom.config import work_dir
from streamloom.functions.hashing import java_string_hash
from streamloom.operators import lateness as L
from streamloom.operators import partitioning as P
from streamloom.operators import projections as X
from streamloom.operators import running as R
from streamloom.operators.joins import as_of_rule_join, interval_join, window_join
from streamloom.operators.overlap import most_alike
from streamloom.operators.windows import count_trigger, count_where, windowed
from streamloom.plans.prefix import Running, running
from streamloom.plans.sessions import sessions
from streamloom.sources.tables import read_table

HISTORY_ITEM = ["event_id", "sku", "quantity"]


def _carts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cart_events")


def _views(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_events")


def _is_add():
    return F.col("event_type") == F.lit(S.CART_ADD)


# ---------------------------------------------------------------- alerts

def quantity_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert for every cart add with quantity above the fixed threshold 2."""
    hits = X.threshold_alerts(_carts(spark, base_dir), 2)
    return hits.select("event_id", "user_id", "sku", "quantity", "ts", X.alert_message(2).alias("message"))


QUANTITY_ALERTS_SQL = """
SELECT event_id, user_id, sku, quantity, make_timestamp(epoch_us(ts)) AS ts,
       'User ' || coalesce(user_id, 'null') || ' attempting to purchase ' || quantity || ' items of '
       || coalesce(sku, 'null') || ' when threshold is 2' AS message
FROM cart_events WHERE event_type = 'AddToShoppingCartEvent' AND quantity > 2
"""


def dynamic_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert on adds whose quantity exceeds the rule in force at the event time (0 before any rule)."""
    adds = _carts(spark, base_dir).where(_is_add() & F.col("quantity").isNotNull())
    rules = read_table(spark, base_dir, "threshold_rules")
    return alerts_against_rules(adds, rules)


def alerts_against_rules(adds: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds joined to the rule in force at their time, kept when the quantity is above it."""
    joined = as_of_rule_join(adds.select("event_id", "user_id", "sku", "quantity", "ts"), rules)
    return (joined.withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(0)))
            .where(F.col("quantity") > F.col("threshold"))
            .select("event_id", "user_id", "sku", "quantity", "ts", "rule_id", "threshold"))


DYNAMIC_THRESHOLD_ALERTS_SQL = """
WITH r AS (
  SELECT rule_id, effective_ts, threshold,
         lead(effective_ts) OVER (ORDER BY effective_ts) AS valid_to
  FROM (SELECT arg_max(rule_id, rule_id) AS rule_id, effective_ts, arg_max(threshold, rule_id) AS threshold
        FROM threshold_rules GROUP BY effective_ts)),
a AS (SELECT * FROM cart_events WHERE event_type = 'AddToShoppingCartEvent' AND quantity IS NOT NULL)
SELECT a.event_id, a.user_id, a.sku, a.quantity, make_timestamp(epoch_us(a.ts)) AS ts, r.rule_id,
       coalesce(r.threshold, 0) AS threshold
FROM a LEFT JOIN r ON a.ts >= r.effective_ts AND (r.valid_to IS NULL OR a.ts < r.valid_to)
WHERE a.quantity > coalesce(r.threshold, 0)
"""


# ---------------------------------------------------------------- joins

def _cart_side(spark, base_dir):
    return _carts(spark, base_dir).select("user_id", F.col("event_id").alias("cart_event_id"),
                                          F.col("ts").alias("cart_ts"), "sku")


def _view_side(spark, base_dir):
    return _views(spark, base_dir).select("user_id", F.col("event_id").alias("view_event_id"),
                                          F.col("ts").alias("view_ts"), "product_id")


def cart_catalog_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart and view pairs of one user in the same 5-minute tumbling window."""
    j = window_join(_cart_side(spark, base_dir), _view_side(spark, base_dir), "user_id", "5 minutes",
                    "cart_ts", "view_ts")
    return j.select("window_start", "window_end", "user_id", "cart_event_id", "view_event_id",
                    "cart_ts", "view_ts", "sku", "product_id")


CART_CATALOG_WINDOW_JOIN_SQL = """
SELECT make_timestamp(c.w * 300000000) AS window_start, make_timestamp((c.w + 1) * 300000000) AS window_end,
       c.user_id, c.event_id AS cart_event_id, v.event_id AS view_event_id,
       make_timestamp(epoch_us(c.ts)) AS cart_ts, make_timestamp(epoch_us(v.ts)) AS view_ts, c.sku, v.product_id
FROM (SELECT *, floor(epoch_us(ts) / 300000000)::BIGINT AS w FROM cart_events) c
JOIN (SELECT *, floor(epoch_us(ts) / 300000000)::BIGINT AS w FROM catalog_events) v
  ON c.user_id = v.user_id AND c.w = v.w
"""


def _interval(spark, base_dir, inclusive: bool) -> DataFrame:
    j = interval_join(_cart_side(spark, base_dir), _view_side(spark, base_dir), "user_id",
                      "-2 minutes", "2 minutes", "cart_ts", "view_ts",
                      lower_inclusive=inclusive, upper_inclusive=inclusive)
    return j.select("user_id", "cart_event_id", "view_event_id", "cart_ts", "view_ts",
                    (F.unix_millis("view_ts") - F.unix_millis("cart_ts")).alias("gap_ms"))


def cart_catalog_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart and view pairs of one user less than 2 minutes apart (bounds exclusive)."""
    return _interval(spark, base_dir, inclusive=False)


def cart_catalog_interval_join_inclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart and view pairs of one user at most 2 minutes apart (bounds inclusive)."""
    return _interval(spark, base_dir, inclusive=True)


_INTERVAL_SQL = """
SELECT c.user_id, c.event_id AS cart_event_id, v.event_id AS view_event_id,
       make_timestamp(epoch_us(c.ts)) AS cart_ts, make_timestamp(epoch_us(v.ts)) AS view_ts,
       (epoch_ms(v.ts) - epoch_ms(c.ts))::BIGINT AS gap_ms
FROM cart_events c JOIN catalog_events v ON c.user_id = v.user_id
 AND epoch_us(v.ts) {lo} epoch_us(c.ts) - 120000000 AND epoch_us(v.ts) {hi} epoch_us(c.ts) + 120000000
"""
CART_CATALOG_INTERVAL_JOIN_SQL = _INTERVAL_SQL.format(lo=">", hi="<")
CART_CATALOG_INTERVAL_JOIN_INCLUSIVE_SQL = _INTERVAL_SQL.format(lo=">=", hi="<=")


def _activity(spark, base_dir) -> DataFrame:
    carts = _carts(spark, base_dir).select("event_id", "event_type", "ts", "arrival_ts", "user_id",
                                           F.col("sku").alias("product"), "quantity")
    views = _views(spark, base_dir).select("event_id", "event_type", "ts", "arrival_ts", "user_id",
                                           F.col("product_id").alias("product"),
                                           F.lit(None).cast("int").alias("quantity"))
    return X.tagged_union({"cart": carts, "view": views})


def activity_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart events and product views as one activity stream, every row kept."""
    return _activity(spark, base_dir).select("source", "event_id", "event_type", "ts", "arrival_ts",
                                             "user_id", "product", "quantity")


ACTIVITY_UNION_SQL = """
SELECT 'cart' AS source, event_id, event_type, make_timestamp(epoch_us(ts)) AS ts,
       make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, user_id, sku AS product, quantity FROM cart_events
UNION ALL
SELECT 'view', event_id, event_type, make_timestamp(epoch_us(ts)), make_timestamp(epoch_us(arrival_ts)),
       user_id, product_id, NULL FROM catalog_events
"""


def cart_catalog_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every cart or view event, the share of cart events among all events so far."""
    merged = _activity(spark, base_dir).select(
        "source", "event_id", "ts", F.when(F.col("source") == "cart", 0).otherwise(1).alias("__rank"))
    return ratio_over(merged, ["ts", "__rank", "event_id"]).select(
        "source", "event_id", "ts", "carts", "views", "cart_pct")


def ratio_over(merged: DataFrame, order, **prefix_kw) -> DataFrame:
    """Running cart and view totals and the cart percentage over ``order`` (a global prefix scan)."""
    is_cart = F.when(F.col("source") == "cart", 1).otherwise(0).cast("long")
    out = running(merged, order, [Running("carts", is_cart), Running("views", 1 - is_cart)], **prefix_kw)
    return out.withColumn("cart_pct", F.lit(100.0) * F.col("carts") / (F.col("carts") + F.col("views")))


CART_CATALOG_RATIO_SQL = """
WITH m AS (
  SELECT 'cart' AS source, event_id, ts, 0 AS rk FROM cart_events
  UNION ALL SELECT 'view', event_id, ts, 1 FROM catalog_events),
r AS (
  SELECT source, event_id, ts,
    sum(CASE WHEN source = 'cart' THEN 1 ELSE 0 END) OVER w AS carts,
    sum(CASE WHEN source = 'view' THEN 1 ELSE 0 END) OVER w AS views
  FROM m WINDOW w AS (ORDER BY ts, rk, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT source, event_id, make_timestamp(epoch_us(ts)) AS ts, carts::BIGINT AS carts, views::BIGINT AS views,
       100.0 * carts / (carts + views) AS cart_pct
FROM r
"""


def route_user_side_output(spark: SparkSession, base_dir: str, side_user: str = "usr_ab59eac7e6c6") -> DataFrame:
    """Route one user's cart events to a side output and the rest to the main output.

    Each route is written to its own folder (``route=side``, ``route=main``);
    the rows are returned as read back from both folders.
    """
    carts = _carts(spark, base_dir).select("event_id", "event_type", "ts", "user_id", "sku", "quantity")
    routed = X.route(carts, F.col("user_id") == F.lit(side_user))
    out = work_dir(spark, "route_user_side_output")
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    back = spark.read.parquet(out)
    return back.select(F.col("route").cast("string"), "event_id", "event_type", "ts", "user_id", "sku", "quantity")


ROUTE_USER_SIDE_OUTPUT_SQL = """
SELECT CASE WHEN user_id = 'usr_ab59eac7e6c6' THEN 'side' ELSE 'main' END AS route, event_id, event_type,
       make_timestamp(epoch_us(ts)) AS ts, user_id, sku, quantity FROM cart_events
"""


# ---------------------------------------------------------------- running state

def running_cart_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cart event, the user's number of cart events so far."""
    src = _carts(spark, base_dir).select("event_id", "user_id", "ts")
    return R.running_count(src, "user_id")


RUNNING_CART_COUNT_SQL = """
SELECT event_id, user_id, make_timestamp(epoch_us(ts)) AS ts,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS running_count
FROM cart_events WHERE user_id IS NOT NULL
"""


def high_quantity_count(spark: SparkSession, base_dir: str, threshold: int = 5) -> DataFrame:
    """Per cart add with quantity above 5, the user's running count of such adds."""
    src = (_carts(spark, base_dir).where(_is_add() & (F.col("quantity") > threshold))
           .select("event_id", "user_id", "ts"))
    return R.running_count(src, "user_id", "high_count")


HIGH_QUANTITY_COUNT_SQL = """
SELECT event_id, user_id, make_timestamp(epoch_us(ts)) AS ts,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS high_count
FROM cart_events WHERE user_id IS NOT NULL AND event_type = 'AddToShoppingCartEvent' AND quantity > 5
"""


def running_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cart event, the user's running count of each event type seen so far."""
    src = _carts(spark, base_dir).select("event_id", "user_id", "ts", "event_type")
    return R.running_type_counts(src, "user_id").select("event_id", "user_id", "ts", "type_counts")


RUNNING_TYPE_COUNTS_SQL = """
WITH r AS (
  SELECT event_id, user_id, ts,
    sum(CASE WHEN event_type = 'AddToShoppingCartEvent' THEN 1 ELSE 0 END) OVER w AS a,
    sum(CASE WHEN event_type = 'RemovedFromShoppingCartEvent' THEN 1 ELSE 0 END) OVER w AS r
  FROM cart_events WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT event_id, user_id, make_timestamp(epoch_us(ts)) AS ts,
       map_from_entries(list_filter([('AddToShoppingCartEvent', a::BIGINT), ('RemovedFromShoppingCartEvent', r::BIGINT)],
                                    lambda x: x[2] > 0)) AS type_counts
FROM r
"""


def running_cart_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cart event, the user's whole cart history so far (quadratic output per user)."""
    src = _carts(spark, base_dir).select("event_id", "user_id", "ts", "event_type", "sku", "quantity")
    out = R.running_history(src, "user_id", ["event_id", "event_type", "sku", "quantity"])
    return out.select("event_id", "user_id", "ts", "history", "history_size")


RUNNING_CART_HISTORY_SQL = """
SELECT event_id, user_id, make_timestamp(epoch_us(ts)) AS ts,
  list({'event_id': event_id, 'event_type': event_type, 'sku': sku, 'quantity': quantity}) OVER w AS history,
  count(*) OVER w AS history_size
FROM cart_events WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def bounded_cart_history(spark: SparkSession, base_dir: str, limit: int = 10) -> DataFrame:
    """Running history per user, cleared once it holds more than 10 events."""
    src = _carts(spark, base_dir).select("event_id", "user_id", "ts", "sku", "quantity")
    return R.bounded_history(src, "user_id", HISTORY_ITEM, limit=limit).select(
        "event_id", "user_id", "ts", "history", "history_size")


BOUNDED_CART_HISTORY_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn
  FROM cart_events WHERE user_id IS NOT NULL)
SELECT event_id, user_id, make_timestamp(epoch_us(ts)) AS ts,
  list({'event_id': event_id, 'sku': sku, 'quantity': quantity}) OVER w AS history, count(*) OVER w AS history_size
FROM n
WINDOW w AS (PARTITION BY user_id, (rn - 1) // 11 ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def ttl_cart_history(spark: SparkSession, base_dir: str, ttl: str = "1 hour") -> DataFrame:
    """Running history per user whose entries expire one hour of event time after they were written."""
    src = _carts(spark, base_dir).select("event_id", "user_id", "ts", "sku", "quantity")
    return R.ttl_history(src, "user_id", HISTORY_ITEM, ttl=ttl).select(
        "event_id", "user_id", "ts", "history", "history_size")


TTL_CART_HISTORY_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn
  FROM cart_events WHERE user_id IS NOT NULL)
SELECT r.event_id, r.user_id, make_timestamp(epoch_us(r.ts)) AS ts,
  list({'event_id': e.event_id, 'sku': e.sku, 'quantity': e.quantity} ORDER BY e.rn) AS history,
  count(*) AS history_size
FROM n r JOIN n e ON e.user_id = r.user_id AND e.rn <= r.rn AND epoch_us(r.ts) - epoch_us(e.ts) < 3600000000
GROUP BY r.user_id, r.rn, r.event_id, r.ts
"""


# ---------------------------------------------------------------- fan-out

def explode_cart_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sku row per unit added to a cart."""
    adds = _carts(spark, base_dir).where(_is_add()).select("event_id", "user_id", "sku", "quantity")
    return X.units_of(adds).select("event_id", "user_id", "sku", "unit")


EXPLODE_CART_QUANTITY_SQL = """
SELECT event_id, user_id, sku, unnest(range(1, quantity + 1))::INTEGER AS unit
FROM cart_events WHERE event_type = 'AddToShoppingCartEvent' AND quantity > 0
"""


# ---------------------------------------------------------------- windows

def cart_event_time_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart events, adds and removes per 3-minute event-time window."""
    return windowed(_carts(spark, base_dir), "ts", "3 minutes", aggs={
        "events": F.count(F.lit(1)), "adds": count_where(_is_add()),
        "removes": count_where(F.col("event_type") == F.lit(S.CART_REMOVE))})


CART_EVENT_TIME_COUNT_SQL = """
SELECT make_timestamp(w * 180000000) AS window_start, make_timestamp((w + 1) * 180000000) AS window_end,
  count(*) AS events, count(*) FILTER (WHERE event_type = 'AddToShoppingCartEvent') AS adds,
  count(*) FILTER (WHERE event_type = 'RemovedFromShoppingCartEvent') AS removes
FROM (SELECT floor(epoch_us(ts) / 180000000)::BIGINT AS w, event_type FROM cart_events) GROUP BY w
"""


def cart_ingest_time_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart events per 3-minute window of ingest (arrival) time."""
    return windowed(_carts(spark, base_dir), "arrival_ts", "3 minutes")


CART_INGEST_TIME_COUNT_SQL = """
SELECT make_timestamp(w * 180000000) AS window_start, make_timestamp((w + 1) * 180000000) AS window_end,
  count(*) AS events
FROM (SELECT floor(epoch_us(arrival_ts) / 180000000)::BIGINT AS w FROM cart_events) GROUP BY w
"""


def cart_count_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    """In 5-minute ingest-time windows, fire every 5 events with the window's count so far."""
    src = _carts(spark, base_dir).select("event_id", "arrival_ts")
    return count_trigger(src, "arrival_ts", "5 minutes", 5, ["arrival_ts", "event_id"])


CART_COUNT_TRIGGER_SQL = """
WITH n AS (
  SELECT event_id, floor(epoch_us(arrival_ts) / 300000000)::BIGINT AS w,
         row_number() OVER (PARTITION BY floor(epoch_us(arrival_ts) / 300000000) ORDER BY arrival_ts, event_id) AS rn
  FROM cart_events)
SELECT make_timestamp(w * 300000000) AS window_start, make_timestamp((w + 1) * 300000000) AS window_end,
       (rn // 5)::BIGINT AS firing, rn::BIGINT AS events, event_id AS last_event_id
FROM n WHERE rn % 5 = 0
"""


def cart_purging_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    """In 5-minute ingest-time windows, fire every 5 events with just those 5, then empty the window."""
    src = _carts(spark, base_dir).select("event_id", "arrival_ts", "quantity")
    return count_trigger(src, "arrival_ts", "5 minutes", 5, ["arrival_ts", "event_id"], purge=True,
                         value=F.col("quantity").cast("long"))


CART_PURGING_TRIGGER_SQL = """
WITH n AS (
  SELECT event_id, quantity, floor(epoch_us(arrival_ts) / 300000000)::BIGINT AS w,
         row_number() OVER (PARTITION BY floor(epoch_us(arrival_ts) / 300000000) ORDER BY arrival_ts, event_id) AS rn
  FROM cart_events)
SELECT make_timestamp(w * 300000000) AS window_start, make_timestamp((w + 1) * 300000000) AS window_end,
       ((rn - 1) // 5 + 1)::BIGINT AS firing, count(*) AS events, arg_min(event_id, rn) AS first_event_id,
       arg_max(event_id, rn) AS last_event_id, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM n GROUP BY w, (rn - 1) // 5 HAVING count(*) = 5
"""


# ---------------------------------------------------------------- lateness

def watermark_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cart event in arrival order, the watermark before it and how far behind it was."""
    src = _carts(spark, base_dir).select("event_id", "arrival_ts", "ts")
    return L.watermark_trace(src, "30 seconds").select(
        "event_id", "arrival_ts", "ts", "watermark_before", "behind_ms", "late")


_TRACE_CTE = """
WITH t AS (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY arrival_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM cart_events),
u AS (
  SELECT *, pm - 30000000 AS wm, coalesce(greatest(0, pm // 1000 - epoch_us(ts) // 1000), 0) AS behind_ms,
         floor(epoch_us(ts) / 180000000)::BIGINT AS w
  FROM t)
"""
WATERMARK_TRACE_SQL = _TRACE_CTE + """
SELECT event_id, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, make_timestamp(epoch_us(ts)) AS ts,
       make_timestamp(wm) AS watermark_before, behind_ms::BIGINT AS behind_ms,
       coalesce(epoch_us(ts) < wm, false) AS late
FROM u
"""


def late_cart_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cart events a 3-minute window count with a 30-second watermark drops as late."""
    src = _carts(spark, base_dir).select("event_id", "ts", "arrival_ts", "user_id")
    return L.late_rows(src, "30 seconds", "3 minutes").select(
        "event_id", "ts", "arrival_ts", "user_id", "window_start", "watermark_before")


LATE_CART_EVENTS_SQL = _TRACE_CTE + """
SELECT event_id, make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts, user_id,
       make_timestamp(w * 180000000) AS window_start, make_timestamp(wm) AS watermark_before
FROM u WHERE (w + 1) * 180000000 <= wm
"""


def late_rows_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 3-minute window, rows kept and dropped under a 30-second watermark."""
    src = _carts(spark, base_dir).select("event_id", "ts", "arrival_ts")
    return L.late_rows_per_window(src, "30 seconds", "3 minutes")


LATE_ROWS_PER_WINDOW_SQL = _TRACE_CTE + """
SELECT make_timestamp(w * 180000000) AS window_start, make_timestamp((w + 1) * 180000000) AS window_end,
       count(*) AS total, count(*) FILTER (WHERE NOT coalesce((w + 1) * 180000000 <= wm, false)) AS kept,
       count(*) FILTER (WHERE coalesce((w + 1) * 180000000 <= wm, false)) AS dropped,
       max(behind_ms)::BIGINT AS max_behind_ms
FROM u GROUP BY w
"""


def lateness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ingest-delay quantiles of cart events per UTC day."""
    return L.delay_quantiles(_carts(spark, base_dir))


# ---------------------------------------------------------------- placement

def partition_by_user_hash(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Cart events placed in 8 partitions by the Java string hash of the user id.

    The returned ``partition`` is the partition each row physically lies in.
    """
    placed = P.place_by_key_hash(_carts(spark, base_dir).select("event_id", "user_id"), "user_id", n)
    return P.with_physical_partition(placed, "partition")




def partition_to_last(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """All cart events placed in the last of 8 partitions; rows per physical partition."""
    return P.partition_sizes(spark, P.place_all_in_last(_carts(spark, base_dir).select("event_id"), n), n)


def partition_rebalance(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Cart events spread evenly over 8 partitions; rows per physical partition."""
    return P.partition_sizes(spark, P.rebalance(_carts(spark, base_dir).select("event_id"), n), n)


def user_hash_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Java string hash code of each distinct user id."""
    users = _carts(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.select("user_id", java_string_hash("user_id").alias("hash_code"))


# ---------------------------------------------------------------- sessions and daily reports

def user_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, shopping sessions over carts and views together with a 30-minute gap."""
    act = _activity(spark, base_dir).where(F.col("user_id").isNotNull())
    return sessions(act, "ts", "30 minutes", keys=["user_id"], counts={
        "views": F.col("source") == "view", "adds": F.col("event_type") == F.lit(S.CART_ADD),
        "removes": F.col("event_type") == F.lit(S.CART_REMOVE)})


USER_ACTIVITY_SESSIONS_SQL = """
WITH a AS (
  SELECT user_id, ts, event_id, event_type, 0 AS v FROM cart_events WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, ts, event_id, event_type, 1 FROM catalog_events WHERE user_id IS NOT NULL),
o AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM a),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT user_id, make_timestamp(min(epoch_us(ts))) AS session_start,
       make_timestamp(max(epoch_us(ts)) + 1800000000) AS session_end,
       count(*) FILTER (WHERE v = 1) AS views,
       count(*) FILTER (WHERE event_type = 'AddToShoppingCartEvent') AS adds,
       count(*) FILTER (WHERE event_type = 'RemovedFromShoppingCartEvent') AS removes
FROM f GROUP BY user_id, sid
"""


def _utc_day(ts: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def distinct_cart_users_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with cart events per UTC day (HyperLogLog++)."""
    carts = _carts(spark, base_dir).where(F.col("user_id").isNotNull())
    return carts.groupBy(_utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def top_skus_per_day(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten skus with the most units added to carts on each UTC day."""
    adds = _carts(spark, base_dir).where(_is_add() & F.col("sku").isNotNull() & (F.col("quantity") > 0))
    per = adds.groupBy(_utc_day("ts").alias("day"), "sku").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("adds"))
    ranked = per.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("units"), F.asc("sku"))))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "sku", "units", "adds")


TOP_SKUS_PER_DAY_SQL = """
WITH p AS (
  SELECT (epoch_us(ts) // 86400000000)::INTEGER AS d, sku, sum(quantity)::BIGINT AS units, count(*) AS adds
  FROM cart_events WHERE event_type = 'AddToShoppingCartEvent' AND sku IS NOT NULL AND quantity > 0
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY units DESC, sku ASC) AS rk FROM p)
SELECT DATE '1970-01-01' + d AS day, rk::INTEGER AS rank, sku, units, adds FROM r WHERE rk <= 10
"""


# ---------------------------------------------------------------- conversion

def product_code(sku: str):
    """The product code of a sku: the part after its sales channel ("web_<uuid>"), if it names one.

    Product views carry the bare code, which has no underscore.
    """
    return F.regexp_replace(F.col(sku), "^[^_]*_", "")


def cart_session_conversion(spark: SparkSession, base_dir: str, gap: str = "30 minutes",
                            **prefix_kw) -> DataFrame:
    """Per user shopping session, how many product views were followed by an add of that product.

    Sessions are those of ``user_activity_sessions`` (carts and views together,
    30-minute gap).  A view converts when the same product (sku without its
    channel prefix) is added to the cart later in the same session.  Rows are
    labelled with their session by two keyed running scans (previous time,
    then running count of session starts), so no per-user window gathers a
    hot user on one task.
    """
    from streamloom.functions.time import duration_micros

    carts = _carts(spark, base_dir).select("event_id", "ts", "user_id", "event_type",
                                           product_code("sku").alias("product"))
    views = _views(spark, base_dir).select("event_id", "ts", "user_id", "event_type",
                                           F.col("product_id").alias("product"))
    act = X.tagged_union({"cart": carts, "view": views}).where(F.col("user_id").isNotNull())
    order = ["ts", "event_id", "source"]
    prior = running(act, order, [Running("__prev", F.col("ts"), how="max", include_current=False)],
                    keys=["user_id"], **prefix_kw)
    starts = F.when(F.col("__prev").isNull()
                    | ((F.unix_micros("ts") - F.unix_micros("__prev")) > duration_micros(gap)), 1).otherwise(0)
    labelled = running(prior.withColumn("__start", starts.cast("long")), order,
                       [Running("__sid", F.col("__start"))], keys=["user_id"], **prefix_kw)
    is_add = F.col("event_type") == F.lit(S.CART_ADD)
    is_view = F.col("source") == "view"
    labelled = labelled.repartition("user_id", "__sid", "product")
    per_product = Window.partitionBy("user_id", "__sid", "product")
    last_add = F.max(F.when(is_add, F.col("ts"))).over(per_product)
    marked = labelled.withColumn("__converted", is_view & F.col("product").isNotNull() & (F.col("ts") < last_add))
    out = marked.groupBy("user_id", "__sid").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("__last"),
        F.count_if(is_view).cast("long").alias("views"), F.count_if(is_add).cast("long").alias("adds"),
        F.count_if(F.coalesce(F.col("__converted"), F.lit(False))).cast("long").alias("converted_views"))
    return out.select("user_id", "session_start", (F.col("__last") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
                      "views", "adds", "converted_views")


CART_SESSION_CONVERSION_SQL = """
WITH a AS (
  SELECT user_id, ts, event_id, event_type, regexp_replace(sku, '^[^_]*_', '') AS product, 0 AS v
  FROM cart_events WHERE user_id IS NOT NULL
  UNION ALL SELECT user_id, ts, event_id, event_type, product_id, 1 FROM catalog_events WHERE user_id IS NOT NULL),
o AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev FROM a),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o),
g AS (SELECT *, max(CASE WHEN event_type = 'AddToShoppingCartEvent' THEN ts END)
        OVER (PARTITION BY user_id, sid, product) AS last_add FROM f)
SELECT user_id, make_timestamp(min(epoch_us(ts))) AS session_start,
       make_timestamp(max(epoch_us(ts)) + 1800000000) AS session_end,
       count(*) FILTER (WHERE v = 1) AS views,
       count(*) FILTER (WHERE event_type = 'AddToShoppingCartEvent') AS adds,
       count(*) FILTER (WHERE v = 1 AND product IS NOT NULL AND ts < last_add) AS converted_views
FROM g GROUP BY user_id, sid
"""


def known_user(user: str) -> Column:
    """A user id without surrounding spaces and with A to Z in lower case; null if nothing is left."""
    plain = F.translate(F.trim(F.col(user)), string.ascii_uppercase, string.ascii_lowercase)
    return F.nullif(plain, F.lit(""))


def product_of(sku: str) -> Column:
    """The product code of a sku, without the channel before its last underscore; null if nothing is left."""
    return F.nullif(F.substring_index(sku, "_", -1), F.lit(""))


def open_carts(spark: SparkSession, base_dir: str, **prefix_kw) -> DataFrame:
    """What every user's cart still holds after all adds and removes, and since when.

    Events of a user and product are taken by time, then id, each once.  A
    remove takes out at most what is there.  The units left are a running sum
    less its lowest value below 0 so far, so they come from two prefix scans
    and a user with very many events is spread over many tasks.
    """
    signed = (F.when(F.col("event_type") == S.CART_ADD, F.col("quantity").cast("long"))
              .when(F.col("event_type") == S.CART_REMOVE, -F.col("quantity").cast("long")))
    events = (_carts(spark, base_dir).where("quantity > 0").dropDuplicates(["event_id"])
              .select("event_id", "ts", known_user("user_id").alias("user_id"), product_of("sku").alias("product"), signed.alias("change"))
              .where("user_id is not null and product is not null and change is not null"))
    order, keys = ["ts", "event_id"], ["user_id", "product"]
    summed = running(events, order, [Running("total", F.col("change"))], keys=keys, **prefix_kw)
    lowest = running(summed, order, [Running("low", F.col("total"), how="min"),
                                     Running("low_before", F.col("total"), how="min", include_current=False)], keys=keys, **prefix_kw)
    units = F.col("total") - F.least(F.lit(0), "low")
    before = F.col("total") - F.col("change") - F.least(F.lit(0), F.coalesce("low_before", F.lit(0)))
    return (lowest.groupBy(*keys)
            .agg(F.max_by(units, F.struct(*order)).alias("units"),
                 F.max(F.when((before == 0) & (units > 0), F.col("ts"))).alias("since_ts"), F.max("ts").alias("last_ts"))
            .where("units > 0"))


OPEN_CARTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, make_timestamp(epoch_us(ts)) AS ts,
         translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_id,
         split_part(sku, '_', -1) AS product,
         CASE event_type WHEN 'AddToShoppingCartEvent' THEN quantity WHEN 'RemovedFromShoppingCartEvent' THEN -quantity END AS change
  FROM cart_events WHERE quantity > 0),
t AS (SELECT *, sum(change) OVER (PARTITION BY user_id, product ORDER BY ts, event_id) AS total FROM e
      WHERE user_id <> '' AND product <> '' AND change IS NOT NULL),
u AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY user_id, product ORDER BY ts, event_id)) AS units FROM t),
p AS (SELECT *, lag(units, 1, 0) OVER (PARTITION BY user_id, product ORDER BY ts, event_id) AS before FROM u)
SELECT user_id, product, arg_max(units, (ts, event_id))::BIGINT AS units, max(ts) FILTER (WHERE before = 0 AND units > 0) AS since_ts,
       max(ts) AS last_ts
FROM p GROUP BY user_id, product HAVING arg_max(units, (ts, event_id)) > 0
"""


def also_added_products(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    """For each product the ten products most alike by which users put them in a cart, for an "others also added" list."""
    added = _carts(spark, base_dir).where(_is_add()).select(product_of("sku").alias("product"), known_user("user_id").alias("user_id"))
    return most_alike(added, "product", "user_id", **kw).toDF("product", "rank", "other_product", "users_both", "similarity")


ALSO_ADDED_PRODUCTS_SQL = """
WITH e AS (
  SELECT DISTINCT split_part(sku, '_', -1) AS product,
         translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_id
  FROM cart_events WHERE event_type = 'AddToShoppingCartEvent'),
u AS (SELECT * FROM e WHERE user_id <> '' AND product <> ''),
n AS (SELECT product, count(*) AS users FROM u GROUP BY product),
p AS (SELECT a.product, b.product AS other_product, count(*) AS users_both
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.product <> b.product GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.*, users_both / (x.users + y.users - users_both) AS similarity
      FROM p JOIN n x ON x.product = p.product JOIN n y ON y.product = p.other_product),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY similarity DESC, other_product) AS rank FROM s)
SELECT product, rank, other_product, users_both, similarity FROM r WHERE rank <= 10
"""
