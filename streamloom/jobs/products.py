"""Jobs about single products: the daily funnel and daily sales that late events restate.

Each job takes ``(spark, base_dir)``, reads cart events and product views from
``base_dir`` and returns the result DataFrame.  ``*_SQL`` constants state the same
result in plain SQL over the stored tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom import schemas as S
from streamloom.config import materialize, work_dir
from streamloom.functions.time import utc_day_number
from streamloom.jobs.carts import known_user, product_of
from streamloom.sinks.quarantine import write_validated
from streamloom.sources.tables import read_table


def _date(day_number: str) -> Column:
    return F.date_from_unix_date(F.col(day_number).cast("int"))


def product_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and product: views, adds and removes, and how many users looked, added, or did both.

    Events delivered again count once.  Unusable ones are written aside with the reason, and the funnel is
    written as a table.  Rows are first counted per user, so a very popular product is spread over many tasks.
    """
    views = read_table(spark, base_dir, "catalog_events").dropDuplicates(["event_id"])
    carts = read_table(spark, base_dir, "cart_events").dropDuplicates(["event_id"])
    events = (views.select("event_id", "event_type", "ts", "user_id", F.lit(True).alias("is_view"), F.nullif("product_id", F.lit("")).alias("product"))
              .unionByName(carts.select("event_id", "event_type", "ts", "user_id", F.lit(False).alias("is_view"), product_of("sku").alias("product"),
                                        "quantity"), allowMissingColumns=True))
    kind = F.col("event_type")
    expected = F.when(F.col("is_view"), kind == S.PRODUCT_VIEWED).otherwise(kind.isin(S.CART_ADD, S.CART_REMOVE))
    problem = (F.when(~expected, F.lit("unexpected event type")).when(F.col("product").isNull(), F.lit("no product"))
               .when(~F.col("is_view") & (F.coalesce("quantity", F.lit(-1)) < 0), F.lit("no usable quantity")))
    out = work_dir(spark, "product_funnel")
    usable = write_validated(spark, events, problem, out)
    by_user = (usable.groupBy(utc_day_number("ts").alias("day"), "product", known_user("user_id").alias("user"))
               .agg(F.count_if(kind == S.PRODUCT_VIEWED).alias("views"), F.count_if(kind == S.CART_ADD).alias("adds"),
                    F.count_if(kind == S.CART_REMOVE).alias("removes"), F.sum(F.when(kind == S.CART_ADD, F.col("quantity"))).alias("units")))
    known, viewed, added = F.col("user").isNotNull(), F.col("views") > 0, F.col("adds") > 0
    # Named apart from the columns they add up, which the user counts still need.
    funnel = by_user.groupBy("day", "product").agg(
        F.sum("views").alias("views"), F.sum("adds").alias("adds"), F.sum("removes").alias("removes"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_added"), F.count_if(known & viewed).alias("viewers"),
        F.count_if(known & added).alias("adders"), F.count_if(known & viewed & added).alias("converted"))
    return materialize(funnel.withColumn("day", _date("day")), f"{out}/funnel")


PRODUCT_FUNNEL_DAILY_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, event_type, epoch_us(ts) AS t, user_id, product_id AS product, 0 AS quantity FROM catalog_events
  WHERE event_type = 'ProductDetailsViewed'
  UNION ALL
  SELECT DISTINCT event_id, event_type, epoch_us(ts), user_id, split_part(sku, '_', -1), quantity FROM cart_events
  WHERE event_type IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent') AND quantity >= 0),
u AS (SELECT make_timestamp(t)::DATE AS day, product, event_type[1] AS kind, quantity,
             nullif(translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS who
      FROM e WHERE product <> ''),
b AS (SELECT day, product, count(*) AS converted FROM (
        SELECT day, product, who FROM u WHERE who IS NOT NULL GROUP BY ALL HAVING bool_or(kind = 'P') AND bool_or(kind = 'A')) GROUP BY ALL)
SELECT u.day, u.product, count(*) FILTER (kind = 'P') AS views, count(*) FILTER (kind = 'A') AS adds, count(*) FILTER (kind = 'R') AS removes,
       coalesce(sum(quantity) FILTER (kind = 'A'), 0)::BIGINT AS units_added, count(DISTINCT who) FILTER (kind = 'P') AS viewers,
       count(DISTINCT who) FILTER (kind = 'A') AS adders, coalesce(any_value(b.converted), 0) AS converted
FROM u LEFT JOIN b ON b.day = u.day AND b.product = u.product GROUP BY u.day, u.product
"""


def restated_daily_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of each product added to carts per UTC day, as reported every midnight, with later corrections.

    An event enters the first report made after both its day and its arrival.  Only reports
    that change a figure give a row, so a product's day has as many rows as dates on which something arrived for it.
    """
    adds = (read_table(spark, base_dir, "cart_events").where((F.col("event_type") == S.CART_ADD) & (F.col("quantity") > 0))
            .dropDuplicates(["event_id"]).withColumn("product", product_of("sku")).where("product is not null"))
    day = utc_day_number("ts")
    changes = (adds.groupBy("product", day.alias("day"), (F.greatest(day, utc_day_number("arrival_ts")) + 1).alias("report"))
               .agg(F.sum("quantity").alias("change")))
    so_far = Window.partitionBy("product", "day").orderBy("report").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("product", _date("day").alias("day"), _date("report").alias("report_date"),
                          F.sum("change").over(so_far).alias("units"), "change")


RESTATED_DAILY_UNITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, split_part(sku, '_', -1) AS product, epoch_us(ts) // 86400000000 AS d,
                  epoch_us(arrival_ts) // 86400000000 AS a, quantity
           FROM cart_events WHERE event_type = 'AddToShoppingCartEvent' AND quantity > 0),
r AS (SELECT unnest(range((SELECT min(d) FROM e), (SELECT max(greatest(a, d)) + 2 FROM e))) AS report),
s AS (SELECT product, d, report, sum(quantity) AS units FROM e JOIN r ON d < report AND a < report WHERE product <> '' GROUP BY ALL),
c AS (SELECT *, units - lag(units, 1, 0) OVER (PARTITION BY product, d ORDER BY report) AS change FROM s)
SELECT product, DATE '1970-01-01' + d::INTEGER AS day, DATE '1970-01-01' + report::INTEGER AS report_date, units::BIGINT AS units, change::BIGINT AS change
FROM c WHERE change <> 0
"""
