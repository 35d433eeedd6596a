"""Reminders of products left in a cart, sent once the user has been inactive for a while."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamloom import schemas as S
from streamloom.functions.time import duration_micros
from streamloom.jobs.carts import known_user, product_of
from streamloom.plans.prefix import Running, running


def shopping_steps(carts: DataFrame, views: DataFrame) -> DataFrame:
    """Events of known users in one shape; ``change`` is the signed number of units of cart events that count, else null."""
    kind, units = F.col("event_type"), F.col("quantity").cast("long")
    signed = F.when(F.col("quantity") > 0, F.when(kind == S.CART_ADD, units).when(kind == S.CART_REMOVE, -units))
    product = product_of("sku")
    cart = carts.select(known_user("user_id").alias("user_id"), "arrival_ts", "event_id", F.concat(F.lit("cart "), "event_id").alias("id"),
                        product.alias("product"), F.when(product.isNotNull(), signed).alias("change"))
    view = views.select(known_user("user_id").alias("user_id"), "arrival_ts", "event_id", F.concat(F.lit("view "), "event_id").alias("id"),
                        F.lit(None).cast("string").alias("product"), F.lit(None).cast("long").alias("change"))
    return cart.unionByName(view).where("user_id is not null")


def visits_of(steps: DataFrame, idle_us: int) -> DataFrame:
    """Add ``visit``, the time of the first step of the user's visit; steps more than ``idle_us`` apart lie in different ones."""
    order, keys = ["at", "event_id", "id"], ["user_id"]
    timed = running(steps, order, [Running("before", F.col("at"), how="max", include_current=False)], keys=keys)
    first = F.when(F.col("before").isNull() | (F.col("at") - F.col("before") > idle_us), F.col("at"))
    return running(timed, order, [Running("visit", first, how="max")], keys=keys).drop("before")


def carts_after_visits(steps: DataFrame, carts: DataFrame) -> DataFrame:
    """Per user and product the units at the end of each visit with changes, as ``ends``, continued from ``carts``.

    A remove takes out at most what is there.  From ``units`` held before, a cart therefore stands at the sum of the
    changes plus the larger of ``units`` and what the lowest sum so far lies below 0.
    """
    order, keys = ["at", "event_id"], ["user_id", "product"]
    summed = running(steps.where("change is not null"), order, [Running("total", F.col("change"))], keys=keys)
    lowest = running(summed, order, [Running("low", F.col("total"), how="min")], keys=keys)
    changes = (lowest.groupBy(*keys, "visit").agg(F.max_by(F.struct("total", "low"), F.struct(*order)).alias("sums"),
                                                  F.bool_or(F.col("change") > 0).alias("added"))
               .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("visit", "sums", "added"))).alias("changes")))
    held = F.coalesce("units", F.lit(0))

    def end(c: Column) -> Column:
        units = c["sums"]["total"] + F.greatest(held, -c["sums"]["low"])
        return F.struct(c["visit"].alias("visit"), units.alias("units"), (c["added"] | F.coalesce(c["visit"] == F.col("open"), F.lit(False))).alias("added"))

    ends = F.coalesce(F.transform("changes", end), F.array().cast("array<struct<visit:bigint,units:bigint,added:boolean>>"))
    # Products added during a visit that is still open, and not changed in the rest of it.
    same = F.col("open").isNull() | F.exists(ends, lambda e: e["visit"] == F.col("open"))
    kept = F.array(F.struct(F.col("open").alias("visit"), held.alias("units"), F.lit(True).alias("added")))
    return (changes.join(carts, keys, "full")
            .select(*keys, held.alias("before"), F.when(same, ends).otherwise(F.concat(kept, ends)).alias("ends")))


class CartReminders:
    """Per micro-batch: what each user added during a visit and still holds at its end, ``idle`` after the visit's last event.

    A visit ends when the user's next event arrives more than ``idle`` later, or as soon as the events of others show
    that none arrived in time, so reminders go out while the stream runs.  Carts outlast visits.
    Events must come in order of arrival up to ``delay`` between micro-batches: those of the last ``delay`` wait for the next
    one, so they are taken in order and copies of an event, which repeat its arrival time, meet it.
    Waiting events, open visits and carts are stored under the micro-batch's id.  A repeated micro-batch starts from those
    of the one before it, so each reminder is sent once.
    """

    def __init__(self, out: str, idle: str = "1 hour", delay: str = "1 minute"):
        self.out, self.idle_us, self.delay_us = out, duration_micros(idle), duration_micros(delay)

    def _stored(self, batch: DataFrame, name: str, batch_id: int, schema: str | StructType) -> DataFrame:
        spark = batch.sparkSession
        return spark.read.schema(schema).parquet(self._folder(name, batch_id - 1)) if batch_id else spark.createDataFrame([], schema)

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.out}/{name}/batch_id={batch_id:09d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(self._folder(name, batch_id))

        at = F.unix_micros("arrival_ts")
        arrived = batch.unionByName(self._stored(batch, "waiting", batch_id, batch.schema)).dropDuplicates(["id"]).persist()
        kept = [arrived]
        try:
            until = (arrived.agg(F.max(at)).first()[0] or 0) - self.delay_us
            write(arrived.where(at >= until), "waiting")
            steps = arrived.where(at < until).withColumn("at", at).drop("arrival_ts")
            visited = visits_of(steps.unionByName(self._stored(batch, "visits", batch_id, "user_id string, at long"), allowMissingColumns=True),
                                self.idle_us).persist()
            kept.append(visited)
            visits = visited.groupBy("user_id", "visit").agg(F.max("at").alias("last"))
            over = F.col("last") + self.idle_us < until
            # Open visits continue from their last event.
            still_open = visits.where(~over).select("user_id", "visit", F.col("last").alias("at"))
            write(still_open.drop("visit"), "visits")
            carts = carts_after_visits(visited, self._stored(batch, "carts", batch_id, "user_id string, product string, units long, open long")).persist()
            kept.append(carts)
            ends = carts.select("user_id", "product", F.explode("ends").alias("end")).select("user_id", "product", "end.*")
            write(ends.where("added and units > 0").join(visits.where(over), ["user_id", "visit"])
                  .select("user_id", F.timestamp_micros(F.col("last") + self.idle_us).alias("remind_ts"), "product", "units"), "batches")
            now = carts.withColumn("end", F.try_element_at("ends", F.lit(-1))).select(
                "user_id", "product", F.coalesce("end.units", "before").alias("units"), F.when(F.col("end.added"), F.col("end.visit")).alias("visit"))
            write(now.where("units > 0").join(still_open, ["user_id", "visit"], "left")
                  .select("user_id", "product", "units", F.col("at").alias("open")), "carts")
        finally:
            for rows in kept:
                rows.unpersist()


CART_REMINDERS_SQL = """
WITH r AS (
  SELECT DISTINCT event_id, epoch_us(arrival_ts) AS t, user_id, split_part(sku, '_', -1) AS product,
         CASE WHEN quantity > 0 AND event_type = 'AddToShoppingCartEvent' THEN quantity
              WHEN quantity > 0 AND event_type = 'RemovedFromShoppingCartEvent' THEN -quantity END AS change FROM cart_events
  UNION ALL SELECT DISTINCT event_id, epoch_us(arrival_ts), user_id, NULL, NULL FROM catalog_events),
e AS (SELECT * REPLACE (translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_id) FROM r),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 3600000000 THEN 0 ELSE 1 END AS fresh FROM e WHERE user_id <> ''),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM g),
k AS (SELECT user_id, visit, max(t) AS last FROM n GROUP BY ALL),
x AS (SELECT *, sum(change) OVER (PARTITION BY user_id, product ORDER BY t, event_id) AS total FROM n WHERE change IS NOT NULL AND product <> ''),
y AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY user_id, product ORDER BY t, event_id)) AS units FROM x)
SELECT user_id, make_timestamp(last + 3600000000) AS remind_ts, product, arg_max(units, (t, event_id))::BIGINT AS units
FROM y JOIN k USING (user_id, visit) GROUP BY user_id, visit, last, product
HAVING bool_or(change > 0) AND arg_max(units, (t, event_id)) > 0
"""
