"""What carts hold and how many games run at once, whole and with hot keys cut into slices."""

import os

import pytest

from streamloom.jobs import carts, games
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 5])
@pytest.mark.parametrize("job, sql", [(carts.open_carts, carts.OPEN_CARTS_SQL), (games.region_peak_load, games.REGION_PEAK_LOAD_SQL)],
                         ids=["open_carts", "region_peak_load"])
def test_matches_sql(spark, data_root, folder, rows_per_bucket, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base, rows_per_bucket=rows_per_bucket), base, sql)


def test_removes_of_more_than_there_is_are_forgotten(spark, tmp_path):
    # Made-up events of one user; the first two ids differ only in spelling.
    rows = [(1, "add", 1, "a", "web_x", 2), (2, "take", 2, " A", "x", 5), (3, "add", 3, "a", "x", 1), (3, "add", 3, "a", "x", 1),
            (4, "add", 4, "a", "x", 3), (5, "take", 5, "a", "x", 2), (6, "add", 6, "a", "y", 1), (7, "take", 6, "a", "y", 1),
            (8, "add", 9, "a", "x", None), (9, "add", 9, " ", "x", 1)]
    kinds = "case kind when 'add' then 'AddToShoppingCartEvent' else 'RemovedFromShoppingCartEvent' end as event_type"
    (spark.createDataFrame(rows, "event_id long, kind string, s long, user_id string, sku string, quantity int")
     .selectExpr("event_id", kinds, "timestamp_seconds(s) as ts", "timestamp_seconds(s) as arrival_ts", "user_id", "sku", "quantity")
     .write.parquet(f"{tmp_path}/cart_events.parquet"))
    got = carts.open_carts(spark, str(tmp_path)).selectExpr("user_id", "product", "units", "unix_seconds(since_ts)", "unix_seconds(last_ts)")
    assert [tuple(r) for r in got.collect()] == [("a", "x", 2, 3, 5)]
