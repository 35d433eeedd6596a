"""Jobs about single players and products against SQL, also with hot players and on dirty tables."""

import os
import random

import pytest

from streamloom.jobs import players as P
from streamloom.jobs import products as R
from streamloom.operators.joins import overlapping_pairs
from tests.conftest import assert_same

CASES = [
    (P.match_history, P.MATCH_HISTORY_SQL, {}),
    (P.match_history, P.MATCH_HISTORY_SQL, {"rows_per_bucket": 5}),
    (P.shared_account_games, P.SHARED_ACCOUNT_GAMES_SQL, {}),
    (P.player_playtime_daily, P.PLAYER_PLAYTIME_DAILY_SQL, {}),
    (P.player_playtime_daily, P.PLAYER_PLAYTIME_DAILY_SQL, {"rows_per_bucket": 5}),
    (P.player_retention, P.PLAYER_RETENTION_SQL, {}),
    (P.player_active_hours, P.PLAYER_ACTIVE_HOURS_SQL, {}),
    (R.product_funnel_daily, R.PRODUCT_FUNNEL_DAILY_SQL, {}),
    (R.restated_daily_units, R.RESTATED_DAILY_UNITS_SQL, {}),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, options", CASES, ids=[f"{c[0].__name__}-{len(c[2])}" for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, options):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base, **options), base, sql)


def test_overlaps_of_very_short_and_very_long_spans(spark):
    rng = random.Random(5)
    spans = [("hot" if i % 4 else None if i == 8 else "other", i, start, start + rng.choice([1, 50, 3_600, 90_000, 40_000_000]))
             for i in range(300) for start in [rng.randrange(0, 20_000_000, 1_000)]]
    df = spark.createDataFrame(spans, "who string, id int, s long, e long").selectExpr(
        "who", "id", "timestamp_seconds(s) as start", "timestamp_seconds(e) as end")
    got = overlapping_pairs(df, "who", "id", "start", "end").selectExpr("first.id", "second.id").collect()
    want = [(a[1], b[1]) for a in spans for b in spans if a[0] and a[0] == b[0] and (a[2], a[1]) < (b[2], b[1]) and b[2] < a[3]]
    assert sorted(map(tuple, got)) == sorted(want)
