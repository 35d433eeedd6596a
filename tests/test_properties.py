"""Jobs without a single exact answer in SQL: checked against plain-Python models and error bounds."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from streamloom.jobs import carts as C
from streamloom.jobs import games as G
from tests.conftest import duck_rows, rows_of


def _table(sf, name):
    return pq.read_table(os.path.join(sf, f"{name}.parquet")).to_pylist()


def java_hash(s: str) -> int:
    h = 0
    for unit in [int.from_bytes(s.encode("utf-16-be")[i:i + 2], "big") for i in range(0, len(s.encode("utf-16-be")), 2)]:
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_hash_examples(spark):
    from streamloom.functions.hashing import java_string_hash

    words = ["Bob", "Alice", "river", "cup", "", "é", "😀x", "a" * 50]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "s string")
    got = [r[0] for r in df.select(java_string_hash("s")).collect()]
    assert got[:2] == [66965, 63350368]
    assert got[:-1] == [java_hash(w) for w in words] and got[-1] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_hash_codes(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    got = rows_of(C.user_hash_codes(spark, sf))
    users = {r["user_id"] for r in _table(sf, "cart_events") if r["user_id"] is not None}
    assert got == Counter((u, java_hash(u)) for u in users)


def test_partition_by_user_hash(spark, sf):
    got = rows_of(C.partition_by_user_hash(spark, sf))
    want = Counter((r["event_id"], r["user_id"], 0 if r["user_id"] is None else java_hash(r["user_id"]) % 8)
                   for r in _table(sf, "cart_events"))
    assert got == want


def test_partition_to_last_and_rebalance(spark, sf):
    n = len(_table(sf, "cart_events"))
    last = dict(C.partition_to_last(spark, sf).collect())
    assert last == {**{i: 0 for i in range(7)}, 7: n}
    even = dict(C.partition_rebalance(spark, sf).collect())
    assert sorted(even) == list(range(8)) and sum(even.values()) == n
    assert all(0.9 * n / 8 <= v <= 1.1 * n / 8 for v in even.values())


def test_distinct_cart_users_approx(spark, sf):
    got = dict(rows_of(C.distinct_cart_users_approx(spark, sf)).keys())
    want = dict(duck_rows(sf, "SELECT (epoch_us(ts) // 86400000000)::INTEGER AS d, count(DISTINCT user_id) "
                              "FROM cart_events WHERE user_id IS NOT NULL GROUP BY 1").keys())
    import datetime as dt

    want = {dt.date(1970, 1, 1) + dt.timedelta(days=d): v for d, v in want.items()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= max(2, 0.05 * want[d]) for d in want)


def test_active_players_approx(spark, sf):
    got = {r[0]: r[2] for r in G.active_players_per_window_approx(spark, sf).collect()}
    want = {r[0]: r[2] for r in G.active_players_per_window(spark, sf).collect()}
    assert set(got) == set(want)
    assert all(abs(got[w] - want[w]) <= max(2, 0.05 * want[w]) for w in want)


def test_lateness_quantiles(spark, sf):
    rows = _table(sf, "cart_events")
    per_day = defaultdict(list)
    def us(t):
        return int(t.timestamp() * 1_000_000)

    for r in rows:
        per_day[r["ts"].date()].append(us(r["arrival_ts"]) // 1000 - us(r["ts"]) // 1000)
    out = {r["day"]: r for r in C.lateness_quantiles(spark, sf).collect()}
    assert set(out) == set(per_day)
    for day, delays in per_day.items():
        delays.sort()
        n = len(delays)
        r = out[day]
        assert r["rows"] == n and r["max_ms"] == delays[-1]
        for p, q in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == q]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def _components(edges_by_game):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for players in edges_by_game:
        ps = [p for p in players if p is not None]
        for p in ps:
            find(p)
        for a, b in zip(ps, ps[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for p in parent:
        groups[find(p)].add(p)
    out = {}
    for members in groups.values():
        gid = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (gid, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_player_groups(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    games = [r["player_ids"] for r in _table(sf, "server_events")
             if r["event_type"] == "GameStarted" and r["player_ids"]]
    want = _components(games)
    got = {r[0]: (r[1], r[2]) for r in G.player_groups(spark, sf).collect()}
    assert got == want


def test_server_events_ingest(spark, sf):
    out = G.server_events_ingest(spark, sf)
    got = {r["event_id"] for r in out.collect()}
    assert out.count() == len(got)
    types = ("OneVsOne", "TwoVsTwo", "ThreeVsThree", "FourVsFour")
    valid = set()
    for r in _table(sf, "server_events"):
        t = r["event_type"]
        ok = (t in ("PlayerRegistered", "PlayerOnline", "PlayerOffline") and r["player_id"] is not None
              and r["nickname"] is not None) or \
             (t == "PlayerIsLookingForAGame" and r["player_id"] is not None and r["game_type"] in types) or \
             (t == "GameStarted" and r["game_id"] is not None and r["player_ids"] and r["map_id"] is not None
              and r["region_id"] is not None and r["game_type"] in types) or \
             (t == "GameFinished" and r["game_id"] is not None)
        if ok:
            valid.add(r["event_id"])
    assert got == valid
