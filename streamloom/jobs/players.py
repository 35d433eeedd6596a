"""Jobs about single players: match history, playtime, habits, retention and shared accounts.

Each job takes ``(spark, base_dir)``, reads the server events from ``base_dir``
and returns the result DataFrame.  ``*_SQL`` constants state the same result in
plain SQL over the stored tables, as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom import schemas as S
from streamloom.config import work_dir
from streamloom.functions.time import utc_day_number
from streamloom.operators.accumulators import accumulate
from streamloom.operators.games import active_player_ids
from streamloom.operators.joins import overlapping_pairs
from streamloom.plans.prefix import Running, running
from streamloom.sinks.quarantine import write_validated
from streamloom.sources.tables import read_table

DAY_MICROS = 86_400_000_000


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _played_games(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """One row per started game and distinct player of its first start, with its first finish and ``fields`` of that start."""
    first = F.min_by(F.struct("ts", "player_ids", *fields), F.when(_is(S.GAME_STARTED), F.struct("ts", "event_id")))
    games = (events.where(F.col("game_id").isNotNull() & (_is(S.GAME_STARTED) | _is(S.GAME_FINISHED))).groupBy("game_id")
             .agg(first.alias("first"), F.min(F.when(_is(S.GAME_FINISHED), F.col("ts"))).alias("finished_ts")))
    return games.select(F.explode(F.array_distinct(F.array_compact("first.player_ids"))).alias("player_id"), "game_id",
                        F.col("first.ts").alias("started_ts"), "finished_ts", *(f"first.{f}" for f in fields))


def match_history(spark: SparkSession, base_dir: str, **prefix_kw) -> DataFrame:
    """Every game of each player, under the nickname that the player had when it started.

    Names and games of a player are put into one sequence by time, and the last
    name so far is carried along it.  A player with very many rows is spread over
    many tasks.  The nickname is null if none was known yet.
    """
    events = read_table(spark, base_dir, "server_events")
    fields = ["map_id", "region_id", "game_type"]
    games = _played_games(events, fields)
    names = events.where("player_id is not null and nickname is not null").select(
        "player_id", F.col("ts").alias("at"), F.lit(0).alias("is_game"), "event_id", F.struct("ts", "event_id", "nickname").alias("named"))
    played = games.select("player_id", F.col("started_ts").alias("at"), F.lit(1).alias("is_game"), F.struct(*games.columns[1:]).alias("game"))
    carried = running(names.unionByName(played, allowMissingColumns=True), ["at", "is_game", "event_id"],
                      [Running("latest", F.col("named"), how="max")], keys=["player_id"], **prefix_kw)
    return carried.where("is_game = 1").select(
        "player_id", "game.game_id", "latest.nickname", "game.started_ts", "game.finished_ts", *(f"game.{f}" for f in fields))


_GAMES_CTE = """
WITH s AS (SELECT DISTINCT ON (game_id) * FROM server_events WHERE event_type = 'GameStarted' AND game_id IS NOT NULL
           ORDER BY game_id, ts, event_id),
f AS (SELECT game_id, min(ts) AS finish FROM server_events WHERE event_type = 'GameFinished' GROUP BY game_id),
p AS (SELECT DISTINCT s.game_id, s.ts, f.finish, s.map_id, s.region_id, s.game_type, u.player
      FROM s LEFT JOIN f USING (game_id), unnest(s.player_ids) AS u(player) WHERE u.player IS NOT NULL)
"""

MATCH_HISTORY_SQL = _GAMES_CTE + """
SELECT player, game_id,
       (SELECT arg_max(n.nickname, (n.ts, n.event_id)) FROM server_events n
        WHERE n.player_id = p.player AND n.nickname IS NOT NULL AND n.ts <= p.ts) AS nickname,
       make_timestamp(epoch_us(ts)) AS started_ts, make_timestamp(epoch_us(finish)) AS finished_ts, map_id, region_id, game_type
FROM p
"""


def shared_account_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of games that one player was in at the same moment, a sign of a shared or stolen account."""
    games = _played_games(read_table(spark, base_dir, "server_events"), []).where("started_ts < finished_ts")
    pairs = overlapping_pairs(games, "player_id", "game_id", "started_ts", "finished_ts")
    return pairs.select("player_id", F.col("first.game_id").alias("first_game_id"), F.col("second.game_id").alias("second_game_id"),
                        F.col("second.started_ts").alias("overlap_start"),
                        F.least("first.finished_ts", "second.finished_ts").alias("overlap_end"))


SHARED_ACCOUNT_GAMES_SQL = _GAMES_CTE + """
SELECT a.player, a.game_id AS first_game_id, b.game_id AS second_game_id, make_timestamp(epoch_us(b.ts)) AS overlap_start,
       make_timestamp(epoch_us(least(a.finish, b.finish))) AS overlap_end
FROM p a JOIN p b ON a.player = b.player AND (a.ts, a.game_id) < (b.ts, b.game_id) AND b.ts < a.finish
WHERE a.ts < a.finish AND b.ts < b.finish
"""


def player_playtime_daily(spark: SparkSession, base_dir: str, **prefix_kw) -> DataFrame:
    """How long each player was online on each UTC day, for playtime limits and engagement reports.

    A session is an online event directly followed by the player's offline event.
    Online events without a known end are written aside with that reason and add no time.
    """
    events = (read_table(spark, base_dir, "server_events").where(_is(S.PLAYER_ONLINE) | _is(S.PLAYER_OFFLINE))
              .where("player_id is not null").select("event_id", "player_id", "event_type", "ts").dropDuplicates(["event_id"]))
    # Scanned from the latest event back, the smallest event so far is the next one in time.
    following = running(events, [-F.unix_micros("ts"), -F.col("event_id")],
                        [Running("next", F.struct("ts", "event_id", "event_type"), how="min", include_current=False)],
                        keys=["player_id"], **prefix_kw)
    unknown = F.when(~F.coalesce(F.col("next.event_type") == S.PLAYER_OFFLINE, F.lit(False)), F.lit("no known end"))
    known = write_validated(spark, following.where(_is(S.PLAYER_ONLINE)), unknown, work_dir(spark, "player_playtime"))
    spans = known.select("player_id", F.unix_micros("ts").alias("start"), F.unix_micros("next.ts").alias("end"),
                         utc_day_number("ts").alias("from"), utc_day_number("next.ts").alias("to"))
    days = spans.withColumn("day", F.explode(F.sequence("from", "to")))
    online = F.least("end", (F.col("day") + 1) * DAY_MICROS) - F.greatest("start", F.col("day") * DAY_MICROS)
    return (days.withColumn("online", online).where("online > 0").groupBy("player_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"))
            .agg((F.sum("online") / 1_000_000).alias("online_seconds"), F.count("*").alias("sessions")))


PLAYER_PLAYTIME_DAILY_SQL = """
WITH e AS (SELECT DISTINCT event_id, player_id, event_type, epoch_us(ts) AS t FROM server_events
           WHERE event_type IN ('PlayerOnline', 'PlayerOffline') AND player_id IS NOT NULL),
n AS (SELECT *, lead(t) OVER w AS until, lead(event_type) OVER w AS next FROM e WINDOW w AS (PARTITION BY player_id ORDER BY t, event_id)),
d AS (SELECT player_id, t, until, unnest(range(t // 86400000000, until // 86400000000 + 1)) AS day
      FROM n WHERE event_type = 'PlayerOnline' AND next = 'PlayerOffline'),
o AS (SELECT player_id, day, least(until, (day + 1) * 86400000000) - greatest(t, day * 86400000000) AS online FROM d)
SELECT player_id, DATE '1970-01-01' + day::INTEGER AS day, sum(online) / 1000000 AS online_seconds, count(*) AS sessions
FROM o WHERE online > 0 GROUP BY ALL
"""


def player_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the players who registered on each UTC day, how many were active again each number of days later."""
    events = read_table(spark, base_dir, "server_events")
    players = (events.where(_is(S.PLAYER_REGISTERED) & F.col("player_id").isNotNull())
               .groupBy(F.col("player_id").alias("player")).agg(F.min(utc_day_number("ts")).alias("cohort")))
    active = (active_player_ids(events).select("player", utc_day_number("ts").alias("day")).distinct().join(players, "player")
              .where("day >= cohort").groupBy("cohort", (F.col("day") - F.col("cohort")).alias("number")).agg(F.count("*").alias("active")))
    last = events.agg(F.max(utc_day_number("ts"))).scalar()
    cohorts = (players.groupBy("cohort").agg(F.count("*").alias("cohort_size")).withColumn("last", last)
               .withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - F.col("cohort")))))
    found = F.coalesce("active", F.lit(0).cast("long"))
    return cohorts.join(active, ["cohort", "number"], "left").select(
        F.date_from_unix_date(F.col("cohort").cast("int")).alias("cohort_day"), F.col("number").cast("int").alias("day_number"),
        "cohort_size", found.alias("active"), (found / F.col("cohort_size")).alias("retention"))


_ACTIVE_CTE = """
WITH a AS (SELECT event_id, player_id AS player, event_type, epoch_us(ts) AS t FROM server_events
           UNION SELECT event_id, unnest(player_ids), event_type, epoch_us(ts) FROM server_events)
"""

PLAYER_RETENTION_SQL = _ACTIVE_CTE + """,
c AS (SELECT player_id AS player, min(epoch_us(ts)) // 86400000000 AS cohort FROM server_events
      WHERE event_type = 'PlayerRegistered' AND player_id IS NOT NULL GROUP BY player_id),
n AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort),
g AS (SELECT cohort, size, unnest(range(0, (SELECT max(t) // 86400000000 FROM a) - cohort + 1)) AS number FROM n)
SELECT DATE '1970-01-01' + g.cohort::INTEGER AS cohort_day, g.number::INTEGER AS day_number, g.size AS cohort_size,
       count(DISTINCT a.player) AS active, count(DISTINCT a.player) / g.size AS retention
FROM g LEFT JOIN c ON c.cohort = g.cohort LEFT JOIN a ON a.player = c.player AND a.t // 86400000000 = g.cohort + g.number
GROUP BY g.cohort, g.number, g.size
"""


class ActiveHours:
    """Events by hour of the day, and the hour at which the three busiest hours in a row begin."""

    def zero(self) -> list[int]:
        return [0] * 24

    def add(self, state: list[int], values: pd.Series) -> list[int]:
        return self.merge(state, np.bincount(values, minlength=24).tolist())

    def merge(self, a: list[int], b: list[int]) -> list[int]:
        return [x + y for x, y in zip(a, b)]

    def result(self, state: list[int]) -> dict:
        best = max(range(24), key=lambda h: (sum(state[(h + i) % 24] for i in range(3)), -h))
        return {"events": sum(state), "hours": state, "best_hour": best}


def player_active_hours(spark: SparkSession, base_dir: str, habits: ActiveHours | None = None) -> DataFrame:
    """At which UTC hours each player is usually active, for timing messages and tournaments.

    An event that names a player twice counts once.  ``habits`` may be another accumulator over the hours of
    a player's events with a result of the same form.
    """
    events = read_table(spark, base_dir, "server_events").dropDuplicates(["event_id"])
    ids = F.array_distinct(F.array_compact(F.concat(F.array("player_id"), F.coalesce("player_ids", F.array().cast("array<string>")))))
    hours = events.select(F.explode(ids).alias("player_id"), F.pmod(F.floor(F.unix_seconds("ts") / 3600), F.lit(24)).alias("hour"))
    found = accumulate(hours, "player_id", "hour", habits or ActiveHours(), "struct<events: bigint, hours: array<bigint>, best_hour: int>")
    return found.select("player_id", "result.*")


PLAYER_ACTIVE_HOURS_SQL = _ACTIVE_CTE + """,
h AS (SELECT player, t // 3600000000 % 24 AS hour, count(*) AS n FROM a WHERE player IS NOT NULL GROUP BY ALL),
g AS (SELECT p.player, x.hour, coalesce(h.n, 0) AS n FROM (SELECT DISTINCT player FROM h) p CROSS JOIN range(24) AS x(hour)
      LEFT JOIN h ON h.player = p.player AND h.hour = x.hour),
b AS (SELECT g.player, g.hour, g.n, sum(o.n) AS three FROM g JOIN g o ON o.player = g.player AND (o.hour - g.hour + 24) % 24 < 3 GROUP BY ALL)
SELECT player, sum(n)::BIGINT AS events, list(n ORDER BY hour) AS hours, arg_min(hour, (-three, hour))::INTEGER AS best_hour
FROM b GROUP BY player
"""
