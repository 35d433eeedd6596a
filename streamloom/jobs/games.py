"""Jobs over game server events: windows, sessions, games and players.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the result DataFrame without running an action on
it.  ``*_SQL`` constants state the same result in plain SQL over the stored
tables (used as an independent check in the tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom import schemas as S
from streamloom.functions.entities import entity_id
from streamloom.functions.time import epoch_millis, iso_millis_text, millis_between
from streamloom.operators import games as G
from streamloom.operators.windows import busiest_window, count_where, global_count_window, windowed
from streamloom.plans.prefix import Running, running
from streamloom.plans.sessions import sessions
from streamloom.sources.tables import read_table


def _server(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "server_events")


def _registered():
    return F.col("event_type") == F.lit(S.PLAYER_REGISTERED)


def registrations_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per 3-minute window; every row is windowed, so a window may report 0."""
    return windowed(_server(spark, base_dir), "ts", "3 minutes",
                    aggs={"events": F.count(F.lit(1)), "registrations": count_where(_registered())})


REGISTRATIONS_TUMBLING_SQL = """
SELECT make_timestamp(w * 180000000) AS window_start, make_timestamp((w + 1) * 180000000) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS registrations
FROM (SELECT floor(epoch_us(ts) / 180000000)::BIGINT AS w, event_type FROM server_events)
GROUP BY w
"""


def registrations_window_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registration count of each 3-minute window alone, as a mergeable conditional count."""
    return registrations_tumbling(spark, base_dir).select("registrations")


REGISTRATIONS_WINDOW_VALUE_SQL = f"SELECT registrations FROM ({REGISTRATIONS_TUMBLING_SQL})"


def events_tumbling_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Server events per type and 3-minute window."""
    return windowed(_server(spark, base_dir), "ts", "3 minutes", keys=["event_type"])


EVENTS_TUMBLING_BY_TYPE_SQL = """
SELECT event_type, make_timestamp(w * 180000000) AS window_start,
       make_timestamp((w + 1) * 180000000) AS window_end, count(*) AS events
FROM (SELECT floor(epoch_us(ts) / 180000000)::BIGINT AS w, event_type FROM server_events)
GROUP BY event_type, w
"""


def registrations_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations in 3-minute windows sliding every minute."""
    return windowed(_server(spark, base_dir), "ts", "3 minutes", "1 minute",
                    aggs={"events": F.count(F.lit(1)), "registrations": count_where(_registered())})


REGISTRATIONS_SLIDING_SQL = """
SELECT make_timestamp(s * 60000000) AS window_start, make_timestamp((s + 3) * 60000000) AS window_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS registrations
FROM (SELECT floor(epoch_us(ts) / 60000000)::BIGINT - k AS s, event_type
      FROM server_events, (VALUES (0), (1), (2)) AS t(k))
GROUP BY s
"""


def window_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text line per 3-minute window: its bounds in epoch milliseconds and its registrations."""
    counts = registrations_tumbling(spark, base_dir)
    return counts.select(F.format_string("Window [%d - %d] %d", epoch_millis("window_start"),
                                         epoch_millis("window_end"), F.col("registrations")).alias("line"))


WINDOW_REPORT_LINES_SQL = f"""
SELECT 'Window [' || (epoch_us(window_start) // 1000) || ' - ' || (epoch_us(window_end) // 1000) || '] '
       || registrations AS line
FROM ({REGISTRATIONS_TUMBLING_SQL})
"""


def busiest_registration_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2-minute window sliding by 1 minute with the most registrations (earliest on ties)."""
    regs = _server(spark, base_dir).where(_registered())
    return busiest_window(regs, "ts", "2 minutes", "1 minute", k=1, count_name="registrations")


BUSIEST_REGISTRATION_WINDOW_SQL = """
SELECT make_timestamp(s * 60000000) AS window_start, make_timestamp((s + 2) * 60000000) AS window_end,
       count(*) AS registrations
FROM (SELECT floor(epoch_us(ts) / 60000000)::BIGINT - k AS s
      FROM server_events, (VALUES (0), (1)) AS t(k) WHERE event_type = 'PlayerRegistered')
GROUP BY s ORDER BY registrations DESC, s ASC LIMIT 1
"""


def registrations_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations per activity session over all server events (1-minute gap, not keyed)."""
    return sessions(_server(spark, base_dir), "ts", "1 minute",
                    counts={"events": None, "registrations": _registered()})


REGISTRATIONS_SESSION_SQL = """
WITH o AS (
  SELECT ts, event_type, lag(ts) OVER (ORDER BY ts, event_id) AS prev FROM server_events),
f AS (
  SELECT ts, event_type,
         sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
           OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT make_timestamp(min(epoch_us(ts))) AS session_start,
       make_timestamp(max(epoch_us(ts)) + 60000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'PlayerRegistered') AS registrations
FROM f GROUP BY sid
"""


def player_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, sessions over the player's own events with a 30-minute gap."""
    src = _server(spark, base_dir).where(F.col("player_id").isNotNull())
    return sessions(src, "ts", "30 minutes", keys=["player_id"],
                    counts={"events": None,
                            "online": F.col("event_type") == F.lit(S.PLAYER_ONLINE),
                            "looking": F.col("event_type") == F.lit(S.PLAYER_LOOKING)})


PLAYER_SESSIONS_SQL = """
WITH o AS (
  SELECT player_id, ts, event_type,
         lag(ts) OVER (PARTITION BY player_id ORDER BY ts, event_id) AS prev
  FROM server_events WHERE player_id IS NOT NULL),
f AS (
  SELECT player_id, ts, event_type,
         sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY player_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT player_id, make_timestamp(min(epoch_us(ts))) AS session_start,
       make_timestamp(max(epoch_us(ts)) + 1800000000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'PlayerOnline') AS online,
       count(*) FILTER (WHERE event_type = 'PlayerIsLookingForAGame') AS looking
FROM f GROUP BY player_id, sid
"""


def registrations_every_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """A global window over arrival order firing every 10 rows with the cumulative registrations."""
    return global_count_window(_server(spark, base_dir), 10, ["arrival_ts", "event_id"],
                               {"registrations": _registered()})


REGISTRATIONS_EVERY_N_SQL = """
WITH o AS (
  SELECT event_id, row_number() OVER (ORDER BY arrival_ts, event_id) AS rn,
         sum(CASE WHEN event_type = 'PlayerRegistered' THEN 1 ELSE 0 END)
           OVER (ORDER BY arrival_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS regs
  FROM server_events)
SELECT (rn // 10)::BIGINT AS firing, rn::BIGINT AS events, regs::BIGINT AS registrations,
       event_id AS last_event_id
FROM o WHERE rn % 10 = 0
"""


def game_started_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game-start events with their fields and the number of listed players."""
    starts = _server(spark, base_dir).where(F.col("event_type") == F.lit(S.GAME_STARTED))
    return starts.select("event_id", "ts", "game_id", "player_ids", "map_id", "region_id", "game_type",
                         F.size("player_ids").alias("players"))


GAME_STARTED_ROWS_SQL = """
SELECT event_id, make_timestamp(epoch_us(ts)) AS ts, game_id, player_ids, map_id, region_id, game_type,
       CASE WHEN player_ids IS NULL THEN NULL ELSE len(player_ids) END::INTEGER AS players
FROM server_events WHERE event_type = 'GameStarted'
"""


def server_entity_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entity id of every server event: the game, or the player (with nickname)."""
    ev = _server(spark, base_dir)
    return ev.select("event_id", "event_type", entity_id().alias("entity_id"))


SERVER_ENTITY_IDS_SQL = """
SELECT event_id, event_type,
  CASE WHEN event_type IN ('GameStarted', 'GameFinished') THEN 'game|' || coalesce(game_id, 'null')
       WHEN event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerOffline')
         THEN 'player|' || coalesce(player_id, 'null') || '|' || coalesce(nickname, 'null')
       WHEN event_type = 'PlayerIsLookingForAGame' THEN 'player|' || coalesce(player_id, 'null')
  END AS entity_id
FROM server_events
"""


def event_time_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event and ingest times as epoch milliseconds, their difference and the event time as text."""
    ev = _server(spark, base_dir)
    return ev.select("event_id", epoch_millis("ts").alias("ts_ms"), epoch_millis("arrival_ts").alias("arrival_ms"),
                     millis_between("ts", "arrival_ts").alias("delay_ms"), iso_millis_text("ts").alias("ts_text"))


EVENT_TIME_MILLIS_SQL = """
SELECT event_id, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS arrival_ms,
       (floor(epoch_us(arrival_ts) / 1000) - floor(epoch_us(ts) / 1000))::BIGINT AS delay_ms,
       strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS ts_text
FROM server_events
"""


def game_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game: first start, first finish, duration, and type and map of the first start."""
    return G.game_durations(_server(spark, base_dir))


GAME_DURATIONS_SQL = """
WITH s AS (
  SELECT game_id, min(epoch_us(ts)) AS st, arg_min_null(game_type, (epoch_us(ts), event_id)) AS game_type,
         arg_min_null(map_id, (epoch_us(ts), event_id)) AS map_id
  FROM server_events WHERE event_type = 'GameStarted' AND game_id IS NOT NULL GROUP BY game_id),
f AS (SELECT game_id, min(epoch_us(ts)) AS ft FROM server_events
      WHERE event_type = 'GameFinished' AND game_id IS NOT NULL GROUP BY game_id)
SELECT s.game_id, make_timestamp(st) AS started_ts, make_timestamp(ft) AS finished_ts,
       (ft // 1000 - st // 1000)::BIGINT AS duration_ms, game_type, map_id
FROM s LEFT JOIN f ON s.game_id = f.game_id
"""


def matchmaking_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each game request, the earliest start within 10 minutes that includes the player."""
    return G.matchmaking_wait(_server(spark, base_dir), "10 minutes")


MATCHMAKING_WAIT_SQL = """
WITH r AS (
  SELECT DISTINCT event_id, player_id, ts FROM server_events
  WHERE event_type = 'PlayerIsLookingForAGame' AND player_id IS NOT NULL),
g AS (
  SELECT DISTINCT event_id, game_id, ts, unnest(player_ids) AS p FROM server_events
  WHERE event_type = 'GameStarted' AND player_ids IS NOT NULL),
c AS (
  SELECT r.event_id AS rid, arg_min_null(g.game_id, (epoch_us(g.ts), g.event_id)) AS game_id,
         min(epoch_us(g.ts)) AS st
  FROM r JOIN g ON g.p = r.player_id AND epoch_us(g.ts) >= epoch_us(r.ts)
                 AND epoch_us(g.ts) <= epoch_us(r.ts) + 600000000
  GROUP BY r.event_id)
SELECT r.event_id AS request_event_id, r.player_id, make_timestamp(epoch_us(r.ts)) AS requested_ts,
       c.game_id, make_timestamp(c.st) AS started_ts, (c.st // 1000 - epoch_us(r.ts) // 1000)::BIGINT AS wait_ms
FROM r LEFT JOIN c ON c.rid = r.event_id
"""


def player_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected groups of players who played together, directly or through others."""
    return G.player_groups(_server(spark, base_dir))


def active_players_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct active players per 1-hour window."""
    return G.active_players(_server(spark, base_dir), "1 hour", exact=True)


ACTIVE_PLAYERS_PER_WINDOW_SQL = """
WITH a AS (
  SELECT floor(epoch_us(ts) / 3600000000)::BIGINT AS w, player_id AS p FROM server_events WHERE player_id IS NOT NULL
  UNION ALL
  SELECT floor(epoch_us(ts) / 3600000000)::BIGINT AS w, unnest(player_ids) AS p FROM server_events)
SELECT make_timestamp(w * 3600000000) AS window_start, make_timestamp((w + 1) * 3600000000) AS window_end,
       count(DISTINCT p) AS players
FROM a WHERE p IS NOT NULL GROUP BY w
"""


def active_players_per_window_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active players per 1-hour window (HyperLogLog++ sketch)."""
    return G.active_players(_server(spark, base_dir), "1 hour", exact=False)


def registered_nicknames_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 3-minute window, a user function over the window's registered nicknames."""
    return G.registered_nicknames(_server(spark, base_dir), "3 minutes")


REGISTERED_NICKNAMES_WINDOW_SQL = """
SELECT make_timestamp(w * 180000000) AS window_start, make_timestamp((w + 1) * 180000000) AS window_end,
       count(*) AS events,
       coalesce(list_sort(list_distinct(list(nickname) FILTER (WHERE event_type = 'PlayerRegistered'
                                                               AND nickname IS NOT NULL))), []) AS nicknames
FROM (SELECT floor(epoch_us(ts) / 180000000)::BIGINT AS w, event_type, nickname FROM server_events)
GROUP BY w
"""


def server_events_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated server events, one row per event id; invalid rows are quarantined with a reason."""
    from streamloom.config import work_dir
    from streamloom.sinks.quarantine import write_validated

    out = work_dir(spark, "server_events_ingest")
    return write_validated(spark, _server(spark, base_dir), G.server_event_problems(), out, key="event_id")


def region_peak_load(spark: SparkSession, base_dir: str, **prefix_kw) -> DataFrame:
    """The most games, and the most players in games, at one moment of each hour in each region.

    A game runs from its first start to its first finish and has the region
    and players of its first start.  Its time is cut at hours, so every hour
    of a region is swept on its own: starts and finishes of one instant are
    added up, and a running sum over the instants gives the load.  Hours in
    which a game runs but none starts or finishes are kept too.
    """
    events = _server(spark, base_dir).where("game_id is not null")
    started, finished = F.col("event_type") == S.GAME_STARTED, F.col("event_type") == S.GAME_FINISHED
    players = F.coalesce(F.size(F.array_distinct(F.array_compact("player_ids"))), F.lit(0)).cast("long")
    first = F.min_by(F.struct("region_id", players.alias("players")), F.when(started, F.struct("ts", "event_id")))
    games = (events.where(started | finished).groupBy("game_id")
             .agg(first.alias("game"), F.min(F.when(started, F.col("ts"))).alias("start"), F.min(F.when(finished, F.col("ts"))).alias("end"))
             .where(F.col("start") < F.col("end")).select("game.*", "start", "end"))
    hour = F.expr("INTERVAL 1 HOUR")
    last = F.date_trunc("hour", F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = games.withColumn("hour_start", F.explode(F.sequence(F.date_trunc("hour", "start"), last, hour)))
    begins = hours.select("region_id", "hour_start", F.greatest("start", "hour_start").alias("ts"), F.lit(1).alias("games"), "players")
    ends = (hours.where(F.col("end") < F.col("hour_start") + hour)
            .select("region_id", "hour_start", F.col("end").alias("ts"), F.lit(-1).alias("games"), (-F.col("players")).alias("players")))
    # Keys of a scan can't be null, so the region is scanned as an array that may hold null.
    changes = (begins.unionByName(ends).groupBy(F.array("region_id").alias("region"), "hour_start", "ts")
               .agg(F.sum("games").alias("games"), F.sum("players").alias("players")))
    load = running(changes, ["ts"], [Running("running_games", F.col("games")), Running("running_players", F.col("players"))],
                   keys=["region", "hour_start"], **prefix_kw)
    peak = load.groupBy("region", "hour_start").agg(
        F.max("running_games").alias("peak_games"), F.max("running_players").alias("peak_players"),
        F.min_by("ts", F.struct(-F.col("running_games"), "ts")).alias("peak_ts"))
    return peak.select(F.col("region")[0].alias("region_id"), "hour_start", "peak_games", "peak_players", "peak_ts")


REGION_PEAK_LOAD_SQL = """
WITH s AS (SELECT game_id, arg_min({'r': region_id, 'p': len(list_distinct(coalesce(player_ids, [])))}, (ts, event_id)) AS g, min(epoch_us(ts)) AS a
           FROM server_events WHERE event_type = 'GameStarted' AND game_id IS NOT NULL GROUP BY game_id),
f AS (SELECT game_id, min(epoch_us(ts)) AS b FROM server_events WHERE event_type = 'GameFinished' AND game_id IS NOT NULL GROUP BY game_id),
g AS (SELECT g.r AS region_id, g.p AS players, a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h
      FROM s JOIN f USING (game_id) WHERE a < b),
m AS (SELECT DISTINCT region_id, h, greatest(a, h * 3600000000) AS t FROM g),
l AS (SELECT m.region_id, m.h, m.t, count(*) AS games, sum(g.players) AS players
      FROM m JOIN g ON m.region_id IS NOT DISTINCT FROM g.region_id AND m.h = g.h AND g.a <= m.t AND m.t < g.b GROUP BY ALL)
SELECT region_id, make_timestamp(h * 3600000000) AS hour_start, max(games) AS peak_games, max(players)::BIGINT AS peak_players,
       make_timestamp(arg_min(t, (-games, t))) AS peak_ts
FROM l GROUP BY region_id, h
"""
