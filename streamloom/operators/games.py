"""Game-domain operators: game lifetimes, matchmaking waits, player groups, activity."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from streamloom import schemas as S
from streamloom.operators.joins import interval_join
from streamloom.operators.windows import windowed
from streamloom.plans.components import connected_components


def game_durations(events: DataFrame) -> DataFrame:
    """One row per game with a start: first start, first finish, duration in ms, first start's type and map."""
    g = events.where(F.col("game_id").isNotNull() & F.col("event_type").isin(S.GAME_STARTED, S.GAME_FINISHED))
    is_start = F.col("event_type") == F.lit(S.GAME_STARTED)
    first = F.min(F.when(is_start, F.struct("ts", "event_id", "game_type", "map_id")))
    agg = g.groupBy("game_id").agg(
        first.alias("s"),
        F.min(F.when(~is_start, F.col("ts"))).alias("finished_ts"))
    return (agg.where(F.col("s").isNotNull())
            .select("game_id", F.col("s.ts").alias("started_ts"), "finished_ts",
                    (F.unix_millis("finished_ts") - F.unix_millis(F.col("s.ts"))).alias("duration_ms"),
                    F.col("s.game_type").alias("game_type"), F.col("s.map_id").alias("map_id")))


def matchmaking_wait(events: DataFrame, within: str = "10 minutes") -> DataFrame:
    """For each distinct game request, the earliest start including the player within ``within``."""
    requests = (events.where((F.col("event_type") == F.lit(S.PLAYER_LOOKING)) & F.col("player_id").isNotNull())
                .select(F.col("event_id").alias("request_event_id"), "player_id",
                        F.col("ts").alias("requested_ts"))
                .dropDuplicates(["request_event_id"]))
    starts = (events.where((F.col("event_type") == F.lit(S.GAME_STARTED)) & F.col("player_ids").isNotNull())
              .select(F.col("event_id").alias("start_event_id"), "game_id", F.col("ts").alias("started_ts"),
                      F.explode(F.array_distinct("player_ids")).alias("player_id"))
              .where(F.col("player_id").isNotNull())
              .dropDuplicates(["start_event_id", "player_id"]))
    pairs = interval_join(requests, starts, "player_id", "0 seconds", within, "requested_ts", "started_ts",
                          lower_inclusive=True, upper_inclusive=True)
    best = pairs.groupBy("request_event_id").agg(
        F.min(F.struct("started_ts", "start_event_id", "game_id")).alias("b"))
    out = requests.join(best, on="request_event_id", how="left")
    return out.select("request_event_id", "player_id", "requested_ts",
                      F.col("b.game_id").alias("game_id"), F.col("b.started_ts").alias("started_ts"),
                      (F.unix_millis(F.col("b.started_ts")) - F.unix_millis("requested_ts")).alias("wait_ms"))


def game_player_edges(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Players of started games as graph nodes, and a star of edges per game to its smallest player."""
    games = (events.where(F.col("event_type") == F.lit(S.GAME_STARTED))
             .select(F.array_distinct(F.filter("player_ids", lambda p: p.isNotNull())).alias("ps"))
             .where(F.size("ps") > 0))
    members = games.select(F.array_min("ps").alias("hub"), F.explode("ps").alias("player_id"))
    nodes = members.select("player_id").distinct()
    edges = (members.where(F.col("player_id") != F.col("hub"))
             .select(F.col("player_id").alias("src"), F.col("hub").alias("dst")).distinct())
    return nodes, edges


def player_groups(events: DataFrame) -> DataFrame:
    """Connected components of the played-together graph: player, smallest member, group size."""
    nodes, edges = game_player_edges(events)
    labels = connected_components(nodes.withColumnRenamed("player_id", "id"), edges)
    sized = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sized, on="component")
            .select(F.col("id").alias("player_id"), F.col("component").alias("group_id"), "group_size"))


def active_player_ids(events: DataFrame) -> DataFrame:
    """One row per (row, active player): the row's player and every listed player."""
    ids = F.concat(F.array(F.col("player_id")), F.coalesce(F.col("player_ids"), F.array().cast("array<string>")))
    return events.select("ts", F.explode(ids).alias("player")).where(F.col("player").isNotNull())


def active_players(events: DataFrame, size: str = "1 hour", exact: bool = True,
                   rsd: float = 0.01) -> DataFrame:
    """Distinct active players per tumbling window, exactly or with a HyperLogLog++ sketch."""
    active = active_player_ids(events)
    if exact:
        return windowed(active, "ts", size, aggs={"players": F.count_distinct("player")})
    return windowed(active, "ts", size, aggs={"players_approx": F.approx_count_distinct("player", rsd)})


@pandas_udf(T.ArrayType(T.StringType()))
def sorted_names(names: pd.Series) -> pd.Series:
    """User function over one window's registrations: the names, distinct and in code point order."""
    return names.map(lambda xs: sorted(set(xs)) if xs is not None else [])


def registered_nicknames(events: DataFrame, size: str = "3 minutes") -> DataFrame:
    """Per window: row count and the sorted distinct nicknames of its registrations.

    Duplicates are dropped by the aggregation before the user function runs,
    so the function sees one small list per window, never the window's rows.
    """
    reg = F.when((F.col("event_type") == F.lit(S.PLAYER_REGISTERED)), F.col("nickname"))
    counted = windowed(events, "ts", size, aggs={"events": F.count(F.lit(1)), "__names": F.collect_set(reg)})
    return counted.select("window_start", "window_end", "events", sorted_names("__names").alias("nicknames"))


def server_event_problems() -> Column:
    """Why a server event row is invalid for its variant, or null when it is valid."""
    et = F.col("event_type")
    def missing(c: str) -> Column:
        return F.col(c).isNull()

    bad_type = ~F.coalesce(F.col("game_type").isin(*S.GAME_TYPES), F.lit(False))
    player_variant = et.isin(S.PLAYER_REGISTERED, S.PLAYER_ONLINE, S.PLAYER_OFFLINE)
    return (F.when(player_variant & missing("player_id"), F.lit("missing player_id"))
            .when(player_variant & missing("nickname"), F.lit("missing nickname"))
            .when((et == S.PLAYER_LOOKING) & missing("player_id"), F.lit("missing player_id"))
            .when((et == S.PLAYER_LOOKING) & bad_type, F.lit("missing or unknown game_type"))
            .when((et == S.GAME_STARTED) & missing("game_id"), F.lit("missing game_id"))
            .when((et == S.GAME_STARTED) & (missing("player_ids") | (F.size("player_ids") == 0)),
                  F.lit("missing player_ids"))
            .when((et == S.GAME_STARTED) & missing("map_id"), F.lit("missing map_id"))
            .when((et == S.GAME_STARTED) & missing("region_id"), F.lit("missing region_id"))
            .when((et == S.GAME_STARTED) & bad_type, F.lit("missing or unknown game_type"))
            .when((et == S.GAME_FINISHED) & missing("game_id"), F.lit("missing game_id"))
            .when(~et.isin(S.PLAYER_REGISTERED, S.PLAYER_ONLINE, S.PLAYER_OFFLINE, S.PLAYER_LOOKING,
                           S.GAME_STARTED, S.GAME_FINISHED), F.lit("unknown event_type")))
