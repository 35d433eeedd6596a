"""Entity ids of game server events (the ``getId`` of each event variant)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamloom import schemas as S


def _text(c: str) -> Column:
    # String interpolation writes a missing value as the text "null".
    return F.coalesce(F.col(c), F.lit("null"))


def entity_id() -> Column:
    """``game|<id>`` for game events, ``player|<id>|<nick>`` or ``player|<id>`` for player events."""
    et = F.col("event_type")
    return (F.when(et.isin(S.GAME_STARTED, S.GAME_FINISHED), F.concat(F.lit("game|"), _text("game_id")))
            .when(et.isin(S.PLAYER_REGISTERED, S.PLAYER_ONLINE, S.PLAYER_OFFLINE),
                  F.concat(F.lit("player|"), _text("player_id"), F.lit("|"), _text("nickname")))
            .when(et == F.lit(S.PLAYER_LOOKING), F.concat(F.lit("player|"), _text("player_id"))))
