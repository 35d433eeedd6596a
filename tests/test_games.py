"""Game-event jobs against SQL statements of the same results."""

import pytest

from streamloom.jobs import games as J
from tests.conftest import assert_same

CASES = [
    (J.registrations_tumbling, J.REGISTRATIONS_TUMBLING_SQL),
    (J.registrations_window_value, J.REGISTRATIONS_WINDOW_VALUE_SQL),
    (J.events_tumbling_by_type, J.EVENTS_TUMBLING_BY_TYPE_SQL),
    (J.registrations_sliding, J.REGISTRATIONS_SLIDING_SQL),
    (J.window_report_lines, J.WINDOW_REPORT_LINES_SQL),
    (J.busiest_registration_window, J.BUSIEST_REGISTRATION_WINDOW_SQL),
    (J.registrations_session, J.REGISTRATIONS_SESSION_SQL),
    (J.player_sessions, J.PLAYER_SESSIONS_SQL),
    (J.registrations_every_n, J.REGISTRATIONS_EVERY_N_SQL),
    (J.game_started_rows, J.GAME_STARTED_ROWS_SQL),
    (J.server_entity_ids, J.SERVER_ENTITY_IDS_SQL),
    (J.event_time_millis, J.EVENT_TIME_MILLIS_SQL),
    (J.game_durations, J.GAME_DURATIONS_SQL),
    (J.matchmaking_wait, J.MATCHMAKING_WAIT_SQL),
    (J.active_players_per_window, J.ACTIVE_PLAYERS_PER_WINDOW_SQL),
    (J.registered_nicknames_window, J.REGISTERED_NICKNAMES_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)
