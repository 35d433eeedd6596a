"""Reminders of products left in carts, over micro-batches of made-up shopping events."""

import datetime as dt

import pytest

from streamloom.streaming.reminders import CartReminders, carts_after_visits, visits_of

START = dt.datetime(2024, 3, 4, 9)
#: Minute of arrival, user, event, product, change.
EVENTS = [
    (0, "ann", 1, "hat", 2), (0, "ann", 1, "hat", 2), (1, "bob", 2, "mug", 1), (50, "ann", 3, None, None), (100, "ann", 4, "pen", 1),
    (101, "ann", 5, "hat", -1), (102, "bob", 6, "mug", -3), (103, "bob", 7, "mug", 2), (161, "ann", 8, "pen", 1),
    (300, "ann", 9, "hat", -1), (301, "cat", 10, "hat", 1), (301, "cat", 11, "hat", -1), (900, "end", 12, None, None)]
WANTED = [("ann", 221, "hat", 1), ("ann", 221, "pen", 2), ("bob", 61, "mug", 1), ("bob", 163, "mug", 2)]


def _reminders(spark, out, cuts):
    handler = CartReminders(out)
    for number, (first, last) in enumerate(zip([0, *cuts], [*cuts, len(EVENTS)])):
        rows = [(u, START + dt.timedelta(minutes=m), e, f"cart {e}", p, c) for m, u, e, p, c in EVENTS[first:last]]
        batch = spark.createDataFrame(rows, "user_id string, arrival_ts timestamp, event_id long, id string, product string, change long")
        handler(batch, number)
        if number == 1:
            CartReminders(out)(batch, number)
    return spark.read.parquet(f"{out}/batches")


@pytest.mark.parametrize("cuts", [[], [1, 4, 9], [5, 6, 7, 8, 10]])
def test_reminders_do_not_depend_on_micro_batches(spark, tmp_path, cuts):
    got = _reminders(spark, str(tmp_path), cuts).collect()
    minutes = [(r.user_id, (r.remind_ts - START) // dt.timedelta(minutes=1), r.product, r.units) for r in got]
    assert sorted(minutes) == WANTED


def test_reminder_goes_out_once_the_hour_is_over(spark, tmp_path):
    sent = _reminders(spark, str(tmp_path), [4, 9, 12]).where("user_id = 'bob' and remind_ts < '2024-03-04 10:30'").collect()
    assert [r.batch_id for r in sent] == [1]


def test_users_are_not_handed_to_python_one_by_one(spark):
    steps = spark.createDataFrame([], "user_id string, at long, event_id long, id string, product string, change long")
    carts = spark.createDataFrame([], "user_id string, product string, units long, open long")
    plan = carts_after_visits(visits_of(steps, 10), carts)._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
