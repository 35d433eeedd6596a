"""A user-defined accumulator gives what plain Python gives, however the rows are spread."""

from collections import defaultdict

import pytest

from streamloom.operators import accumulators


class LargestTwo:
    """The sum of the two largest different values and the number of nulls."""

    def zero(self):
        return (), 0

    def add(self, state, values):
        known = {int(v) for v in values.dropna()}
        return self.merge(state, (tuple(known), int(values.isna().sum())))

    def merge(self, a, b):
        return tuple(sorted({*a[0], *b[0]})[-2:]), a[1] + b[1]

    def result(self, state):
        return f"{sum(state[0])} {state[1]}"


@pytest.mark.parametrize("parts, open_keys", [(1, 10_000), (7, 1)])
def test_any_spread_gives_the_same(spark, monkeypatch, parts, open_keys):
    monkeypatch.setattr(accumulators, "OPEN_KEYS", open_keys)
    monkeypatch.setattr(accumulators, "MERGED_TASKS", 2)
    rows = [("hot" if i % 3 else f"k{i % 5}", i * 37 % 101 if i % 11 else None) for i in range(500)] + [(None, 4), (None, None)]
    want = defaultdict(list)
    for k, v in rows:
        want[k].append(v)
    df = spark.createDataFrame(rows, "name string, n long").repartition(parts)
    got = accumulators.accumulate(df, "name", "n", LargestTwo(), "string", "top").collect()
    assert {r.name: r.top for r in got} == {
        k: f"{sum(sorted({v for v in vs if v is not None})[-2:])} {vs.count(None)}" for k, vs in want.items()}
    assert len(got) == len(want)


def test_large_keys_beside_null(spark):
    rows = [(2**60 + i % 2, i) for i in range(6)] + [(None, 9)]
    got = accumulators.accumulate(spark.createDataFrame(rows, "id long, n long"), "id", "n", LargestTwo(), "string").collect()
    assert {tuple(r) for r in got} == {(2**60, "6 0"), (2**60 + 1, "8 0"), (None, "9 0")}


def test_no_rows(spark):
    df = spark.createDataFrame([], "name string, n long")
    assert accumulators.accumulate(df, "name", "n", LargestTwo(), "string").count() == 0
