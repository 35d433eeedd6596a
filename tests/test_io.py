"""Connector round trips: what was written is read back unchanged."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tests.conftest import rows_of


def _table(sf, name):
    return pq.read_table(os.path.join(sf, f"{name}.parquet")).to_pylist()


def _decode_like_split(raw):
    """Plain-Python model of the name,age record rule."""
    if raw is None:
        return None
    text = raw.decode("utf-8", "replace")
    fields = text.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return None
    age = fields[1]
    body = age[1:] if age[:1] in "+-" else age
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    v = int(age)
    if not -(1 << 31) <= v < (1 << 31):
        return None
    return fields[0], v


def test_keyed_store_idempotent(spark, sf, tmp_path):
    from streamloom.sinks import keyed_store

    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, age int")
    keyed_store.upsert(spark, rows, "name", folder=str(tmp_path))
    keyed_store.upsert(spark, rows, "name", folder=str(tmp_path))
    later = spark.createDataFrame([("a", 5)], "name string, age int")
    keyed_store.upsert(spark, later, "name", folder=str(tmp_path))
    assert sorted(map(tuple, keyed_store.read_store(spark, "name", folder=str(tmp_path)).collect())) == [("a", 5), ("b", 2)]


def test_failed_and_repeated_attempts_add_no_lines(spark, tmp_path):
    from streamloom.sinks.socket import FileConnection

    for attempt, (lines, complete) in enumerate([(b"a\n", False), (b"a\nb\n", True), (b"a\nb\n", True)]):
        connection = FileConnection(str(tmp_path), 3, attempt)
        connection.send(lines)
        connection.close(complete)
    assert rows_of(spark.read.text(str(tmp_path))) == Counter({("a",): 1, ("b",): 1})


def test_store_of_changes_keeps_the_latest(spark, tmp_path):
    from streamloom.sinks import keyed_store

    def write(part, rows):
        keyed_store.write_changes(spark.createDataFrame(rows, "name string, age int, at long"), "name", ["at"], str(tmp_path), part)

    write(1, [("a", 1, 10), ("b", 2, 11)])
    write(2, [("a", 3, 9), ("c", None, 12)])
    write(1, [("a", 1, 10), ("b", 2, 11)])
    assert rows_of(keyed_store.read_latest(spark, "name", ["at"], str(tmp_path))) == Counter([("a", 1, 10), ("b", 2, 11), ("c", None, 12)])
