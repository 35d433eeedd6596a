"""Positions of the streaming source over instances of an outside system."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from streamloom.sources.instances import InstanceReader

SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("n", T.LongType())])


def _emit(root, instance, first, last):
    (root / instance).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({"n": [i * i for i in range(first, last + 1)], "seq": range(first, last + 1)}), root / instance / f"{first}-{last}.parquet")


def _numbers(reader, start, end):
    return {p.instance: [n for b in reader.read(p) for n in b["seq"].to_pylist()] for p in reader.partitions(start, end)}


def test_positions_advance_and_survive_a_restart(tmp_path):
    system = tmp_path / "system"
    options = {"path": str(system), "position_column": "seq", "progress": str(tmp_path / "progress"), "rows_per_batch": "4"}
    reader = InstanceReader(options, SCHEMA)
    assert reader.latestOffset() == reader.initialOffset() == {}
    _emit(system, "7", 1, 3)
    _emit(system, "7", 4, 6)
    first = reader.latestOffset()
    assert _numbers(reader, {}, first) == {"7": [1, 2, 3, 4]}

    # A new process after a stop, during which an instance and more rows have come.
    _emit(system, "7", 7, 11)
    _emit(system, "30", 1, 2)
    resumed = InstanceReader(options, SCHEMA)
    second = resumed.latestOffset()
    for _ in range(2):  # A repeated micro-batch reads the same rows.
        assert _numbers(resumed, first, second) == {"7": [5, 6, 7, 8], "30": [1, 2]}
    third = resumed.latestOffset()
    assert _numbers(resumed, second, third) == {"7": [9, 10, 11]}
    assert resumed.latestOffset() == third and resumed.partitions(third, third) == []
