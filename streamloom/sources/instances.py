"""A user-defined streaming source over a system whose instances each emit numbered rows.

It is a Python data source (``format("instances")``) for systems without a ready-made
reader.  Every instance has its own position, the number of its last row read; Spark saves all
positions with each micro-batch, so a stop or a repeated micro-batch loses and doubles nothing.
Instances are read in parallel, and new ones are picked up as they appear.

:class:`InstanceClient` is all that knows the system: here a folder for each instance with files
named ``<first>-<last>.parquet`` after the numbers they hold.  Another system needs
only its own client with the same two methods.

Options: ``path`` of the system, ``position_column`` with the rows' numbers, ``rows_per_batch`` that an instance
gives to one micro-batch, and ``progress``, a folder of this query alone, such as one beside its checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from streamloom.sinks.fs import exists, filesystem, list_names

FORMAT = "instances"


class InstanceClient:
    """The outside system as the source sees it."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _files(self, instance: str) -> list[tuple[int, int, str]]:
        """First and last number and name of an instance's complete files, in order."""
        names = [n for n in list_names(f"{self.path}/{instance}") if n.endswith(".parquet") and n[0].isdigit()]
        return sorted((*map(int, n.removesuffix(".parquet").split("-")), n) for n in names)

    def last_positions(self) -> dict[str, int]:
        """The number of the last row that each instance has emitted."""
        files = {instance: self._files(instance) for instance in list_names(self.path)}
        return {instance: found[-1][1] for instance, found in files.items() if found}

    @contextmanager
    def connect(self, instance: str, position_column: str, after: int, upto: int) -> Iterator[Iterator]:
        """Arrow batches of an instance's rows numbered ``after + 1`` to ``upto``; its open file is closed at the end."""
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        fs, base = filesystem(self.path)
        opened = []

        def batches() -> Iterator:
            for first, last, name in self._files(instance):
                if last <= after or first > upto:
                    continue
                with fs.open_input_file(f"{base}/{instance}/{name}") as file:
                    opened.append(file)
                    for batch in pq.ParquetFile(file).iter_batches():
                        number = batch[position_column]
                        yield batch.filter(pc.and_(pc.greater(number, after), pc.less_equal(number, upto)))
                opened.pop()

        try:
            yield batches()
        finally:
            for file in opened:
                file.close()


@dataclass
class InstanceRange(InputPartition):
    """Rows ``after + 1`` to ``upto`` of one instance, read by one task."""

    instance: str
    after: int
    upto: int


class InstanceReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType):
        self.client = InstanceClient(options["path"])
        self.column = options["position_column"]
        self.limit = int(options.get("rows_per_batch", 1_000_000))
        self.planned_file = f"{options['progress'].rstrip('/')}/planned.json"
        self.schema = schema

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The end of the next micro-batch: for each instance at most ``limit`` rows past the end planned last.

        Spark doesn't say where a resumed query stands.  The planned end is therefore saved before it is returned,
        so it is never behind the positions that Spark saved.
        """
        planned = self._planned()
        ends = {i: min(last, planned.get(i, 0) + self.limit) for i, last in self.client.last_positions().items()}
        ends = {**planned, **ends}
        if ends != planned:
            fs, path = filesystem(self.planned_file)
            fs.create_dir(path.rpartition("/")[0], recursive=True)
            with fs.open_output_stream(f"{path}.new") as out:
                out.write(json.dumps(ends).encode())
            fs.move(f"{path}.new", path)
        return ends

    def _planned(self) -> dict[str, int]:
        if not exists(self.planned_file):
            return {}
        fs, path = filesystem(self.planned_file)
        with fs.open_input_stream(path) as file:
            return json.loads(file.read())

    def partitions(self, start: dict, end: dict) -> list[InstanceRange]:
        return [InstanceRange(i, start.get(i, 0), upto) for i, upto in end.items() if upto > start.get(i, 0)]

    def read(self, partition: InstanceRange) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        wanted = to_arrow_schema(self.schema)
        with self.client.connect(partition.instance, self.column, partition.after, partition.upto) as batches:
            for batch in batches:
                yield from pa.Table.from_batches([batch]).select(wanted.names).cast(wanted).to_batches()


class InstanceSource(DataSource):
    """``format("instances")``; the caller states the rows' schema."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema: StructType) -> InstanceReader:
        return InstanceReader(dict(self.options), schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(InstanceSource)
