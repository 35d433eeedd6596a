"""A user-defined file sink: one file per partition and batch, opened and closed once.

It is a Python data source (``format("linefile")``) usable from batch writes
and streaming queries.  Each task writes its rows as UTF-8 lines into a file
named after its partition, batch and attempt, through ``pyarrow.fs`` (local,
HDFS or object stores alike).  The files a job commits are listed in a
manifest written by the driver on commit; files of failed or retried
attempts are never listed, so every row is delivered once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceStreamWriter, DataSourceWriter,
                                    WriterCommitMessage)

FORMAT = "linefile"


def _fs(path: str):
    from streamloom.sinks.fs import filesystem

    return filesystem(path)


@dataclass
class LineFileCommit(WriterCommitMessage):
    file: str
    rows: int


def _write_task(path: str, batch: str, rows) -> LineFileCommit:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx else 0
    attempt = ctx.attemptNumber() if ctx else 0
    fs, base = _fs(path)
    name = f"part-{batch}-{part:05d}-{attempt}-{uuid.uuid4().hex[:8]}.txt"
    fs.create_dir(f"{base}/data", recursive=True)
    count = 0
    with fs.open_output_stream(f"{base}/data/{name}") as out:
        for row in rows:
            out.write((row[0] + "\n").encode("utf-8"))
            count += 1
    return LineFileCommit(file=f"data/{name}", rows=count)


def _write_manifest(path: str, batch: str, messages) -> None:
    fs, base = _fs(path)
    fs.create_dir(f"{base}/_manifest", recursive=True)
    files = [m.file for m in messages if m is not None]
    with fs.open_output_stream(f"{base}/_manifest/{batch}.json") as out:
        out.write(json.dumps({"files": files, "rows": sum(m.rows for m in messages if m is not None)}).encode())


class LineFileWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path
        self.batch = "b" + uuid.uuid4().hex[:12]

    def write(self, iterator):
        return _write_task(self.path, self.batch, iterator)

    def commit(self, messages):
        _write_manifest(self.path, self.batch, messages)


class LineFileStreamWriter(DataSourceStreamWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        batch = (ctx.getLocalProperty("streaming.sql.batchId") if ctx else None) or uuid.uuid4().hex[:12]
        return _write_task(self.path, f"s{batch}", iterator)

    def commit(self, messages, batchId):
        _write_manifest(self.path, f"s{batchId:09d}", messages)


class LineFileDataSource(DataSource):
    """``format("linefile")`` with option ``path``: a string column written as lines."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return "value string"

    def writer(self, schema, overwrite):
        return LineFileWriter(self.options["path"])

    def streamWriter(self, schema, overwrite):
        return LineFileStreamWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(LineFileDataSource)


def committed_files(path: str) -> list[str]:
    """Files listed by the manifests of committed jobs and batches."""
    fs, base = _fs(path)
    from pyarrow.fs import FileSelector

    infos = fs.get_file_info(FileSelector(f"{base}/_manifest", allow_not_found=True))
    files: list[str] = []
    for info in sorted(infos, key=lambda i: i.path):
        with fs.open_input_stream(info.path) as f:
            files.extend(json.loads(f.read().decode())["files"])
    prefix = path.rstrip("/")
    return [f"{prefix}/{f}" for f in files]


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """The committed lines, split on line feeds only."""
    files = committed_files(path)
    if not files:
        return spark.createDataFrame([], "value string")
    return spark.read.option("lineSep", "\n").text(files)
