"""Sending rows to a network endpoint, one connection per partition.

A connection factory is called once per task with the partition number; the
task sends its rows as UTF-8 lines over that one connection and closes it,
saying whether all were sent.  Delivery is at least once: a retried task sends its
partition again, so receivers that need exactly once deduplicate by
(partition, line number), which every line can carry.
"""

from __future__ import annotations

import socket
from typing import Callable, Protocol

from pyspark.sql import DataFrame


class Connection(Protocol):
    def send(self, data: bytes) -> None: ...

    def close(self, complete: bool) -> None:
        """End the connection; ``complete`` says whether all of the partition's rows were sent."""


class TcpConnection:
    """A plain TCP client connection."""

    def __init__(self, host: str, port: int, timeout: float = 30.0):
        self.sock = socket.create_connection((host, port), timeout=timeout)

    def send(self, data: bytes) -> None:
        self.sock.sendall(data)

    def close(self, complete: bool) -> None:
        self.sock.close()


def tcp(host: str, port: int) -> Callable[[int], Connection]:
    """Connection factory for a TCP endpoint."""
    return lambda partition: TcpConnection(host, port)


class FileConnection:
    """A connection that delivers to a file per partition (an endpoint that needs no network).

    The file gets its name once it is complete.  Until then readers skip it, so a failed attempt
    adds no lines and a repeated one takes the place of the first.
    """

    def __init__(self, folder: str, partition: int, attempt: int):
        from streamloom.sinks.fs import filesystem

        self.fs, base = filesystem(folder)
        self.fs.create_dir(base, recursive=True)
        self.name = f"{base}/partition-{partition:05d}.txt"
        self.unfinished = f"{base}/_partition-{partition:05d}-{attempt}.txt"
        self.f = self.fs.open_output_stream(self.unfinished)

    def send(self, data: bytes) -> None:
        self.f.write(data)

    def close(self, complete: bool) -> None:
        self.f.close()
        if complete:
            self.fs.move(self.unfinished, self.name)


def files_in(folder: str) -> Callable[[int], Connection]:
    """Connection factory delivering each partition to its own file in ``folder``."""

    def connect(partition: int) -> Connection:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        return FileConnection(folder, partition, ctx.attemptNumber() if ctx else 0)

    return connect


def send_lines(df: DataFrame, connect: Callable[[int], Connection], column: str = "value",
               batch_bytes: int = 1 << 16) -> None:
    """Send ``column`` of every row as a UTF-8 line, one connection per partition."""

    def per_partition(rows) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        conn = connect(ctx.partitionId() if ctx else 0)
        complete = False
        try:
            buf = bytearray()
            for row in rows:
                buf += (row[column] + "\n").encode("utf-8")
                if len(buf) >= batch_bytes:
                    conn.send(bytes(buf))
                    buf.clear()
            if buf:
                conn.send(bytes(buf))
            complete = True
        finally:
            conn.close(complete)

    df.select(column).foreachPartition(per_partition)
