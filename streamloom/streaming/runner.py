"""Running a streaming query until its available input is processed.

``availableNow`` processes everything present when the query starts, in as
many micro-batches as the source's rate limit requires, then stops.  Progress
and state live in the checkpoint folder, so starting the same query again
with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter, timeout_s: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it stops, for ``timeout_s`` at most if given."""
    query = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    return query


def batches_run(query: StreamingQuery) -> int:
    """Number of micro-batches with input in the query's recent progress."""
    return sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)


def start(writer: DataStreamWriter, every: str = "5 seconds") -> StreamingQuery:
    """Start ``writer`` as a long-running query with a micro-batch every ``every``.

    Progress and state are committed to the checkpoint at every micro-batch,
    so a restart with the same checkpoint resumes from the last one.
    """
    return writer.trigger(processingTime=every).start()


def catch_up(writer: DataStreamWriter) -> None:
    """Run ``writer`` until its source has nothing new, then stop it.

    For sources that limit their own micro-batches, as user-defined ones do: an available-now trigger asks
    them for an end only once.
    """
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
