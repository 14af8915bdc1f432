"""Helpers for starting Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def checkpoint_path(folder: str, name: str) -> str:
    """Return the checkpoint location of the job that maintains table ``name`` in ``folder``."""
    return f"{folder}/{name}.checkpoint"


def follow(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval``, or with ``availableNow`` if none is given.

    On restart Spark replays the last batch with the same ID and rows, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
