"""Starting streaming queries and locating their state."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from courtline.session import run_dir


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoints and tables.

    All paths lie under ``base``, which must be on storage every executor
    reaches (the folder named by ``spark.checkpoint.dir`` on a cluster).
    Restarting a job with the same ``base`` resumes it.
    """

    base: str

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.base, "checkpoints", name)

    def table(self, name: str) -> str:
        return os.path.join(self.base, "tables", name)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamPaths":
        """A new folder for one run of ``job`` under the shared folder."""
        return cls(run_dir(spark, job))


def start(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Start a query from its checkpoint.

    With ``processing_time`` (such as ``'5 minutes'``) the query keeps
    running and picks up new files on that schedule. Without it, the query
    processes everything available now, possibly in several batches, and
    stops; call :func:`run_available` to wait for it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def run_available(*queries: StreamingQuery) -> None:
    """Wait for queries started without ``processing_time`` to finish."""
    for q in queries:
        q.awaitTermination()
