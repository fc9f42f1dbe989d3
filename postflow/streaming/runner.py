"""Running a streaming query over everything available, then stopping.

``trigger(availableNow=True)`` processes all input present at start in bounded micro-batches and
ends, recording progress in the checkpoint; the next run resumes from there. That makes a
scheduled daily job out of the same query that could also run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with ``checkpoint``, process all available input, and wait for the end."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand every micro-batch of ``stream`` to ``handle(batch, batch_id)`` until input runs out.

    ``handle`` must be repeatable for the same batch id: after a failure the last batch is
    delivered again.
    """
    run_available(stream.writeStream.foreachBatch(handle), checkpoint)
