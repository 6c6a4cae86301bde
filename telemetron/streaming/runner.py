"""Running record streams through per-batch jobs.

A storage stream is the broker (or a folder of record files) read as micro-batches,
each handed to a function inside ``foreachBatch``. Progress lives in the checkpoint,
which is never deleted, so a restarted query resumes where it stopped and a replayed
micro-batch rewrites the same output folders. Redelivered copies are known by the
:class:`~telemetron.memory.OffsetMemory` of what has been stored, however late they
come, so the stream itself keeps no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from telemetron.memory import OffsetMemory
from telemetron.schemas import RECORD_KEY

# Processing-time trigger of the storage queries.
DEFAULT_TRIGGER = "120 milliseconds"

BatchFunction = Callable[[DataFrame, int], None]


def each_record_once(memory: OffsetMemory, process: BatchFunction) -> BatchFunction:
    """``process`` on the records of a micro-batch that no other one has stored, each once.

    A micro-batch that is run again is given the same records again. One without any
    new records is left out.
    """

    def once(batch: DataFrame, batch_id: int) -> None:
        fresh = memory.unseen(batch.dropDuplicates(RECORD_KEY), batch_id).persist()
        try:
            if not fresh.isEmpty():
                process(fresh, batch_id)
                memory.remember(fresh, batch_id)
        finally:
            fresh.unpersist()

    return once


def run_until_caught_up(
    spark: SparkSession,
    stream: DataFrame,
    process_batch: BatchFunction,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    query_name: str | None = None,
) -> None:
    """Run ``process_batch`` on each micro-batch until all available input is done.

    The query runs on a processing-time trigger; it stops once the source has
    nothing left, which is how a backfill or a test drives it. Errors in a batch
    stop the query and propagate.
    """
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=trigger)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
