"""Run file-source streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from twintape.storage.table import Table


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and cleanup settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per source table in one micro-batch.
        poll_seconds: trigger interval for a long-running query. With 0, the job processes all
            available files and returns; the next run resumes from the checkpoint.
        clean_up: after each batch, delete the unreferenced table versions written by this run. This keeps
            disk usage flat, but a reader that outlasts a batch may fail.
    """

    files_per_batch: int = 1000
    poll_seconds: int = 0
    clean_up: bool = False


CATCH_UP_TRIGGER = Pace()


def run_micro_batches(
    tables: Sequence[Table],
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    pace: Pace,
) -> DataFrame:
    """Call `process_batch` on each micro-batch to update `tables`, then return the contents of the last table.

    The checkpoint is stored under that table's path, so a later run processes only new files.
    """

    def run_batch(batch_df: DataFrame, _: int) -> None:
        process_batch(batch_df)
        for table in tables if pace.clean_up else ():
            table.clean_up()

    output_table = tables[-1]
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(run_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{output_table.path}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        # No input has arrived yet. Process an empty batch to create the table so that it can be read.
        process_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)
        )
    return output_table.read()
