"""Replay an archived table through a stream, to backfill a new stream or test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanebook.scratch import create_scratch_folder
from lanebook.sources.exports import unpack_exports

DELIVERIES = 3

# Starts or resumes a stream over the given landing folder, with no trigger interval (availableNow).
StartStream = Callable[[str], StreamingQuery]


def replay_refreshes(
    archive_df: DataFrame, start_query: StartStream, num_batches: int = DELIVERIES
) -> None:
    """Replay a table in batches of complete refreshes, oldest first."""
    min_seq, max_seq = archive_df.agg(F.min("batch_seq"), F.max("batch_seq")).first()
    if min_seq is None:
        return
    step = (max_seq - min_seq) // num_batches + 1
    batches = [
        archive_df.filter(F.col("batch_seq").between(start, start + step - 1))
        for start in range(min_seq, max_seq + 1, step)
    ]
    _replay(
        batches,
        lambda batch_df, folder: batch_df.write.mode("append").parquet(folder),
        start_query,
    )


def replay_exports(
    lines_df: DataFrame, start_query: StartStream, num_batches: int = DELIVERIES
) -> None:
    """Replay export lines in batches of complete files, assigned by hash rather than in file name order."""
    bucket = F.pmod(F.xxhash64("source_file"), num_batches)
    _replay(
        [lines_df.filter(bucket == i) for i in range(num_batches)],
        unpack_exports,
        start_query,
    )


def _replay(
    batches: list[DataFrame],
    write_batch: Callable[[DataFrame, str], None],
    start_query: StartStream,
) -> None:
    """Write each batch to a landing folder and run the stream to completion, resuming from its checkpoint each time."""
    folder = create_scratch_folder(batches[0].sparkSession, "landing")
    for batch_df in batches:
        write_batch(batch_df, folder)
        start_query(folder).awaitTermination()
