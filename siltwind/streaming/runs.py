"""Helpers for starting streaming queries and reading their outputs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siltwind.storage import files
from siltwind.storage.scratch import scratch_scope


@dataclass(frozen=True)
class StreamRun:
    """A handle to a streaming query and its durable outputs."""

    query: StreamingQuery
    outputs: Mapping[str, Callable[[], DataFrame]]

    def finish(self) -> "StreamRun":
        """Block until the query terminates, and raise if it failed."""
        self.query.awaitTermination()
        return self

    def read(self, output_name: str) -> DataFrame:
        """Return the current contents of the named output."""
        return self.outputs[output_name]()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: str,
    every: str | None,
    **outputs: Callable[[], DataFrame],
) -> StreamRun:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch, checkpointing in ``folder``.

    If ``every`` is a trigger interval such as ``"10 minutes"``, the query runs until stopped.
    Otherwise it processes the available data and exits; the next run resumes from the checkpoint.
    """
    spark = stream.sparkSession
    checkpoint_path = f"{files.plain_path(folder)}/checkpoint"
    success_marker_glob = f"{folder}/*/*/{files.SUCCESS_MARKER}"
    if not files.exists(spark, checkpoint_path) and files.glob_paths(
        spark, success_marker_glob
    ):
        raise files.MissingInputError(
            f"{folder} holds batches but no checkpoint; a new stream needs a new folder"
        )

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return StreamRun(
        writer.trigger(**trigger).foreachBatch(process_batch_with_cleanup).start(),
        outputs,
    )
