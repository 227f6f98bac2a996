"""A streaming sink that commits each micro-batch as one warehouse release."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.warehouse import Release, Snapshot, Warehouse

Step = Callable[[Release, DataFrame], None]


def build_warehouse_writer(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: Step,
    on_commit: Callable[[Snapshot], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that runs ``step`` on every micro-batch. The caller sets the trigger and starts it.

    Spark may replay the last batch after a restart, so ``step`` must be idempotent: it has to check the stored tables
    for records it has already processed, as it must anyway to deduplicate the feed. Those tables replace in-memory
    state and watermarks, so late data is never dropped. ``on_commit`` is called with each committed release.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with warehouse.release(patch=True) as release:
            step(release, batch_df)
        if on_commit:
            on_commit(release)

    return df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the stream last ran, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
