"""Exactly-once ``foreachBatch`` sink for ``TableStore`` tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feelift.config import ExperimentConfig
from feelift.incremental.batches import build_parameter_labels
from feelift.sources.store import Labels, TableStore


def start_table_sink(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Labels], None],
    every: str | None,
    config: ExperimentConfig | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and the labels to commit to table ``name``.

    Spark replays the last batch after a failure. The batch ID is committed atomically with the data, so
    a batch that is already in the table is detected and skipped. Data overwritten by a batch remains
    readable until the next batch starts.
    """
    parameter_labels = build_parameter_labels(store, name, config)

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.labels(name).get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{name} holds batch {last_batch_id}, but its checkpoint is back at batch {batch_id}"
            )
        if batch_id > last_batch_id:
            store.remove_replaced(name)
            process_batch(batch_df, {"batch": batch_id, **parameter_labels})
        else:
            # Consume the replayed batch: Spark commits streaming state only once all of its rows have been computed.
            batch_df.write.format("noop").mode("append").save()

    return (
        build_checkpointed_writer(store, name, stream_df, every)
        .foreachBatch(process_batch_once)
        .start()
    )


def get_checkpoint_path(store: TableStore, name: str) -> str:
    return f"{store.root}/{name}/checkpoint"


def build_checkpointed_writer(
    store: TableStore, name: str, stream_df: DataFrame, every: str | None
) -> DataStreamWriter:
    """Return a writer that resumes from the table's checkpoint, with a processing-time or available-now trigger."""
    trigger_options = (
        {"availableNow": True} if every is None else {"processingTime": every}
    )
    return stream_df.writeStream.option(
        "checkpointLocation", get_checkpoint_path(store, name)
    ).trigger(**trigger_options)
