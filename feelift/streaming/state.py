"""Live tables backed by the state store of a streaming aggregation.

Spark holds one row per key in its state store, updates only the keys present in each micro-batch, and commits the
state together with the batch's offsets. There is no watermark, so late data is never dropped. The state is queried
through Spark's state data source, so nothing is written twice and the cost of a batch depends only on its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feelift.config import ExperimentConfig
from feelift.incremental.batches import build_parameter_labels
from feelift.sources.files import FileSystem
from feelift.sources.store import TableStore
from feelift.streaming.sink import get_checkpoint_path, build_checkpointed_writer


def start_stateful_aggregation(
    store: TableStore,
    name: str,
    aggregated_df: DataFrame,
    every: str | None,
    config: ExperimentConfig | None = None,
) -> StreamingQuery:
    """Start a query that maintains a streaming aggregation in the state store.

    The aggregation must group by plain columns and use at most one each of ``min``, ``max``, ``count`` and integer
    ``sum``, because Spark names the state fields after the grouping columns and aggregate functions.
    """
    store.set_labels(
        name,
        {
            **build_parameter_labels(store, name, config),
            "columns": aggregated_df.schema.jsonValue(),
        },
    )
    return (
        build_checkpointed_writer(store, name, aggregated_df, every)
        .outputMode("update")
        .format("noop")
        .start()
    )


def read_state(store: TableStore, name: str) -> DataFrame:
    """Read the aggregation state as of the last committed batch. The query may be running or stopped."""
    if "columns" not in (labels := store.labels(name)):
        raise FileNotFoundError(f"no live table {name} in {store.root}")
    schema = StructType.fromJson(labels["columns"])
    checkpoint_path = get_checkpoint_path(store, name)
    if not FileSystem(store.spark, checkpoint_path).names(f"{checkpoint_path}/commits"):
        return store.spark.createDataFrame([], schema)
    state_df = store.spark.read.format("statestore").load(checkpoint_path)
    field_paths = (
        f"{struct_col}.{name}"
        for struct_col in ("key", "value")
        for name in state_df.schema[struct_col].dataType.names
    )
    return state_df.select(*field_paths).toDF(*schema.names)
