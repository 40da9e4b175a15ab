"""Helpers to override Spark SQL settings and collect task metrics from an event log scoped to a block of code."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def settings(spark, **values):
    """Temporarily override ``spark.sql.*`` options. Underscores in keyword names are converted to dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def _capture_event_log(spark, folder: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def rows_moved(spark) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's task metrics once the block exits.

    ``shuffled`` and ``shuffled_bytes`` measure shuffle writes, ``read`` and ``written`` count input and output rows,
    and ``most_written`` is the maximum number of rows written by a single task.
    """
    metrics = Counter()
    with tempfile.TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir)):
            yield metrics
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
                metrics["most_written"] = max(
                    metrics["most_written"],
                    task_metrics["Output Metrics"]["Records Written"],
                )


def get_input_files(df) -> set[str]:
    """Return the paths of the files that the DataFrame's rows are read from."""
    return {row[0] for row in df.selectExpr("input_file_name()").collect()}
