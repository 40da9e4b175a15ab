"""Distribute this package to executors that do not have it installed."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from feelift.sources.files import FileSystem
from feelift.sources.scratch import get_checkpoint_dir

_PACKAGE = "feelift"
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors, once per application. Call this before defining a UDF."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_modules(archive, files(_PACKAGE), _PACKAGE)
        checkpoint_dir = get_checkpoint_dir(spark)
        zip_name = f"{_PACKAGE}-{uuid.uuid4().hex[:12]}.zip"
        FileSystem(spark, checkpoint_dir).publish(
            checkpoint_dir, zip_name, zip_buffer.getvalue()
        )
        spark.sparkContext.addPyFile(f"{checkpoint_dir}/{zip_name}")
        _shipped_contexts.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
