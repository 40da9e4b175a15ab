"""Cache of the small lookup tables that are joined to the fact tables."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from feelift.operators.joins import broadcast_if_small
from feelift.operators.spatial import ZoneCover


class LookupCache:
    """Thread-safe cache that lazily builds and sizes each lookup once, for reuse across steps, threads and batches."""

    def __init__(self, **factories: Callable[[], DataFrame | ZoneCover]) -> None:
        self._recipes = factories
        self._locks = {name: threading.Lock() for name in factories}
        self._ready: dict[str, DataFrame | ZoneCover] = {}

    def __getitem__(self, name: str) -> DataFrame | ZoneCover:
        """Return the named lookup, with a broadcast hint if it is small."""
        with self._locks[name]:
            if name not in self._ready:
                lookup = self._recipes[name]()
                self._ready[name] = (
                    lookup
                    if isinstance(lookup, ZoneCover)
                    else broadcast_if_small(lookup)
                )
            return self._ready[name]

    def __contains__(self, name: str) -> bool:
        return name in self._recipes
