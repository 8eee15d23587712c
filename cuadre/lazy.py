"""Named pipeline steps that are built lazily and memoized for downstream use."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps
from threading import RLock
from typing import Any

from pyspark.sql import SparkSession

from cuadre.scratch import materialize
from cuadre.session import run_concurrently


class Steps:
    """Thread-safe base class for pipelines whose attributes are interdependent DataFrames."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._built: dict[str, Any] = {}
        self._kept: set[str] = set()
        self._locks: dict[str, RLock] = {}

    def once(self, name: str, build: Callable[[], Any]) -> Any:
        """Return the memoized value for ``name``, calling ``build`` on first access."""
        with self._locks.setdefault(name, RLock()):
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    def keep(self, *names: str) -> None:
        """Materialize the named steps so that downstream steps can reuse them without recomputation."""
        run_concurrently(
            self.spark,
            *(
                partial(self._keep_one, name)
                for name in names
                if name not in self._kept
            ),
        )

    def is_kept(self, name: str) -> bool:
        """Return whether the named step is materialized and can be read without recomputation."""
        return name in self._kept

    def _keep_one(self, name: str) -> None:
        with self._locks.setdefault(name, RLock()):
            if name not in self._kept:
                self._built[name] = materialize(getattr(self, name))
                self._kept.add(name)


def step(method: Callable[[Any], Any]) -> property:
    """Turn a :class:`Steps` method into a memoized property."""
    return property(
        wraps(method)(
            lambda pipeline: pipeline.once(method.__name__, partial(method, pipeline))
        )
    )
