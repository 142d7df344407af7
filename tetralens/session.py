"""Create and configure a Spark session, and run independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# Maps (session, config key) to the original value followed by the active overrides.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = Lock()


def build_session(name: str = "tetralens", **config: str) -> SparkSession:
    """Get or create a session. Unspecified settings come from the cluster configuration."""
    defaults = {
        # Recording the Python call site of every column expression triples planning time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(name).config(map=defaults | config).getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values for the duration of a ``with`` block.

    Blocks may overlap across threads; the original value is restored when the last one exits.
    """
    with _conf_lock:
        for key, value in values.items():
            _conf_overrides.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            for key, value in values.items():
                original, *overrides = _conf_overrides.pop((spark, key))
                overrides.remove(value)
                if overrides:
                    _conf_overrides[spark, key] = [original, *overrides]
                if (restored := overrides[-1] if overrides else original) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, restored)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one action's straggler tasks with the start of the next. Job groups, scheduler
    pools and scratch scopes are inherited. Exceptions are raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
