"""Job defaults, argument validation and Spark settings shared across the library."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults for the top-words jobs: the top five words per five-second window.
DEFAULT_WINDOW_SECONDS = 5
DEFAULT_K = 5

# Number of active session_defaults contexts using each (session, config key).
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNTS_LOCK = threading.Lock()


def check_k(k: int) -> int:
    """Validate that ``k`` is a positive integer and return it."""
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a whole number of at least 1, got {k!r}")
    return k


def positive_duration_ms(seconds: float, param_name: str = "window_seconds") -> int:
    """Validate a positive duration, such as a window length, and convert it to milliseconds."""
    milliseconds = round(seconds * 1000)
    if milliseconds < 1:
        raise ValueError(
            f"{param_name} must be positive (one millisecond at least), got {seconds!r}"
        )
    return milliseconds


def non_negative_duration_ms(seconds: float, param_name: str) -> int:
    """Validate a non-negative duration, such as the allowed lateness, and convert it to milliseconds."""
    if seconds < 0:
        raise ValueError(f"{param_name} must not be negative, got {seconds!r}")
    return round(seconds * 1000)


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def task_slots(spark: SparkSession) -> int:
    """Estimate the number of tasks that can run concurrently.

    An autoscaling cluster may have very few cores when a job starts, so on a cluster the number of shuffle
    partitions is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_machine(spark) else max(cores, shuffle_partitions(spark))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, leaving the caller's queries unaffected."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply default Spark settings. Values set by the user take precedence.

    Contexts may overlap, including across threads: a default is unset when the last context using it exits.
    """
    with _REF_COUNTS_LOCK:
        managed_keys = [
            key
            for key in defaults
            if (spark, key) in _ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, defaults[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
