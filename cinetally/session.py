"""SparkSession utilities and default CLI configuration. The library works with any session."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Runtimes are strings. A predicate such as movie_runtime > 120 should skip "n/a", not fail on it.
    "spark.sql.ansi.enabled": "false",
}
MIN_CLUSTER_TASKS = 200

# Narrow rows such as votes expand to over 10x their on-disk size during a sort or aggregation.
TASK_BYTES = 16 << 20
TASK_SIZE_FACTORS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2,
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_settings_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return (
        re.fullmatch(r"local(-cluster)?(\[.*\])?", spark.sparkContext.master)
        is not None
    )


def task_slots(spark: SparkSession) -> int:
    """Return the target parallelism, with a minimum on clusters as executors may not have started yet."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, MIN_CLUSTER_TASKS)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the known source table sizes of ``rows`` from plan statistics, without running a job."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Other threads see it, so it must not affect results."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the number of ``TASK_BYTES`` partitions, given a shuffle roughly doubles the input size."""
    return 2 * estimate_input_bytes(rows) // TASK_BYTES


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit partition sizes while computing ``rows``, so the task count scales with the input size.

    Stricter session settings are preserved. Contexts may overlap, including across threads; the last
    one to exit restores the original settings.
    """
    spark = rows.sparkSession
    num_partitions = estimate_shuffle_partitions(rows)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes

    def override_setting(name: str, value: int) -> None:
        _saved_settings.setdefault(spark, {}).setdefault(
            name, spark.conf.get(name, None)
        )
        spark.conf.set(name, value)

    try:
        with _settings_lock:
            _active_contexts[spark] += 1
            for name, factor in TASK_SIZE_FACTORS.items():
                if parse_bytes(spark.conf.get(name)) > factor * TASK_BYTES:
                    override_setting(name, factor * TASK_BYTES)
            if int(spark.conf.get(SHUFFLE_PARTITIONS)) < num_partitions:
                override_setting(SHUFFLE_PARTITIONS, num_partitions)
        yield
    finally:
        with _settings_lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for name, value in _saved_settings.pop(spark, {}).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` configuration override the defaults.

    The Spark UI opens a port, so it is disabled unless ``settings`` enables it.
    """
    settings = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName("cinetally").config(map=settings).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if name not in settings and not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
