"""Spark runtime helpers for moving small data and code between the driver and executors."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Set well above the row count of any realistic per-column report.
MAX_REPORT_ROWS = 200_000

Item = TypeVar("Item")
Result = TypeVar("Result")

# Stack of previous values per (session, config key), with one entry per active `configured` block.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_overrides_lock = threading.Lock()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising instead of truncating if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Materialize a per-column report on the driver, checking it is small enough to broadcast."""
    arrow_table = report_df.limit(MAX_REPORT_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_REPORT_ROWS:
        raise ValueError(f"a per-column report has more than {MAX_REPORT_ROWS} rows")
    return report_df.sparkSession.createDataFrame(arrow_table, report_df.schema)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Large scans are returned unchanged. A scan of a few files counts as small even with one
    partition per core, since all of a file's rows may be in a single row group.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = rows.rdd.getNumPartitions()
    if n_partitions > 2 * n_cores:
        return rows
    effective_parallelism = min(n_partitions, len(rows.inputFiles()) or n_partitions)
    return rows.repartition(n_cores) if 2 * effective_parallelism <= n_cores else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Safe for concurrent threads setting the same values."""
    with _conf_overrides_lock:
        for key, value in settings.items():
            _conf_overrides.setdefault((spark, key), []).append(
                spark.conf.get(key, None)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                if (previous_value := _conf_overrides[spark, key].pop()) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)
                if not _conf_overrides[spark, key]:
                    del _conf_overrides[spark, key]


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
