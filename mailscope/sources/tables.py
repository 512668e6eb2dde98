"""Parquet tables of the analytics store, one file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet. Other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    File stream sources accept only folders or globs; wrapping the last
    character in a class lets a single landed file be streamed as-is.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
