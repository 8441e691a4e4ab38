"""Readers for the archived tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in an archive folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _landing(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: ``<name>.parquet`` and ``<name>-*.parquet`` in ``folder``,
    each a single file or a folder of part files.

    New files that land in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_landing(folder, name))


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Everything ``stream_table`` reads for table ``name``, as a batch."""
    return spark.read.schema(TABLES[name]).parquet(_landing(folder, name))
