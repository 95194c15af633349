"""Stored tables: grids replaced in full, grids kept by region, quarantine tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from mapsheets.session import table_path


def table_location(spark: SparkSession, name: str) -> str:
    return table_path(spark, name)


def write_table(df: DataFrame, name: str, partition_by: tuple = ()) -> DataFrame:
    """Replaces the stored table ``name`` in full and returns it read back."""
    spark = df.sparkSession
    path = table_location(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate result to a folder of its own and returns it read back, so that
    later steps are planned from its real size."""
    return write_table(df, f"{name}/{uuid.uuid4().hex}")


def _versions(spark: SparkSession, name: str, marker: str = "") -> list[int]:
    """The numbers of a stored table's versions that hold ``marker``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = jvm.org.apache.hadoop.fs.Path(f"{table_location(spark, name)}/version-*{marker}")
    paths = found.getFileSystem(conf).globStatus(found) or []
    return sorted(int(re.search(r"version-(\d+)", str(p.getPath()))[1]) for p in paths)


def current_version(spark: SparkSession, name: str) -> str:
    """The folder of a table's newest complete version."""
    return f"{table_location(spark, name)}/version-{_versions(spark, name, '/_SUCCESS')[-1]}"


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replaces the stored table ``name`` in one step and returns it read back.

    Each run writes a version of its own. It counts from the moment that Spark marks it as
    complete, so readers see the old or the new table, also after a stop. Older versions stay
    for those who still read them.
    """
    spark = df.sparkSession
    number = max(_versions(spark, name), default=0) + 1
    path = f"{table_location(spark, name)}/version-{number}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_grid(grid: DataFrame, name: str) -> DataFrame:
    """Replaces a stored grid in full and in one step. The grid arrives range-partitioned and
    sorted by (perimeter_id, num), so its files hold rows in (perimeter_id, band_row, band_col)
    order; returns the stored grid."""
    return replace_table(grid, name)


def read_grid(spark: SparkSession, name: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current_version(spark, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replace_partition(df: DataFrame, name: str, column: str, value: str) -> DataFrame:
    """Rewrites the rows of one partition of a stored table, down to none if ``df`` is empty;
    other partitions' files stay untouched. Returns the whole table."""
    spark = df.sparkSession
    path = table_location(spark, name)
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
