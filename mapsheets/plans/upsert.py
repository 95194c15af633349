"""Keeping a national grid stored by region, and rebuilding one region inside it."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mapsheets.plans.grids import REGION, region_grid
from mapsheets.sources.sinks import path_exists, replace_partition, table_location, write_table

COLUMNS = ["insee_reg", "perimeter_id", "num", "band_row", "band_col", "xmin", "ymin", "xmax", "ymax", "area"]
TABLE = "grid_by_region"


def stored_name(folder: str, table: str = TABLE) -> str:
    """The stored grid of one source folder; other folders have their own."""
    return f"{table}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def rebuild_region(spark: SparkSession, folder: str, region: str, table: str = TABLE) -> DataFrame:
    """Replaces one region's rows of the stored grid; repeats are judged nationally.

    The first run stores every region, and so does a run after one that was stopped before
    it had stored them all. Other runs rewrite only the region's partition, also if no area
    is left in it, so other regions keep their files, and a rerun leaves the same table.
    """
    name = stored_name(folder, table)
    # Spark leaves this marker once a whole table is written
    if not path_exists(spark, f"{table_location(spark, name)}/_SUCCESS"):
        national = region_grid(spark, folder, None, keep=("insee_reg",)).select(*COLUMNS)
        return write_table(national, name, ("insee_reg",)).select(*COLUMNS)
    rebuilt = region_grid(spark, folder, region, keep=("insee_reg",)).select(*COLUMNS)
    return replace_partition(rebuilt, name, "insee_reg", region).select(*COLUMNS)


def grid_upsert_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return rebuild_region(spark, folder, REGION)
