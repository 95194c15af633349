"""Annotation jobs over the region-28 grid: what a renderer prints on each sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.layout import DEFAULT
from mapsheets.operators import annotate as A
from mapsheets.operators.assemble import DEFAULT_THEME
from mapsheets.plans.grids import REGION, region_grid
from mapsheets.session import cut_lineage
from mapsheets.sources.sinks import replace_table, write_table


def _titled(spark: SparkSession, folder: str) -> DataFrame:
    """Region-28 sheets with ``sheet_count`` and ``title`` (the area's name as stored,
    carried through the cut, so no second scan of the area layer is needed)."""
    grid = region_grid(spark, folder, REGION, keep=("name",), counts=True)
    return grid.withColumnRenamed("name", "title")


def annotated_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every region-28 sheet with title, "n of N" label, export file name and footprint."""
    sheets = A.with_footprint(A.with_label(_titled(spark, folder)), DEFAULT)
    return sheets.select("perimeter_id", "num", "sheet_count", "title", "label", "file_name",
                         "fxmin", "fymin", "fxmax", "fymax")


def atlas_sheet_table(spark: SparkSession, folder: str) -> DataFrame:
    """The annotated sheets, stored as the table a renderer reads."""
    return write_table(annotated_sheets(spark, folder), "atlas_sheet_table")


def sheet_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each region-28 sheet with its title: the area's name exactly as stored (null if none)."""
    return region_grid(spark, folder, REGION, keep=("name",)).select(
        "perimeter_id", "num", F.col("name").alias("title"))


def sheet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each region-28 sheet with N, the number of sheets of its area, for "n of N" marks."""
    return region_grid(spark, folder, REGION, counts=True).select("perimeter_id", "num", "sheet_count")


def sheet_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each region-28 sheet's printed label "title (n/N)" and export file name "<id>_<n>.pdf"."""
    return A.with_label(_titled(spark, folder)).select("perimeter_id", "num", "label", "file_name")


def sheet_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each region-28 sheet's ground footprint: the whole frame centred on its piece, as a box and a closed ring."""
    return A.with_footprint(region_grid(spark, folder, REGION), DEFAULT, ring=True).select(
        "perimeter_id", "num", "fxmin", "fymin", "fxmax", "fymax", "footprint")


def sheet_locator(spark: SparkSession, folder: str) -> DataFrame:
    """For each region-28 sheet, the footprints of every sheet of its area, the current one marked, for the locator inset."""
    sheets = region_grid(spark, folder, REGION).select("perimeter_id", "num", "xmin", "ymin", "xmax", "ymax")
    return A.locator(cut_lineage(sheets), DEFAULT)


def sheet_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each region-28 sheet, the adjoining sheets of its area, for "continued on sheet n" marks."""
    sheets = region_grid(spark, folder, REGION).select("perimeter_id", "num", "band_row", "band_col", "xmin", "xmax")
    return A.neighbours(cut_lineage(sheets), DEFAULT)


def render_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One self-contained work order per area of every region, for an outside renderer; replaces the stored ones in one step."""
    sheets = region_grid(spark, folder, None, keep=("name",), counts=True).withColumnRenamed("name", "title")
    return replace_table(A.work_orders(cut_lineage(sheets), DEFAULT_THEME, DEFAULT), "render_work_orders")


def footprint_wkb(spark: SparkSession, folder: str) -> DataFrame:
    """Each region-28 footprint as a well-known-binary polygon, the form desktop map tools load."""
    return A.with_footprint(region_grid(spark, folder, REGION), DEFAULT).select(
        "perimeter_id", "num", A.box_wkb().alias("wkb"))


def atlas_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Per region-28 area, its sheet count and the extent of all its footprints, for an overview map."""
    fp = A.with_footprint(region_grid(spark, folder, REGION), DEFAULT)
    return fp.groupBy("perimeter_id").agg(
        F.count("*").alias("sheets"), F.min("fxmin").alias("exmin"), F.min("fymin").alias("eymin"),
        F.max("fxmax").alias("exmax"), F.max("fymax").alias("eymax"))


def ambiguous_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Region-28 titles that read the same for several areas (after NFC and trimming), so labels need a qualifier."""
    return A.ambiguous_titles(sheet_titles(spark, folder))


def sheet_fill_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Each region-28 sheet's area against one ground step, to spot near-empty pages."""
    cell = DEFAULT.step_w * DEFAULT.step_h
    return region_grid(spark, folder, REGION).select(
        "perimeter_id", "num", "area", (F.col("area") / F.lit(cell)).alias("fill"))
