"""The grid's intermediate steps as jobs, for inspecting and sizing a cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.functions import geometry as Geo
from mapsheets.layout import DEFAULT, ground_sizes
from mapsheets.operators import grid as G
from mapsheets.operators import reports as R
from mapsheets.operators.crossings import crossings
from mapsheets.plans.grids import REGION, region_perimeters
from mapsheets.operators.validate import set_aside
from mapsheets.session import cut_lineage
from mapsheets.sources.sinks import write_table
from mapsheets.sources.tables import read_table


def perimeter_select(spark: SparkSession, folder: str) -> DataFrame:
    """Every region-28 communes row (nothing dropped or merged) with its bbox."""
    communes = read_table(spark, folder, "communes").where(F.col("insee_reg") == F.lit(REGION))
    return communes.select("gid", F.col("insee_com").alias("perimeter_id"), F.col("nom_com").alias("name"),
                           F.col("insee_reg").alias("region"), *(c.alias(n) for n, c in Geo.bbox("geom").items()))


def perimeter_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Communes rows that cannot be cut, with the first reason, stored as a quarantine
    table; the grid jobs cut exactly the rows not listed here."""
    communes = read_table(spark, folder, "communes")
    rejected = set_aside(communes, "insee_com").select("gid", "insee_com", "reason")
    return write_table(rejected, "commune_quarantine")


def layout_ground_size(spark: SparkSession, folder: str) -> DataFrame:
    """Each page layout's ground steps and footprint sizes in metres; unusable layouts are flagged with nulls."""
    return ground_sizes(read_table(spark, folder, "map_layouts"))


def _sized(spark, folder):
    return G.size_up(region_perimeters(spark, folder, REGION), DEFAULT)


def oversize_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted region-28 area's bbox size, whether it must be cut, and its row count."""
    return _sized(spark, folder).select("perimeter_id", "width", "height", "oversized", "n_rows")


def row_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The horizontal bands that cut each oversized region-28 area into rows."""
    return G.row_bands(_sized(spark, folder), DEFAULT)


def _rows(spark, folder):
    return G.cut_rows(_sized(spark, folder), DEFAULT)


def row_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each oversized area clipped to its row bands, with the rows still too wide flagged."""
    return _rows(spark, folder).select("perimeter_id", "band_row", "xmin", "ymin", "xmax", "ymax",
                                       "area", "wide", "n_cols")


def column_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The vertical bands that cut each wide row piece, centred on that row's own bbox."""
    return G.column_bands(_rows(spark, folder), DEFAULT)


def column_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide row piece clipped to its column bands: the cells of cut rows."""
    return G.cut_columns(_rows(spark, folder), DEFAULT).select(
        "perimeter_id", "band_row", "band_col", "xmin", "ymin", "xmax", "ymax", "area")


def clean_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per cut area: bands that missed the shape, wide rows and the resulting sheets.

    The row pieces are materialised once and feed the row, column and cell counts.
    """
    sized = _sized(spark, folder)
    over = sized.where("oversized").select("perimeter_id", "n_rows")
    rows = cut_lineage(G.cut_rows(sized, DEFAULT))
    per_row = rows.groupBy("perimeter_id").agg(
        F.count("*").alias("_pieces"), F.count(F.when(F.col("wide"), 1)).alias("_wide"),
        F.sum(F.when(F.col("wide"), F.col("n_cols")).otherwise(0)).alias("_col_bands"))
    cells = G.cut_columns(rows, DEFAULT).groupBy("perimeter_id").agg(F.count("*").alias("_cells"))
    out = over.join(per_row, "perimeter_id", "left").join(cells, "perimeter_id", "left").fillna(
        0, ["_pieces", "_wide", "_col_bands", "_cells"])
    narrow = F.col("_pieces") - F.col("_wide")
    return out.select(
        "perimeter_id", "n_rows",
        (F.col("n_rows") - F.col("_pieces")).cast("int").alias("empty_rows"),
        F.col("_wide").cast("int").alias("wide_rows"),
        (F.col("_col_bands") - F.col("_cells")).cast("int").alias("empty_cells"),
        (narrow + F.col("_cells")).cast("long").alias("sheets"))


def cut_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The largest cut region 28 needs: most rows, widest area plus 10, most columns."""
    return R.cut_extremes(_sized(spark, folder), DEFAULT)


def area_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted region-28 area: its area against the summed area of its sheets, built as
    the grid delivers them."""
    per = region_perimeters(spark, folder, REGION).withColumn("area_in", Geo.area("geom"))
    return G.area_sheets(per, DEFAULT, keep=("area_in",), geometry=True).select(
        "perimeter_id", "sheets", "area_in", "area_sheets")


def region_sheet_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How many sheets each accepted region-28 commune needs at 1:25,000."""
    rows = G.area_sheets(region_perimeters(spark, folder, REGION), DEFAULT, keep=("name",))
    return rows.select("perimeter_id", F.col("name").alias("nom_com"), "sheets")


def geometry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every communes row's geometry profile: parts, rings, holes, points, repeats, ring direction, area."""
    return R.geometry_profile(read_table(spark, folder, "communes"))


def single_sheet_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted commune, the most detailed scale at which it fits one sheet of the default frame."""
    return R.single_sheet_scale(region_perimeters(spark, folder, None), DEFAULT)


def crossing_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-drawn areas whose outline crosses itself, how often, and where to start mending."""
    areas = read_table(spark, folder, "drawn_areas")
    found = crossings(areas, "area_id").withColumnRenamed("id", "area_id")
    return found.join(areas.select("area_id", "nom_secteur"), "area_id").select("area_id", "nom_secteur", "n_crossings", "x", "y")
