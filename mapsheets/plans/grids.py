"""Grid jobs: read an area layer, set aside what cannot be cut, cut, number, store.

Every job takes the Spark session and the folder holding the tables, and returns the
stored result read back. Stored tables live under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.layout import DEFAULT, PER_ROW, Layout, ground_sizes
from mapsheets.operators import grid as G
from mapsheets.operators.validate import accepted
from mapsheets.sources.sinks import read_grid, write_grid, write_table
from mapsheets.sources.tables import as_perimeters, read_table

# The region an atlas of one region is made for by default.
REGION = "28"


def region_perimeters(spark: SparkSession, folder: str, region: str | None = REGION,
                      extra: tuple = ("insee_reg",)) -> DataFrame:
    """Accepted communes, kept to one region; repeated codes are judged over all rows."""
    communes = read_table(spark, folder, "communes")
    everything = as_perimeters(communes, "insee_com", "nom_com", extra=extra)
    chosen = everything if region is None else everything.where(F.col("insee_reg") == F.lit(region))
    return accepted(chosen, universe=everything)


def region_grid(spark: SparkSession, folder: str, region: str | None = REGION, layout: Layout = DEFAULT,
                gid: bool = False, keep: tuple = (), geometry: bool = False, counts: bool = False) -> DataFrame:
    """Sheets of the accepted communes of one region (all regions when None); piece
    geometry only when asked for, as most jobs need only bbox and area."""
    extra = tuple(c for c in dict.fromkeys(("insee_reg",) + keep) if c != "name")
    return G.sheet_grid(region_perimeters(spark, folder, region, extra), layout, keep=keep, gid=gid,
                        geometry=geometry, counts=counts)


def sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: region-28 communes cut at the default layout, stored and read back."""
    grid = region_grid(spark, folder, REGION, gid=True, geometry=True)
    return write_grid(grid, "sheet_grid")


def national_sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid of every accepted commune of every region, stored as one national table."""
    grid = region_grid(spark, folder, None, gid=True, keep=("insee_reg",), geometry=True)
    return write_grid(grid, "national_sheet_grid").select(
        "gid", "insee_reg", "perimeter_id", "num", "band_row", "band_col",
        "xmin", "ymin", "xmax", "ymax", "area", "geom")


def _layer_grid(spark: SparkSession, folder: str, table: str, id_col: str, name_col: str) -> DataFrame:
    layer = as_perimeters(read_table(spark, folder, table), id_col, name_col)
    grid = G.sheet_grid(accepted(layer), DEFAULT)
    return write_grid(grid, table + "_sheet_grid")


def epci_sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Inter-municipal bodies; null or repeated codes (copies included) are set aside."""
    return _layer_grid(spark, folder, "epci", "siren_epci", "nom_epci")


def departement_sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid of every department polygon: few areas, hundreds of sheets each."""
    return _layer_grid(spark, folder, "departements", "insee_dep", "nom_dep")


def admin_region_sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The grid of every region polygon: the most skewed grid, over a thousand sheets per area."""
    return _layer_grid(spark, folder, "admin_regions", "insee_reg", "nom_reg")


def grid_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the region-28 grid, replacing any earlier content, and reads it back."""
    grid = region_grid(spark, folder, REGION, gid=True, geometry=True)
    written = write_grid(grid, "grid_roundtrip")
    return read_grid(spark, "grid_roundtrip", written.schema).select(*grid.columns)


def usable_layouts(spark: SparkSession, folder: str) -> list:
    """All usable page layouts, as ``(layout_id, Layout)``. They are settings, five short values each."""
    table = read_table(spark, folder, "map_layouts")
    rows = ground_sizes(table).where("usable").select("layout_id").join(table, "layout_id").collect()
    return sorted((r["layout_id"], Layout(r["frame_width_mm"], r["frame_height_mm"], r["overlap_mm"], r["scale"]))
                  for r in rows)


def layouts_grid(spark: SparkSession, folder: str, region: str | None, keep: tuple = (),
                 gid: bool = True) -> DataFrame:
    """The grid of accepted communes under every usable layout, in one pass; ``gid``
    runs within each layout."""
    extra = tuple(c for c in dict.fromkeys(("insee_reg",) + keep) if c != "name")
    per = region_perimeters(spark, folder, region, extra)
    return G.sheet_grid(per, PER_ROW, keep=("layout_id", "scale") + keep, gid=gid, geometry=False,
                        group="layout_id", layouts=usable_layouts(spark, folder))


def multi_layout_sheet_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The region-28 grid under every usable layout, stored with one partition per layout."""
    grid = layouts_grid(spark, folder, REGION)
    return write_table(grid, "multi_layout_sheet_grid", partition_by=("layout_id",)).select(
        "layout_id", "gid", "perimeter_id", "num", "band_row", "band_col",
        "xmin", "ymin", "xmax", "ymax", "area")
