"""Spark schemas of the atlas tables and of the geometry column.

A geometry is a MultiPolygon stored as nested arrays: polygons, then rings (shell first,
then holes), then points. Rings are closed. Coordinates are planar metres.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
GEOM = T.ArrayType(POLYGON)

COMMUNES = T.StructType([
    T.StructField("gid", T.LongType()),
    T.StructField("insee_com", T.StringType()),
    T.StructField("nom_com", T.StringType()),
    T.StructField("insee_dep", T.StringType()),
    T.StructField("insee_reg", T.StringType()),
    T.StructField("siren_epci", T.StringType()),
    T.StructField("geom", GEOM),
])

EPCI = T.StructType([
    T.StructField("siren_epci", T.StringType()),
    T.StructField("nom_epci", T.StringType()),
    T.StructField("nature", T.StringType()),
    T.StructField("insee_dep", T.StringType()),
    T.StructField("geom", GEOM),
])

DEPARTEMENTS = T.StructType([
    T.StructField("insee_dep", T.StringType()),
    T.StructField("nom_dep", T.StringType()),
    T.StructField("insee_reg", T.StringType()),
    T.StructField("geom", GEOM),
])

ADMIN_REGIONS = T.StructType([
    T.StructField("insee_reg", T.StringType()),
    T.StructField("nom_reg", T.StringType()),
    T.StructField("geom", GEOM),
])

STUDY_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("nom_etude", T.StringType()),
    T.StructField("insee_reg", T.StringType()),
    T.StructField("geom", GEOM),
])

DRAWN_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("nom_secteur", T.StringType()),
    T.StructField("geom", GEOM),
])

MAP_LAYOUTS = T.StructType([
    T.StructField("layout_id", T.StringType()),
    T.StructField("frame_width_mm", T.DoubleType()),
    T.StructField("frame_height_mm", T.DoubleType()),
    T.StructField("overlap_mm", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

# The columns Spark's binaryFile source returns for a listed file.
SHEET_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "communes": COMMUNES,
    "epci": EPCI,
    "departements": DEPARTEMENTS,
    "admin_regions": ADMIN_REGIONS,
    "study_areas": STUDY_AREAS,
    "drawn_areas": DRAWN_AREAS,
    "map_layouts": MAP_LAYOUTS,
    "sheet_files": SHEET_FILES,
}

BBOX = ("xmin", "ymin", "xmax", "ymax")
