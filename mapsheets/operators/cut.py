"""The cut: clips shapes to bands with the clip kernel, one Arrow batch at a time.

Each input row carries a geometry and the ascending band edges along one axis; each
output row is one non-empty band piece with its bounding box and area. All other input
columns pass through unchanged, so keys and attributes follow their pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mapsheets.functions.clip import prepare, sheet_pieces_of, sheet_stats, split_bands, stats
from mapsheets.schema import GEOM
from mapsheets.session import ship_code


def batch_points(geom):
    poly_off = geom.offsets.to_numpy()
    rings = geom.values
    ring_off = rings.offsets.to_numpy()
    pts = rings.values
    pt_off = pts.offsets.to_numpy()
    xy_struct = pts.values
    xy = np.column_stack([xy_struct.field("x").to_numpy(zero_copy_only=False),
                          xy_struct.field("y").to_numpy(zero_copy_only=False)])
    return poly_off, ring_off, pt_off, xy


def row_polygons(poly_off, ring_off, pt_off, xy, row):
    polys = []
    for p in range(poly_off[row], poly_off[row + 1]):
        rings = []
        for r in range(ring_off[p], ring_off[p + 1]):
            rings.append(xy[pt_off[r]:pt_off[r + 1]])
        polys.append(rings)
    return polys


def geom_array(pieces) -> pa.Array:
    """Builds the nested Arrow array of a list of multipolygons (closed rings)."""
    poly_off, ring_off, pt_off = [0], [0], [0]
    chunks = []
    n_pts = 0
    for mp in pieces:
        for poly in mp:
            for ring in poly:
                # each ring is stored closed: its points, then its first point again
                chunks.append(ring)
                chunks.append(ring[:1])
                n_pts += len(ring) + 1
                pt_off.append(n_pts)
            ring_off.append(len(pt_off) - 1)
        poly_off.append(len(ring_off) - 1)
    xy = np.concatenate(chunks) if chunks else np.empty((0, 2))
    pts = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], names=["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(pt_off, pa.int32()), pts)
    polys = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), rings)
    return pa.ListArray.from_arrays(pa.array(poly_off, pa.int32()), polys)


STATS = ["xmin", "ymin", "xmax", "ymax", "area"]


def _cutter(axis: int, geom_col: str, edges_col: str, band_col: str, keep: list, has_stats: bool):
    names = keep + [band_col, geom_col] + STATS

    def run(batches):
        for batch in batches:
            geom = batch.column(geom_col)
            edges = batch.column(edges_col)
            has_geom = geom.is_valid().to_numpy(zero_copy_only=False)
            has_edges = edges.is_valid().to_numpy(zero_copy_only=False)
            if has_stats:
                passing = np.flatnonzero(has_geom & ~has_edges)
                if len(passing):
                    idx = pa.array(passing, pa.int64())
                    cols = [batch.column(c).take(idx) for c in keep]
                    cols.append(pa.array(np.ones(len(passing), dtype=np.int32)))
                    cols.append(geom.take(idx))
                    cols.extend(batch.column(c).take(idx) for c in STATS)
                    yield pa.RecordBatch.from_arrays(cols, names=names)
            poly_off, ring_off, pt_off, xy = batch_points(geom)
            e_off = edges.offsets.to_numpy()
            e_val = edges.values.to_numpy(zero_copy_only=False)
            rows, bands, pieces, boxes = [], [], [], []
            for i in np.flatnonzero(has_geom & has_edges):
                polys = prepare(row_polygons(poly_off, ring_off, pt_off, xy, i))
                if not polys:
                    continue
                for band, piece in split_bands(polys, axis, e_val[e_off[i]:e_off[i + 1]]):
                    rows.append(i)
                    bands.append(band)
                    pieces.append(piece)
                    boxes.append(stats(piece))
            idx = pa.array(rows, pa.int64())
            cols = [batch.column(c).take(idx) for c in keep]
            box = np.array(boxes, dtype=np.float64).reshape(-1, 5)
            cols.append(pa.array(bands, pa.int32()))
            cols.append(geom_array(pieces))
            cols.extend(pa.array(box[:, k]) for k in range(5))
            yield pa.RecordBatch.from_arrays(cols, names=names)
    return run


def cut(df: DataFrame, axis: int, band_col: str, geom_col: str = "geom", edges_col: str = "edges") -> DataFrame:
    """Clips each row's geometry to the bands between its ``edges`` along ``axis``.

    ``axis`` is 0 to cut by x (columns) and 1 to cut by y (rows). Returns the other
    input columns, ``band_col`` (1-based band index), the piece as ``geom`` and its
    ``xmin, ymin, xmax, ymax, area``. Bands the shape misses yield no row; parts of zero
    area are dropped. When the input already holds ``xmin .. area``, a row with null
    ``edges`` passes through whole as band 1, without crossing into the clip.
    """
    ship_code()
    has_stats = all(c in df.columns for c in STATS)
    keep = [f.name for f in df.schema.fields if f.name not in (geom_col, edges_col, *STATS)]
    fields = [df.schema[c] for c in keep]
    fields += [T.StructField(band_col, T.IntegerType()), T.StructField(geom_col, GEOM)]
    fields += [T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax", "area")]
    return df.mapInArrow(_cutter(axis, geom_col, edges_col, band_col, keep, has_stats), T.StructType(fields))


def _sheet_cutter(keep: list, geometry: bool, empty: bool):
    names = keep + ["num", "sheet_count", "band_row", "band_col"] + (["geom"] if geometry else []) + STATS

    def markers(batch, rows):
        """One row per shape without any sheet: num 0 and no piece."""
        idx = pa.array(rows, pa.int64())
        zero_l = pa.array(np.zeros(len(rows), dtype=np.int64))
        zero = pa.array(np.zeros(len(rows), dtype=np.int32))
        cols = [batch.column(c).take(idx) for c in keep] + [zero_l, zero_l, zero, zero]
        if geometry:
            cols.append(pa.nulls(len(rows), batch.column("geom").type))
        cols.extend(pa.nulls(len(rows), pa.float64()) for _ in STATS)
        return pa.RecordBatch.from_arrays(cols, names=names)

    def run(batches):
        for batch in batches:
            geom = batch.column("geom")
            edges = batch.column("edges")
            has_edges = edges.is_valid().to_numpy(zero_copy_only=False)
            has_points = batch.column("xmin").is_valid().to_numpy(zero_copy_only=False)
            # a shape that fits is one sheet as it stands, even if it encloses no ground
            passing = np.flatnonzero(~has_edges & has_points)
            if empty and np.any(~has_edges & ~has_points):
                yield markers(batch, np.flatnonzero(~has_edges & ~has_points))
            if len(passing):
                idx = pa.array(passing, pa.int64())
                one = pa.array(np.ones(len(passing), dtype=np.int32))
                one_l = pa.array(np.ones(len(passing), dtype=np.int64))
                cols = [batch.column(c).take(idx) for c in keep] + [one_l, one_l, one, one]
                if geometry:
                    cols.append(geom.take(idx))
                cols.extend(batch.column(c).take(idx) for c in STATS)
                yield pa.RecordBatch.from_arrays(cols, names=names)
            todo = np.flatnonzero(has_edges & geom.is_valid().to_numpy(zero_copy_only=False))
            if not len(todo):
                continue
            poly_off, ring_off, pt_off, xy = batch_points(geom)
            e_off = edges.offsets.to_numpy()
            e_val = edges.values.to_numpy(zero_copy_only=False)
            steps = batch.column("step_w").to_numpy(zero_copy_only=False)
            rows, nums, counts, cells, pieces, boxes = [], [], [], [], [], []
            none = []
            for i in todo:
                polys = prepare(row_polygons(poly_off, ring_off, pt_off, xy, i))
                if not polys:
                    none.append(i)
                    continue
                row_edges = e_val[e_off[i]:e_off[i + 1]]
                if geometry:
                    found = [(r, c, p, stats(p)) for r, c, p in sheet_pieces_of(polys, row_edges, float(steps[i]))]
                    found = [f for f in found if f[3][4] > 0]
                else:
                    found = [(r, c, None, b) for r, c, b in sheet_stats(polys, row_edges, float(steps[i]))]
                if not found:
                    none.append(i)
                for k, (r, c, p, b) in enumerate(found):
                    rows.append(i)
                    nums.append(k + 1)
                    counts.append(len(found))
                    cells.append((r, c))
                    pieces.append(p)
                    boxes.append(b)
            idx = pa.array(rows, pa.int64())
            cols = [batch.column(c).take(idx) for c in keep]
            rc = np.array(cells, dtype=np.int32).reshape(-1, 2)
            box = np.array(boxes, dtype=np.float64).reshape(-1, 5)
            cols += [pa.array(nums, pa.int64()), pa.array(counts, pa.int64()), pa.array(rc[:, 0]), pa.array(rc[:, 1])]
            if geometry:
                cols.append(geom_array(pieces))
            cols.extend(pa.array(box[:, k]) for k in range(5))
            yield pa.RecordBatch.from_arrays(cols, names=names)
            if empty and none:
                yield markers(batch, none)
    return run


def cut_sheets(df: DataFrame, geometry: bool = True, empty: bool = False) -> DataFrame:
    """Cuts each shape into its numbered sheets, in one Python call per shape.

    Input rows carry ``geom``, ``xmin .. area``, the column step ``step_w`` and the row
    ``edges``; a row with null ``edges`` fits one sheet and passes whole (or vanishes
    when it has no points). A shape is cut into rows, each row wider than ``step_w`` into
    columns, and its non-empty pieces are numbered 1..N in (row, column) order. Returns
    the other input columns with ``num``, ``sheet_count`` (N), ``band_row``,
    ``band_col``, the piece ``geom`` (when ``geometry``) and ``xmin .. area``. Without
    ``geometry`` the cells of wide rows are measured but never built. With ``empty``, a
    shape that yields no sheet at all gives one row with ``num`` 0 and no piece, so that
    per-area summaries see every area in the same pass.
    """
    ship_code()
    keep = [f.name for f in df.schema.fields if f.name not in ("geom", "edges", "step_w", *STATS)]
    fields = [df.schema[c] for c in keep]
    fields += [T.StructField("num", T.LongType()), T.StructField("sheet_count", T.LongType()),
               T.StructField("band_row", T.IntegerType()), T.StructField("band_col", T.IntegerType())]
    if geometry:
        fields.append(T.StructField("geom", GEOM))
    fields += [T.StructField(c, T.DoubleType()) for c in STATS]
    return df.mapInArrow(_sheet_cutter(keep, geometry, empty), T.StructType(fields))
