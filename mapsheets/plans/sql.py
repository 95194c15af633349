"""Reference SQL (DuckDB dialect) for the jobs that need no clipping.

Each statement reads the tables as views under their own names and states what the
job returns; the tests run both and compare. Jobs that clip shapes have no entry here;
they are checked against an independent geometry engine instead.
"""

from __future__ import annotations

# Accepted communes: a code found on exactly one row, and a non-empty geometry.
_ACCEPTED = """
accepted AS (
  SELECT * FROM communes
  WHERE insee_com IS NOT NULL AND geom IS NOT NULL AND len(geom) > 0
    AND insee_com NOT IN (SELECT insee_com FROM communes WHERE insee_com IS NOT NULL
                          GROUP BY insee_com HAVING count(*) > 1))"""

_BBOX = """
  list_min(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS xmin,
  list_min(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS ymin,
  list_max(list_transform(flatten(flatten(geom)), lambda p: p.x)) AS xmax,
  list_max(list_transform(flatten(flatten(geom)), lambda p: p.y)) AS ymax"""

# Region-28 accepted areas with their size at the default 5425 x 4078.125 m step.
_SIZED = "WITH" + _ACCEPTED + """,
boxed AS (SELECT insee_com AS perimeter_id,""" + _BBOX + """ FROM accepted WHERE insee_reg = '28'),
sized AS (
  SELECT *, xmax - xmin AS width, ymax - ymin AS height,
         (xmax - xmin > 5425.0 OR ymax - ymin > 4078.125) AS oversized FROM boxed),
rowed AS (
  SELECT *, CASE WHEN oversized THEN CAST(floor(height / 4078.125) + 1 AS INTEGER) ELSE 1 END AS n_rows
  FROM sized)
"""

PERIMETER_SELECT_SQL = """
SELECT gid, insee_com AS perimeter_id, nom_com AS name, insee_reg AS region,""" + _BBOX + """
FROM communes WHERE insee_reg = '28'
"""

PERIMETER_VALIDATION_SQL = """
WITH counts AS (SELECT insee_com, count(*) AS n FROM communes WHERE insee_com IS NOT NULL GROUP BY insee_com),
reasoned AS (
  SELECT c.gid, c.insee_com,
         CASE WHEN c.insee_com IS NULL THEN 'null_id'
              WHEN n > 1 THEN 'repeated_id'
              WHEN c.geom IS NULL THEN 'null_geom'
              WHEN len(c.geom) = 0 THEN 'empty_geom' END AS reason
  FROM communes c LEFT JOIN counts USING (insee_com))
SELECT gid, insee_com, reason FROM reasoned WHERE reason IS NOT NULL
"""

LAYOUT_GROUND_SIZE_SQL = """
WITH checked AS (
  SELECT *, coalesce(frame_width_mm IS NOT NULL AND frame_height_mm IS NOT NULL AND overlap_mm IS NOT NULL
                     AND scale IS NOT NULL AND NOT isnan(scale) AND NOT isnan(overlap_mm)
                     AND scale > 0 AND overlap_mm >= 0
                     AND overlap_mm < least(frame_width_mm, frame_height_mm), false) AS usable
  FROM map_layouts)
SELECT layout_id, usable,
  CASE WHEN usable THEN (frame_width_mm - overlap_mm) * scale / 1000 END AS step_w,
  CASE WHEN usable THEN (frame_height_mm - overlap_mm) * scale / 1000 END AS step_h,
  CASE WHEN usable THEN frame_width_mm * scale / 1000 END AS foot_w,
  CASE WHEN usable THEN frame_height_mm * scale / 1000 END AS foot_h
FROM checked
"""

OVERSIZE_SPLIT_SQL = _SIZED + "SELECT perimeter_id, width, height, oversized, n_rows FROM rowed"

ROW_BANDS_SQL = _SIZED + """,
banded AS (SELECT *, (ymin + ymax) / 2 AS cy, unnest(range(1, n_rows + 1)) AS i FROM rowed WHERE oversized)
SELECT perimeter_id, CAST(i AS INTEGER) AS band_row,
       cy + (i - 1 - n_rows / 2) * 4078.125 AS ymin, cy + (i - n_rows / 2) * 4078.125 AS ymax,
       xmin AS bxmin, xmax AS bxmax
FROM banded
"""

CUT_EXTREMES_SQL = _SIZED + """
SELECT CAST(max(n_rows) AS INTEGER) AS max_rows, max(width + 10) AS max_width,
       CAST(max(floor(width / 5425.0) + 1) AS INTEGER) AS max_cols
FROM rowed WHERE oversized
"""

SINGLE_SHEET_SCALE_SQL = "WITH" + _ACCEPTED + """,
boxed AS (SELECT insee_com AS perimeter_id,""" + _BBOX + """ FROM accepted)
SELECT perimeter_id, xmax - xmin AS width, ymax - ymin AS height,
       1000 * greatest((xmax - xmin) / 217.0, (ymax - ymin) / 163.125) AS min_scale
FROM boxed
"""

# Twice the shoelace area of ring r, fanned from its first point (lists are 1-based).
_RING2 = ("coalesce(list_sum(list_transform(range(2, len({r})), lambda i: "
          "({r}[i].x - {r}[1].x) * ({r}[i+1].y - {r}[1].y) - ({r}[i+1].x - {r}[1].x) * ({r}[i].y - {r}[1].y))), 0)")

GEOMETRY_PROFILE_SQL = """
SELECT gid,
  CASE WHEN geom IS NOT NULL THEN CAST(len(geom) AS INTEGER) END AS n_polygons,
  CASE WHEN geom IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(geom, lambda p: len(p))), 0) AS INTEGER) END AS n_rings,
  CASE WHEN geom IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(geom, lambda p: greatest(len(p) - 1, 0))), 0) AS INTEGER) END AS n_holes,
  CASE WHEN geom IS NOT NULL THEN CAST(len(flatten(flatten(geom))) AS BIGINT) END AS n_points,
  CASE WHEN geom IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(flatten(geom), lambda r:
      coalesce(list_sum(list_transform(range(1, len(r)), lambda i: CAST(r[i] = r[i+1] AS INTEGER))), 0))), 0) AS INTEGER) END AS repeated_points,
  CASE WHEN geom IS NOT NULL THEN CAST(coalesce(list_sum(list_transform(geom, lambda p:
      CASE WHEN len(p) > 0 AND """ + _RING2.format(r="p[1]") + """ < 0 THEN 1 ELSE 0 END)), 0) AS INTEGER) END AS clockwise_shells,
  CASE WHEN geom IS NOT NULL THEN coalesce(list_sum(list_transform(geom, lambda p:
      coalesce(list_sum(list_transform(range(1, len(p) + 1), lambda k:
        (CASE WHEN k = 1 THEN 1 ELSE -1 END) * abs(""" + _RING2.format(r="p[k]") + """))), 0))), 0) / 2 END AS area
FROM communes
"""

# Kept sheet files: direct children of the listed folder named *.pdf, not hidden.
_KEPT = """
WITH root AS (
  SELECT regexp_extract(path, '^(.*/)[^/]*$', 1) AS folder FROM sheet_files
  ORDER BY len(string_split(regexp_extract(path, '^(.*/)[^/]*$', 1), '/')), 1 LIMIT 1),
named AS (
  SELECT substr(path, length(folder) + 1) AS file_name, "length", modificationTime
  FROM sheet_files CROSS JOIN root WHERE starts_with(path, folder)),
kept AS (
  SELECT file_name, substr(file_name, 1, {k}) AS group_key,
         TRY_CAST(nullif(regexp_extract(file_name, '_([0-9]+)\\.pdf$', 1), '') AS BIGINT) AS sheet_no,
         "length", modificationTime
  FROM named
  WHERE position('/' IN file_name) = 0 AND suffix(file_name, '.pdf') AND NOT starts_with(file_name, '.'))
"""
_KEPT5 = _KEPT.format(k=5)

SHEET_FILE_SCAN_SQL = _KEPT5 + "SELECT file_name, group_key, sheet_no, \"length\", modificationTime FROM kept"

FILE_GROUPS_SQL = _KEPT5 + "SELECT group_key, count(*) AS n_files FROM kept GROUP BY group_key"

_MANIFEST = """
SELECT group_key, group_key || 'Territoire.pdf' AS output_name,
       list(file_name ORDER BY {order}) AS files, count(*) AS n_files
FROM kept GROUP BY group_key
"""

MERGE_MANIFEST_SQL = _KEPT5 + _MANIFEST.format(order="sheet_no ASC NULLS LAST, file_name")

MERGE_MANIFEST_NAME_ORDER_SQL = _KEPT5 + _MANIFEST.format(order="file_name")

EPCI_MERGE_MANIFEST_SQL = _KEPT.format(k=9) + _MANIFEST.format(order="sheet_no ASC NULLS LAST, file_name")

MISGROUPED_FILES_SQL = _KEPT5 + """,
parted AS (
  SELECT file_name, group_key,
         CASE WHEN contains(file_name, '_') THEN regexp_extract(file_name, '^(.*)_', 1)
              ELSE regexp_replace(file_name, '\\.pdf$', '') END AS id_part
  FROM kept)
SELECT file_name, group_key, id_part FROM parted WHERE id_part <> group_key
"""

FILE_NUMBER_GAPS_SQL = _KEPT5 + """,
numbered AS (
  SELECT group_key, max(sheet_no) AS max_no, list(sheet_no) AS have
  FROM kept WHERE sheet_no IS NOT NULL GROUP BY group_key),
gaps AS (
  SELECT group_key, max_no, list_filter(range(1, max_no + 1), lambda n: NOT list_contains(have, n)) AS missing
  FROM numbered)
SELECT group_key, max_no, missing, CAST(len(missing) AS INTEGER) AS n_missing FROM gaps WHERE len(missing) > 0
"""

DOCUMENT_SIZES_SQL = _KEPT5 + """
SELECT group_key, group_key || 'Territoire.pdf' AS output_name, count(*) AS n_files,
       sum("length") AS total_bytes, max("length") AS max_bytes
FROM kept GROUP BY group_key
"""

ASSEMBLY_RESTART_SQL = _KEPT5 + """,
groups AS (
  SELECT group_key, group_key || 'Territoire.pdf' AS output_name, max(modificationTime) AS newest
  FROM kept GROUP BY group_key)
SELECT g.group_key, g.output_name, CASE WHEN d.path IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM groups g CROSS JOIN root
LEFT JOIN sheet_files d ON d.path = root.folder || 'output/' || g.output_name
WHERE d.path IS NULL OR d.modificationTime < g.newest
"""

REFERENCE_SQL = {
    "perimeter_select": PERIMETER_SELECT_SQL,
    "perimeter_validation": PERIMETER_VALIDATION_SQL,
    "layout_ground_size": LAYOUT_GROUND_SIZE_SQL,
    "oversize_split": OVERSIZE_SPLIT_SQL,
    "row_bands": ROW_BANDS_SQL,
    "cut_extremes": CUT_EXTREMES_SQL,
    "single_sheet_scale": SINGLE_SHEET_SCALE_SQL,
    "geometry_profile": GEOMETRY_PROFILE_SQL,
    "sheet_file_scan": SHEET_FILE_SCAN_SQL,
    "file_groups": FILE_GROUPS_SQL,
    "merge_manifest": MERGE_MANIFEST_SQL,
    "merge_manifest_name_order": MERGE_MANIFEST_NAME_ORDER_SQL,
    "epci_merge_manifest": EPCI_MERGE_MANIFEST_SQL,
    "misgrouped_files": MISGROUPED_FILES_SQL,
    "file_number_gaps": FILE_NUMBER_GAPS_SQL,
    "document_sizes": DOCUMENT_SIZES_SQL,
    "assembly_restart": ASSEMBLY_RESTART_SQL,
}
