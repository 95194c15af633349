import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mapsheets.plans.grids import region_grid
from mapsheets.streaming import incremental as I
from tests.compare import same_rows

COLS = ["insee_reg", "perimeter_id", "num", "band_row", "band_col", "xmin", "ymin", "xmax", "ymax", "area"]


def _split(src, table, parts, extra_rows=None):
    """Writes a table as several part files, as a source fed over time, beside an older table of a like name."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/{table}.parquet")
    t = pq.read_table(f"{src}/{table}.parquet")
    pq.write_table(t, f"{folder}/{table}_2025.parquet")
    n = t.num_rows
    step = -(-n // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/{table}.parquet/part-{i:03d}.parquet")
    if extra_rows is not None:
        pq.write_table(extra_rows, f"{folder}/{table}.parquet/part-{parts:03d}.parquet")
    return folder, t


def test_stream_equals_batch_grid_and_resumes(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    folder, table = _split(src, "communes", 4)
    state = I.state_folder(spark, "test_sheet_grid", folder)
    stream = I.table_stream(spark, folder, "communes", I.COMMUNES)
    I.cut_stream(spark, stream, state)
    first = I.current_grid(spark, state).count()
    # a rerun finds nothing new and adds no row
    I.cut_stream(spark, I.table_stream(spark, folder, "communes", I.COMMUNES), state)
    got = I.current_grid(spark, state)
    assert got.count() == first
    expected = region_grid(spark, src, None, keep=("insee_reg",)).select(*COLS)
    ok, why = same_rows([tuple(r) for r in got.select(*COLS).collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_late_repeat_sets_area_aside(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{src}/communes.parquet")
    first_id = next(v for v in table.column("insee_com").to_pylist() if v)
    # a later row repeating an existing code, made up for this test
    repeat = table.filter(pc.equal(table.column("insee_com"), first_id)).slice(0, 1)
    folder, _ = _split(src, "communes", 2, extra_rows=repeat)
    state = I.state_folder(spark, "test_late_repeat", folder)
    I.cut_stream(spark, I.table_stream(spark, folder, "communes", I.COMMUNES), state)
    assert I.current_grid(spark, state).where(F.col("perimeter_id") == first_id).count() == 0


def test_streaming_manifest_equals_batch(spark, data_dir):
    from mapsheets.plans.files import merge_manifest

    src = f"{data_dir}/sf0.01"
    folder, _ = _split(src, "sheet_files", 3)
    got = I.streaming_merge_manifest(spark, folder)
    expected = merge_manifest(spark, src)
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_manifest_resumes_when_new_files_arrive(spark, data_dir):
    from mapsheets.plans.files import merge_manifest

    src = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{src}/sheet_files.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = table.num_rows // 2
    os.mkdir(f"{folder}/sheet_files.parquet")
    pq.write_table(table.slice(0, half), f"{folder}/sheet_files.parquet/part-000.parquet")
    first = I.streaming_merge_manifest(spark, folder)
    assert first.agg(F.sum("n_files")).first()[0] < merge_manifest(spark, src).agg(F.sum("n_files")).first()[0]
    # the rest of the listing arrives after the stop; the rerun resumes from its checkpoint
    pq.write_table(table.slice(half), f"{folder}/sheet_files.parquet/part-001.parquet")
    got = I.streaming_merge_manifest(spark, folder)
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in merge_manifest(spark, src).collect()])
    assert ok, why


def test_readiness_counts_each_file_once(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    folder, _ = _split(src, "sheet_files", 3)
    for name in ("communes",):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{folder}/{name}.parquet")
    once = {r["perimeter_id"]: (r["expected"], r["present"]) for r in I.assembly_readiness(spark, folder).collect()}
    again = {r["perimeter_id"]: (r["expected"], r["present"]) for r in I.assembly_readiness(spark, folder).collect()}
    assert once == again
    assert all(p <= e for e, p in once.values())


def test_tables_of_part_files_and_single_files_stream_alike(spark, data_dir):
    from mapsheets.plans.files import merge_manifest

    src = f"{data_dir}/sf0.01"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{src}/sheet_files.parquet").repartition(5).write.parquet(f"{folder}/sheet_files.parquet")
    expected = [tuple(r) for r in merge_manifest(spark, src).collect()]
    for tables in (folder, src):
        ok, why = same_rows([tuple(r) for r in I.streaming_merge_manifest(spark, tables).collect()], expected)
        assert ok, why
