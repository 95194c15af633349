import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from mapsheets.plans.grids import region_grid
from mapsheets.plans.upsert import COLUMNS, rebuild_region, stored_name
from mapsheets.session import local_path
from mapsheets.sources.sinks import table_location
from tests.compare import same_rows


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_rebuild_touches_only_its_region(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    first = rebuild_region(spark, folder, "28", table="test_grid_by_region").count()
    path = local_path(table_location(spark, stored_name(folder, "test_grid_by_region")))
    before = _files(path)
    again = rebuild_region(spark, folder, "28", table="test_grid_by_region")
    after = _files(path)
    others = {p: t for p, t in before.items() if "insee_reg=28" not in p}
    assert all(after.get(p) == t for p, t in others.items())
    expected = region_grid(spark, folder, None, keep=("insee_reg",)).select(*COLUMNS)
    ok, why = same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why
    assert first == again.count()


def test_rebuild_after_a_stop_a_new_source_and_an_emptied_region(spark, data_dir):
    communes = pq.read_table(f"{data_dir}/sf0.01/communes.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(communes, f"{folder}/communes.parquet")
    whole = region_grid(spark, folder, None, keep=("insee_reg",)).count()
    # a first write that stopped: one partition is there, the marker of a whole table is not
    begun = table_location(spark, stored_name(folder, "test_stopped")) + "/insee_reg=28"
    region_grid(spark, folder, "28", keep=()).limit(1).write.parquet(begun)
    assert rebuild_region(spark, folder, "28", table="test_stopped").count() == whole
    # another source folder has its own table
    assert rebuild_region(spark, f"{data_dir}/sf0.001", "28", table="test_stopped").count() != whole
    # the region's areas are gone from the layer
    pq.write_table(communes.filter(pc.not_equal(communes.column("insee_reg"), "28")), f"{folder}/communes.parquet")
    left = rebuild_region(spark, folder, "28", table="test_stopped")
    assert left.where("insee_reg = '28'").count() == 0 and 0 < left.count() < whole
