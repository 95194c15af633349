import os
import tempfile

import pytest

from mapsheets.__main__ import find_job, main


def test_runs_a_job_and_writes_its_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "layouts")
    main(["layout_ground_size", f"{data_dir}/sf0.001", "--out", out])
    rows = {r["layout_id"]: r["step_w"] for r in spark.read.parquet(out).collect()}
    assert rows["a4_paysage_25k"] == 5425.0


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_cuts_another_region_at_another_scale(spark, data_dir, tmp_path):
    out = str(tmp_path / "sheets")
    main(["custom_atlases", f"{data_dir}/sf0.001", "--layer", "departements", "--id-column", "insee_dep", "--name-column",
          "nom_dep", "--where", "insee_reg = '12'", "--layout", "a3_paysage_50k", "--theme", "ZNS", "--out", out])
    sheets = spark.read.parquet(out)
    wanted = spark.read.parquet(f"{data_dir}/sf0.001/departements.parquet").where("insee_reg = '12'").select("insee_dep")
    assert {r[0] for r in sheets.select("perimeter_id").distinct().collect()} == {r[0] for r in wanted.collect()}
    assert sheets.where("document_name <> concat(perimeter_id, 'ZNS.pdf')").count() == 0
