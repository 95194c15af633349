import duckdb
import pytest

from mapsheets.plans.sql import REFERENCE_SQL
from mapsheets.schema import TABLES
from tests.compare import same_rows
from tests.jobs import job


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    df = job(name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
