import datetime as dt
import os
import resource
import tempfile

import pytest

from pyspark.sql import functions as F

from mapsheets.operators import assemble as S
from mapsheets.schema import SHEET_FILES

ROOT = "/export/planches/"
NAMES = (["00001_1.pdf"] + [f"00013_{i}.pdf" for i in range(1, 16)] + ["2A004_1.pdf", "2A004_2.pdf",
         "200000001_1.pdf", "200000002_1.pdf", "00002_1.pdf", "00002_légende A.pdf", "notes.txt",
         "00003_1.PDF", ".hidden_1.pdf", "_tmp_1.pdf"])


@pytest.fixture(scope="module")
def listing(spark):
    # a made-up export folder: each file's content is its own name
    t = dt.datetime(2026, 10, 1)
    rows = [(ROOT + n, t, len(n.encode()), n.encode()) for n in NAMES]
    rows.append((ROOT + "output/00001Territoire.pdf", t, 3, b"old"))
    return spark.createDataFrame(rows, SHEET_FILES)


def test_scan_keeps_direct_pdf_children(listing):
    kept = {r["file_name"]: r for r in S.scan(listing, ROOT).collect()}
    assert "notes.txt" not in kept and "00003_1.PDF" not in kept and ".hidden_1.pdf" not in kept
    assert "00001Territoire.pdf" not in kept
    assert "_tmp_1.pdf" in kept
    assert kept["00002_légende A.pdf"]["sheet_no"] is None
    assert kept["00013_15.pdf"]["sheet_no"] == 15


def test_listing_without_sheets(listing):
    only_merged = listing.where(F.col("path").contains("/output/"))
    assert S.scan(only_merged, ROOT).count() == 0
    assert S.merge_manifest(S.scan(listing.limit(0), ROOT)).count() == 0


def test_manifest_orders(listing):
    kept = S.scan(listing, ROOT)
    num = {r["group_key"]: r for r in S.merge_manifest(kept).collect()}
    name = {r["group_key"]: r for r in S.merge_manifest(kept, order="name").collect()}
    assert num["00013"]["files"] == [f"00013_{i}.pdf" for i in range(1, 16)]
    assert name["00013"]["files"] == ["00013_1.pdf"] + [f"00013_{i}.pdf" for i in range(10, 16)] + \
        [f"00013_{i}.pdf" for i in range(2, 10)]
    assert num["00001"]["output_name"] == "00001Territoire.pdf" and num["00001"]["n_files"] == 1
    assert num["2A004"]["n_files"] == 2
    assert num["00002"]["files"] == ["00002_1.pdf", "00002_légende A.pdf"]
    assert num["20000"]["n_files"] == 2


def test_nine_character_ids(listing):
    groups = {r["group_key"] for r in S.merge_manifest(S.scan(listing, ROOT, 9)).collect()}
    assert {"200000001", "200000002"} <= groups


def test_gaps_and_misgrouped(spark):
    t = dt.datetime(2026, 10, 1)
    names = ["07041_1.pdf", "07041_3.pdf", "07041_4.PDF", "14027_légende A.pdf", "_export_en_cours.pdf"]
    df = spark.createDataFrame([(ROOT + n, t, 1, b"x") for n in names], SHEET_FILES)
    kept = S.scan(df, ROOT)
    gaps = {r["group_key"]: (r["max_no"], r["missing"]) for r in S.number_gaps(kept).collect()}
    assert gaps == {"07041": (3, [2])}
    mis = {r["file_name"]: r["id_part"] for r in S.misgrouped(kept).collect()}
    assert mis == {"_export_en_cours.pdf": "_export_en"}


def test_broken_files(spark):
    t = dt.datetime(2026, 10, 1)
    # made-up file contents: a sound document, an empty one, one without header, one cut short
    files = {"a_1.pdf": b"%PDF-1.4 body %%EOF\n", "a_2.pdf": b"", "a_3.pdf": b"hello %%EOF",
             "a_4.pdf": b"%PDF-1.4 body"}
    df = spark.createDataFrame([(ROOT + n, t, len(c), c) for n, c in files.items()], SHEET_FILES)
    got = {r["file_name"]: r["reason"] for r in S.broken(S.scan(df, ROOT, content=True)).collect()}
    assert got == {"a_2.pdf": "empty", "a_3.pdf": "no_header", "a_4.pdf": "no_eof"}


def test_assemble_writes_ordered_documents(spark, listing):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "docs-test")
    rows = {r["group_key"]: r for r in S.assemble(S.scan(listing, ROOT, content=True), out).collect()}
    with open(os.path.join(out, "00013Territoire.pdf"), "rb") as fh:
        assert fh.read() == b"".join(f"00013_{i}.pdf".encode() for i in range(1, 16))
    assert rows["00013"]["n_files"] == 15


def test_assemble_reads_an_area_file_by_file(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up sheet files of 4 MB, 160 MB in one area
    t = dt.datetime(2026, 10, 1)
    rows = spark.range(1, 41, 1, 4).select(
        F.concat(F.lit(ROOT + "a0001_"), "id", F.lit(".pdf")).alias("path"), F.lit(t).alias("modificationTime"),
        F.lit(4_000_000).cast("long").alias("length"), F.expr("cast(repeat(char(48 + id), 4000000) as binary)").alias("content"))

    def most_at_once(parts, document):
        before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
        first = [part[:1] for part in parts]
        document.write(b"".join(first) + b" %d" % ((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024))

    row = S.assemble(S.scan(rows, ROOT, content=True), out, combine=most_at_once).first()
    with open(row.path, "rb") as fh:
        order, grown_mb = fh.read().rsplit(b" ", 1)
    assert order == bytes(range(49, 89)) and row.n_files == 40
    assert int(grown_mb) < 80


def test_restart_lists_missing_and_stale(spark):
    old, new = dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 5)
    rows = [(ROOT + "a0001_1.pdf", new, 1, b"x"), (ROOT + "b0001_1.pdf", old, 1, b"x"),
            (ROOT + "c0001_1.pdf", old, 1, b"x"),
            (ROOT + "output/a0001Territoire.pdf", old, 1, b"x"), (ROOT + "output/b0001Territoire.pdf", new, 1, b"x")]
    df = spark.createDataFrame(rows, SHEET_FILES)
    got = {r["group_key"]: r["reason"] for r in S.restart_list(S.scan(df, ROOT), df, ROOT).collect()}
    assert got == {"a0001": "stale", "c0001": "missing"}


def test_restart_writes_only_listed_documents(spark, data_dir):
    from mapsheets.plans.files import assembly_restart
    from mapsheets.session import local_path, table_path

    out = local_path(table_path(spark, "planches/output"))

    def stamps():
        if not os.path.isdir(out):
            return {}
        return {n: os.stat(os.path.join(out, n)).st_mtime_ns for n in os.listdir(out)}

    before = stamps()
    listed = {r["output_name"] for r in assembly_restart(spark, f"{data_dir}/sf0.001").collect()}
    after = stamps()
    written = {n for n, t in after.items() if before.get(n) != t}
    assert written and written <= listed


def test_restart_goes_on_after_a_stop(spark, monkeypatch):
    from mapsheets.plans import files
    from mapsheets.session import local_path, table_path

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up sheet files of four areas
    t, content = dt.datetime(2026, 10, 1), b"%PDF-1.4 body %%EOF"
    rows = [(f"{S.EXPORT_FOLDER}stop{a}_1.pdf", t, len(content), content) for a in "abcd"]
    spark.createDataFrame(rows, SHEET_FILES).write.parquet(f"{folder}/sheet_files.parquet")
    out = local_path(table_path(spark, "planches/output"))
    whole = S.assemble

    def stopped(sheets, *args, **kwargs):
        whole(sheets.where("group_key in ('stopa', 'stopb', 'stopc')"), *args, **kwargs).count()
        raise KeyboardInterrupt

    def listed():
        return {r["group_key"] for r in files.assembly_restart(spark, folder).collect()}

    with monkeypatch.context() as m:
        m.setattr(S, "assemble", stopped)
        with pytest.raises(KeyboardInterrupt):
            listed()
    # another job writes one of the documents anew, so it no longer counts as done
    os.utime(f"{out}/stopcTerritoire.pdf")
    written = os.stat(f"{out}/stopaTerritoire.pdf").st_mtime_ns
    assert listed() == {"stopc", "stopd"}
    assert os.stat(f"{out}/stopaTerritoire.pdf").st_mtime_ns == written and os.path.exists(f"{out}/stopdTerritoire.pdf")
    assert listed() == {"stopa", "stopb", "stopc", "stopd"}


def test_documents_are_written_once_by_the_call(spark, data_dir):
    from mapsheets.plans.files import assembled_documents

    out = assembled_documents(spark, f"{data_dir}/sf0.001")
    rows = out.collect()
    stamps = [os.stat(r["path"]).st_mtime_ns for r in rows]
    assert rows and out.count() == len(rows)
    assert [os.stat(r["path"]).st_mtime_ns for r in rows] == stamps


def test_page_order_of_each_document(spark):
    lists = {"a": [1, 2, 3], "b": [2, 1, 3], "c": [1, 3, 3, 5, 5, 5], "d": [None, None], "e": [1, None, 2], "f": [0, 1]}
    rows = [(k, k + ".pdf", [f"{k}_{n}.pdf" if n is not None else k + "_x.pdf" for n in ns], len(ns)) for k, ns in lists.items()]
    manifest = spark.createDataFrame(rows, "group_key string, output_name string, files array<string>, n_files long")
    got = {r["group_key"]: tuple(r)[3:] for r in S.page_order(manifest).collect()}
    assert got == {"a": (3, 0, 0, 0, True), "b": (3, 0, 0, 0, False), "c": (5, 2, 2, 0, False),
                   "d": (None, 0, 0, 2, False), "e": (2, 0, 0, 1, True), "f": (1, 0, 0, 0, False)}


def test_page_order_agrees_with_the_number_gaps(spark, data_dir):
    from mapsheets.plans.files import document_page_order_check, file_number_gaps

    folder = f"{data_dir}/sf0.01"
    gaps = {r["group_key"]: r["n_missing"] for r in file_number_gaps(spark, folder).collect()}
    assert {r["group_key"]: r["n_missing"] for r in document_page_order_check(spark, folder).collect() if r["n_missing"]} == gaps


def test_a_date_in_a_name_is_no_sheet_number(spark):
    t = dt.datetime(2026, 10, 1)
    names = ["07041_1.pdf", "07041_3.pdf", "07041_20260901.pdf", "07041_20260901123000.pdf", "2A004_20260901.pdf"]
    listing = spark.createDataFrame([(ROOT + n, t, 1, b"x") for n in names], SHEET_FILES)
    assert [tuple(r) for r in S.number_gaps(S.scan(listing, ROOT)).collect()] == [("07041", 3, [2], 1)]
