"""Exact copies, repeated lines and near copies against plain Python over the same rows."""

import os
import random
import re
from collections import defaultdict

import numpy as np
from xxhash import xxh64_intdigest

from mapsheets.llm.common import components, discard, stored
from mapsheets.llm.exact import exact_copies
from mapsheets.llm.lines import drop_repeated_lines
from mapsheets.llm.simhash import fingerprint, forest, linked, masks, near_copies
from mapsheets.session import checkpoint_dir


def test_exact_copies_match_equal_texts(odd_docs):
    rows = odd_docs.collect()
    sets = defaultdict(list)
    for r in rows:
        sets[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = []
    for ids in sets.values():
        first = min((i for i in ids if i is not None), default=None)
        want += [(i, first, len(ids), i == first) for i in ids]
    for width in (1, 64):
        got = [tuple(r)[:4] for r in exact_copies(odd_docs.where("length(text) < 1000 or text is null") if width == 1
                                                 else odd_docs, width).collect()]
        assert sorted(map(str, got)) == sorted(map(str, want if width > 1 else [w for w in want if w[0] not in (7, 8)]))


def test_texts_that_part_at_any_byte_stay_apart(spark):
    texts = [("é" * n + tail) for n in (0, 1, 31, 32, 33, 64, 96) for tail in ("", "a", "ab")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts)], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies(docs, 2).collect()}
    assert got == {i: (i % len(texts), 2) for i in range(2 * len(texts))}


def test_repeated_lines_stay_with_their_first_document(odd_docs):
    out = {r.doc_id: r for r in drop_repeated_lines(odd_docs, batches=3).where("doc_id is not null").collect()}
    assert (out[1].n_lines_, out[1].n_dropped) == (2, 0)
    assert out[2].text == "" and out[2].n_dropped == 2
    assert out[3].text == "And a line of his own follows here."
    assert out[9].text == "short\nshort" and out[9].n_dropped == 1  # short lines are left alone
    assert out[4].text == out[5].text == "" and out[4].n_lines_ == 1
    assert out[7].n_dropped == 0 and out[8].n_dropped == 0


def test_rows_without_an_id_keep_their_lines(odd_docs):
    texts = [r.text for r in drop_repeated_lines(odd_docs).where("doc_id is null").collect()]
    assert sorted(map(len, texts))[1] > 50


def test_every_batch_count_drops_the_same_lines(spark):
    draw = random.Random(1)
    docs = spark.createDataFrame([(i, "\n".join(f"this is line {draw.randrange(60)}" for _ in range(5)))
                                  for i in range(80)], "doc_id long, text string")
    first, *rest = ({tuple(r) for r in drop_repeated_lines(docs, batches=n).collect()} for n in (1, 2, 7))
    assert all(r == first for r in rest)


def test_line_hashes_are_gone_before_the_documents_are_rewritten(spark):
    docs = spark.createDataFrame([(i, f"this is line {i // 2}\nand this is {i}") for i in range(40)], "doc_id long, text string")
    stored(docs.limit(1))  # so that the folder is there
    folder = checkpoint_dir(spark) + "/corpus"
    folders, tables = set(os.listdir(folder)), spark.catalog.listTables()
    out = drop_repeated_lines(docs, batches=4)
    (left,) = set(os.listdir(folder)) - folders
    assert spark.read.parquet(f"{folder}/{left}").columns == ["doc_id", "hashes"]
    assert spark.catalog.listTables() == tables
    assert out.agg({"n_dropped": "sum"}).first()[0] == 20


def test_only_tables_of_this_run_are_discarded(spark, tmp_path):
    mine, path = stored(spark.range(3)), str(tmp_path / "given")
    spark.range(3).write.parquet(path)
    given = spark.read.parquet(path)
    (file, *_) = mine.inputFiles()
    discard(mine, given)
    assert not os.path.exists(os.path.dirname(file.removeprefix("file://"))) and given.count() == 3


def test_fingerprints_within_the_radius_form_classes(spark):
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 2**63, 40).tolist()
    for p in prints[:25]:  # chains of small steps
        for _ in range(4):
            p ^= sum(1 << int(b) for b in draw.choice(63, draw.integers(1, 5), replace=False))
            prints.append(p)
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    classes = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, first long")
    found = {r.node: r.root for r in components(linked(classes, 3)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == root
    local = forest(np.array(prints, np.uint64), np.zeros(len(prints), np.int64), 3)
    assert len(set(local.tolist())) == len(set(root))


def test_masks_leave_one_block_pattern_untouched():
    draw = random.Random(5)
    for count in (10, 10**8, 10**11):
        for _ in range(200):
            changed = sum(1 << b for b in draw.sample(range(64), 3))
            assert any(not changed & m for m in masks(count, 3))


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    out = {r.doc_id: r for r in near_copies(odd_docs).where("doc_id is not null").collect()}
    assert out[2].component_id == 1 and out[8].component_id == 7
    assert {out[i].component_id for i in (4, 5, 6)} == {4} and out[4].fingerprint == "0" * 16
    assert near_copies(no_docs).count() == 0


def test_fingerprint_counts_repeated_shingles():
    words = "a b c a b c a É b c a b c".split() * 30
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" \t".join(words).replace("a", "A").encode(), 3) == want
    assert fingerprint(b" \n", 3) == 0 and fingerprint(b"X y", 3) == xxh64_intdigest(b"x y", 42)


def test_empty_tables(no_docs):
    assert exact_copies(no_docs).count() == 0
    assert drop_repeated_lines(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id + 1 as a", "id as b")
    assert {r.root for r in components(links).collect()} == {0}
