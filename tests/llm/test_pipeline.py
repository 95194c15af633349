"""The whole pipeline on odd rows: its sequences hold the tokens of exactly the documents that should stay."""

import os
from collections import defaultdict

import numpy as np
import pyarrow.dataset as ds
import pytest
from tokenizers import Tokenizer

from mapsheets.session import checkpoint_dir

pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def encoder():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def written(spark, docs, labels, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_sequences_can_be_built_from_the_result(spark, odd_docs, encoder, tmp_path):
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    out = pipeline.run(spark, written(spark, odd_docs, labels, tmp_path)).collect()
    sequences, documents = defaultdict(dict), defaultdict(dict)
    for r in out:
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == r.length and r.offset not in sequences[r.sequence_id]
        sequences[r.sequence_id][r.offset] = ids
        documents[r.doc_id].setdefault(r.start, ids)
    for parts in sequences.values():
        ends = np.cumsum([len(parts[at]) for at in sorted(parts)])
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= 4096
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    documents.pop(None, None)  # two different documents
    first = {}  # the smallest document that holds each line
    for doc in sorted(filter(None, texts), reverse=True):
        first |= {line.strip().lower(): doc for line in texts[doc].split("\n") if len(line.strip()) >= 10}
    for doc, parts in documents.items():
        lines = [x for x in texts[doc].split("\n") if first.get(x.strip().lower(), doc) == doc]
        want = encoder.encode("\n".join(lines), add_special_tokens=False).ids + [1]
        assert np.concatenate([parts[at] for at in sorted(parts)]).tolist() == want
    assert 8 not in documents or 7 not in documents  # near copies


def test_no_stage_leaves_its_texts_behind(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text number {i}", "a") for i in range(9)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    folder = checkpoint_dir(spark) + "/corpus"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert pipeline.run(spark, written(spark, docs, labels, tmp_path)).count() == 9
    left = [ds.dataset(f"{folder}/{x}").schema.names for x in set(os.listdir(folder)) - before]
    assert left and not any("text" in names for names in left)


def test_no_documents(spark, no_docs, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert pipeline.run(spark, written(spark, no_docs, labels, tmp_path)).count() == 0
