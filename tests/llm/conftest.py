import pytest

LONG = "word " * 30_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls in every column, empty, blank and very long texts, repeated rows,
    and extra columns named like the operators' own."""
    a = "The same line stands in several documents.\nAnd a line of its own follows here."
    rows = [(1, a, "a"), (2, a, "b"), (3, a.replace("of its own", "of his own"), "a"), (4, None, "a"), (5, "", None),
            (6, " \t\n ", "b"), (7, LONG, "c"), (8, LONG + "end", "c"), (2, a, "b"), (None, a, "a"), (None, None, None),
            (9, "\n".join(["the same line stands in several documents.  ", "short", "short"]), "b"), (10, "x", "d")]
    return spark.createDataFrame([(*r, 0, 0, 0, 0) for r in rows],
                                 "doc_id long, text string, source string, score int, n_lines int, copies int, of int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
