import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from samples import prose


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts with nulls, blanks, repeats, astral characters and a very long one; all ids but one are given."""
    texts = [None, "", " \t\n", "one", prose(1), prose(1), prose(2) + " \U0001f600 end", prose(3, 30_000), "!!! ???", "ÀÉ über"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else f"s{i % 3}") for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, prose(5), "en", "s0")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with extra columns named like the operators' own results."""
    return spark.createDataFrame([(*r, "x", "y") for r in odd_rows],
                                 "doc_id long, text string, lang string, source string, Score string, spans string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
