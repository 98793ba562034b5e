"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything but the blank and the control characters tab to carriage return.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Rows are drawn by a hash in this range, fine enough for a thousand rows of a trillion.
DRAWS = 10 ** 15


def id_fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number in ``0 .. folds - 1`` from an id written as text (null counts as empty)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's identifying columns, nulls included."""
    return F.xxhash64(*columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once per row.

    Spark inlines a column into the lambdas that use it and would compute it
    again for every element; a lambda's own argument is a computed value.
    """
    return F.transform(F.array(value), body)[0]


def columns_beside(df: DataFrame, *added: str) -> list[Column]:
    """The columns of ``df`` that keep their place beside ``added`` ones; an added column replaces its namesake."""
    taken = {a.lower() for a in added}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
