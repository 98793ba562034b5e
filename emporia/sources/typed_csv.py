"""Load headered CSV files without a schema, with types found from all of their values.

One pass sums up every column at once: how many values are filled, and how
many of them read as whole numbers, numbers, days or points in time. The sums
of any part of a file add up, so the whole file decides and not its first
rows. A second pass stores the table with the types found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.sources import sinks
from emporia.sources.csv import DELIMITERS

#: Zeros in front, as in postal codes, make a value text.
WHOLE, NUMBER = r"^[+-]?(0|[1-9][0-9]*)$", r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?$"
TIME = r"([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?"
REPORT = ("table_name string, column_name string, data_type string, filled long, min_number double, max_number double, first_day date, "
          "last_day date, file_name string, file_bytes long")


def detect_format(spark: SparkSession, path: str) -> tuple[str, str]:
    """The encoding and delimiter of a CSV file, in one pass over its lines.

    Text that is not valid UTF-8 counts as ISO-8859-1; both agree on the
    delimiters, so these are counted before the encoding is known.
    """
    bare = F.regexp_replace(F.make_valid_utf8("value"), '"[^"]*"', "")
    found = spark.read.text(path).agg(F.count_if(~F.is_valid_utf8("value")), *[
        F.sum(F.length(bare) - F.length(F.replace(bare, F.lit(d), F.lit("")))) for d in DELIMITERS]).first()
    best = max(range(len(DELIMITERS)), key=lambda i: (found[i + 1] or 0, -i))
    return "ISO-8859-1" if found[0] else "UTF-8", DELIMITERS[best]


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """The file's columns as text. Quoted values may hold delimiters, doubled quotes and line breaks."""
    encoding, sep = detect_format(spark, path)
    options = {"header": True, "encoding": encoding, "sep": sep, "escape": '"', "multiLine": True}
    return spark.read.options(**options).csv(path)


def as_day(value: Column) -> Column:
    """Month/day/year or year-month-day text as a date, null if there is no such day."""
    return F.when(value.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(value, "M/d/yyyy")).when(
        value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), value.try_cast("date"))


def as_moment(value: Column) -> Column:
    """A day and a time, with a blank or a T between them, as a timestamp without time zone."""
    day, time = as_day(F.regexp_extract(value, r"^([^ T]+)[ T]", 1)), F.regexp_extract(value, f"[ T]({TIME})$", 1)
    return F.when((time != "") & day.isNotNull(), F.concat_ws(" ", day.cast("string"), time).try_cast("timestamp_ntz"))


def typed(value: Column, data_type: str) -> Column:
    """A text column in the type found for it; blank values become null unless they are text."""
    bare = F.trim(value)
    return {"string": value, "date": as_day(bare), "timestamp": as_moment(bare)}.get(data_type, bare.try_cast(data_type))


def column_types(texts: DataFrame) -> dict[str, tuple]:
    """For each column its type, the number of filled values and their range as numbers and as days.

    The type is the first of bigint, double, date and timestamp that fits all
    filled values, else string. A column without filled values is string.
    """
    sums = []
    for i, name in enumerate(texts.columns):
        bare = F.trim(F.col(f"`{name}`"))
        number = F.when(bare.rlike(NUMBER), bare.try_cast("double"))
        day, moment = as_day(bare), as_moment(bare)
        either = F.coalesce(day, moment.cast("date"))
        sums += [x.alias(f"{i}_{k}") for k, x in enumerate((
            F.count_if(bare != ""), F.count(F.when(bare.rlike(WHOLE), bare.try_cast("bigint"))), F.count(number), F.count(day),
            F.count(moment), F.min(number), F.max(number), F.min(either), F.max(either)))]
    found, out = texts.agg(*sums).first(), {}
    for i, name in enumerate(texts.columns):
        filled, *fits, low, high, first, last = found[9 * i:9 * i + 9]
        kind = next((t for t, n in zip(("bigint", "double", "date", "timestamp"), fits) if n == filled > 0), "string")
        numbers = (low, high) if kind in ("bigint", "double") else (None, None)
        days = (first, last) if kind in ("date", "timestamp") else (None, None)
        out[name] = (kind, filled, *numbers, *days)
    return out


def load_typed(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Store each CSV file or folder of ``files`` (by table name) as a typed table under ``target``.

    Returns one row per column with its type and range, and its file's name
    and size. A file's contents are not read for its size.
    """
    rows = []
    for table, path in files.items():
        texts = read_text_columns(spark, path)
        types = column_types(texts)
        stored = texts.select(*[typed(F.col(f"`{c}`"), t[0]).alias(c) for c, t in types.items()])
        sinks.write_table(stored, f"{target.rstrip('/')}/{table}")
        size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
        rows += [(table, column, *found, path.rstrip("/").rsplit("/", 1)[-1], size) for column, found in types.items()]
    return spark.createDataFrame(rows, REPORT)
