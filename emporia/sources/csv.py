"""Headered CSV files with detected encoding and delimiter.

Encoding: the raw lines are checked for invalid UTF-8 byte sequences in one
distributed pass; files that are not valid UTF-8 are read as ISO-8859-1,
which decodes any byte. Quoted text may hold delimiters, doubled quotes and
line breaks, so a file is parsed as a whole: split large tables into several
files. Delimiter: the most frequent of comma, semicolon, tab
and pipe over all lines. Malformed lines are reported: lines with more
fields than the header are skipped, shorter lines are kept with NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIMITERS = [",", ";", "\t", "|"]


def detect_encoding(spark: SparkSession, path: str) -> str:
    """``UTF-8`` unless some line fails to decode, then ``ISO-8859-1``."""
    bad = spark.read.text(path).where(~F.is_valid_utf8("value")).limit(1).count()
    return "ISO-8859-1" if bad else "UTF-8"


def detect_delimiter(spark: SparkSession, path: str, encoding: str) -> str:
    """The candidate delimiter seen most often in the whole file (quotes ignored)."""
    lines = spark.read.option("encoding", encoding).text(path)
    unquoted = F.regexp_replace("value", '"[^"]*"', "")
    counts = lines.agg(*[F.sum(F.size(F.split(unquoted, "\\" + d if d in "|" else d)) - 1).alias(f"d{i}")
                        for i, d in enumerate(DELIMITERS)]).first()
    best = max(range(len(DELIMITERS)), key=lambda i: (counts[f"d{i}"] or 0, -i))
    return DELIMITERS[best]


def read_csv_auto(spark: SparkSession, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a headered CSV file; return (good rows, malformed lines report)."""
    enc = detect_encoding(spark, path)
    sep = detect_delimiter(spark, path, enc)
    header = spark.read.option("encoding", enc).option("sep", sep).option("header", True).csv(path).columns
    fields = [T.StructField(c, T.StringType()) for c in header] + [T.StructField("_corrupt_record", T.StringType())]
    raw = (spark.read.option("encoding", enc).option("sep", sep).option("header", True).option("mode", "PERMISSIVE")
           .option("multiLine", True).option("escape", '"')
           .option("columnNameOfCorruptRecord", "_corrupt_record").schema(T.StructType(fields)).csv(path))
    raw = raw.withColumn("_fields", F.size(F.split(F.regexp_replace("_corrupt_record", '"[^"]*"', ""),
                                                   "\\t" if sep == "\t" else ("\\|" if sep == "|" else sep))))
    # the predicate reads every parsed field, so the parser tokenizes whole
    # lines (and Spark refuses scans of the corrupt-record column alone)
    seen = F.length(F.concat_ws("", *[F.col(f"`{c}`") for c in header])) >= 0
    too_long = F.col("_corrupt_record").isNotNull() & (F.col("_fields") > len(header)) & seen
    bad = raw.where(too_long).select(F.lit(path).alias("file"), F.col(f"`{header[0]}`").alias("first_field"),
                                     F.col("_corrupt_record").alias("line"),
                                     F.col("_fields").alias("fields"), F.lit(len(header)).alias("expected"))
    good = raw.where(~too_long).drop("_corrupt_record", "_fields")
    if schema is not None:
        good = good.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema])
    return good, bad


def numeric_columns(df: DataFrame) -> list[str]:
    """The text columns of ``df`` whose values are all plain numbers; blank ones don't count, but one value must be there."""
    def share(c: str) -> list[F.Column]:
        value = F.trim(F.col(f"`{c}`"))
        return [F.count_if(value != ""), F.count_if((value != "") & value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"))]
    found = df.agg(*[x for c in df.columns for x in share(c)]).first()
    return [c for i, c in enumerate(df.columns) if found[2 * i] and found[2 * i] == found[2 * i + 1]]


def csv_load_report(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """One row per table: how its CSV file or folder was read, what was loaded and what was skipped."""
    rows = []
    for table, path in files.items():
        encoding = detect_encoding(spark, path)
        good, bad = read_csv_auto(spark, path)
        size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
        rows.append((table, {"UTF-8": "utf-8"}.get(encoding, "latin-1"), detect_delimiter(spark, path, encoding), good.count(),
                     len(good.columns), bad.count(), ",".join(numeric_columns(good)), size))
    return spark.createDataFrame(rows, "table_name string, encoding string, delimiter string, row_count long, column_count int, "
                                       "skipped_lines long, numeric_columns string, file_bytes long")
