"""Loose CSV exports -> Raw text tables, with Spark's CSV reader.

Exports use the same dialect as the archive members: Latin-1, ';'-separated,
'"' quoted with '""' as an escaped quote, one header row whose names are
ignored, fields bound by position.  Spark's defaults differ in ways that
corrupt such files, so the options are explicit: the escape character is the
quote itself (the default backslash would break '""' and fields ending in
'\\'), empty fields are turned back into '' (Spark reads them as NULL), and
quoted line breaks need ``multiLine`` (which makes each file one split, so
scale comes from many files).

A record with too few fields is padded with '' as the archive loader does; a
record with too many fails the read.  Spark flags both kinds in
``_corrupt_record``; flagged records are re-parsed with a wider schema to tell
them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gastoflow.schemas import raw_column_names, raw_schema

CORRUPT = "_corrupt_record"


class CsvFormatError(ValueError):
    """A CSV export holds a record with more fields than its table has columns."""


def csv_options(encoding: str = "ISO-8859-1", sep: str = ";", multi_line: bool = True) -> dict[str, str]:
    return {"header": "true", "sep": sep, "quote": '"', "escape": '"', "encoding": encoding,
            "multiLine": str(multi_line).lower(), "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT, "enforceSchema": "true"}


def read_csv_export(spark: SparkSession, path: str, table: str, encoding: str = "ISO-8859-1",
                    sep: str = ";", multi_line: bool = True) -> DataFrame:
    """The Raw rows of ``table`` held in CSV export file(s) at ``path``.

    Raises ``CsvFormatError`` when a record has more fields than the table's columns.
    """
    columns = raw_column_names(table)
    options = csv_options(encoding, sep, multi_line)
    schema = T.StructType([*raw_schema(table).fields, T.StructField(CORRUPT, T.StringType(), True)])
    rows = spark.read.schema(schema).options(**options).csv(path)
    # Spark refuses scans that need only the corrupt-record column, so one data column rides along
    flagged = rows.where(F.col(CORRUPT).isNotNull()).select(CORRUPT, columns[0])
    wide = T.StructType([T.StructField(f"f{i}", T.StringType(), True) for i in range(len(columns) + 1)])
    reparse = {k: v for k, v in options.items() if k in ("sep", "quote", "escape")}
    reparse["nullValue"] = "\0"  # keeps a quoted empty field apart from a missing one
    too_long = flagged.select(F.from_csv(F.col(CORRUPT), wide.simpleString(), reparse).alias("r"),
                              columns[0]) \
        .where(F.col(f"r.f{len(columns)}").isNotNull()).limit(1).collect()
    if too_long:
        raise CsvFormatError(f"{path}: a {table} record has more than {len(columns)} fields")
    return rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
