"""Delivered ZIP archives -> Raw text records.

Each landing row holds one ZIP with four CSV members (trips, payments, tickets,
legs).  Members are Latin-1, ';'-separated, every field double-quoted with
``""`` as an escaped quote, CRLF line ends, and one header row whose names are
ignored: fields bind to the Raw columns by position.

Spark's CSV reader cannot read bytes held in a column, so members are decoded
inside ``mapInPandas``: one task unzips an archive and streams its records out
in bounded chunks.  The output is a generic record stream
``(table_name, archive_path, record_no, fields)``; Spark then projects each
table's columns by position, pads short records and checks widths.  Archives
are the unit of parallelism; the Raw layer that results is ordinary Parquet.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gastoflow.operators.joins import bounded_broadcast
from gastoflow.schemas import RAW_TABLES, member_name, raw_column_names

RECORD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("archive_path", T.StringType(), False),
    T.StructField("record_no", T.LongType(), False),
    T.StructField("n_fields", T.IntegerType(), False),
    T.StructField("fields", T.ArrayType(T.StringType(), False), False),
])

CHUNK_ROWS = 50_000

# The task code below uses only the standard library and pandas; shipping this
# module by value lets executors run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArchiveFormatError(ValueError):
    """An archive is missing a member or holds a record with too many fields."""


def iter_member_records(data, encoding: str = "ISO-8859-1",
                        delimiter: str = ";") -> Iterator[list[str]]:
    """Data records of one CSV member (bytes or a binary stream): header and blank
    lines skipped, quoted CRLF line breaks turned into LF, values otherwise untouched.
    A stream is decoded as it is read, so the decompressed member is never held whole."""
    raw = io.BytesIO(data) if isinstance(data, (bytes, bytearray)) else data
    text = io.TextIOWrapper(raw, encoding=encoding, newline="")
    reader = csv.reader(text, delimiter=delimiter, quotechar='"', doublequote=True, strict=False)
    header_seen = False
    for record in reader:
        if not record:
            continue
        if not header_seen:
            header_seen = True
            continue
        yield [v.replace("\r\n", "\n") for v in record]


def _parse_archives(batches: Iterator[pd.DataFrame], members: dict[str, str],
                    widths: dict[str, int]) -> Iterator[pd.DataFrame]:
    """Task body: decode the requested members of each archive in the batch."""
    columns = ["table_name", "archive_path", "record_no", "n_fields", "fields"]
    for batch in batches:
        for path, content in zip(batch["archive_path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                names = set(zf.namelist())
                for table, member in members.items():
                    if member not in names:
                        raise ArchiveFormatError(f"{path}: member {member} is missing")
                    width = widths[table]
                    rows: list[tuple] = []
                    with zf.open(member) as stream:
                        for no, record in enumerate(iter_member_records(stream), start=1):
                            if len(record) > width:
                                raise ArchiveFormatError(
                                    f"{path}/{member} record {no}: {len(record)} fields, "
                                    f"expected {width}")
                            rows.append((table, path, no, len(record), record))
                            if len(rows) >= CHUNK_ROWS:
                                yield pd.DataFrame(rows, columns=columns)
                                rows = []
                    if rows:
                        yield pd.DataFrame(rows, columns=columns)


def path_year(path: str = "archive_path") -> Column:
    """The year of an archive, read from its path ``.../YYYY/MM/...``."""
    return F.regexp_extract(path, r"(?:^|/)(\d{4})/\d{2}/", 1)


def first_copies(archives: DataFrame, max_broadcast_rows: int = 1_000_000, newest: bool = False) -> DataFrame:
    """One landing row per ``archive_path``: its first delivery (earliest
    ``received_at``, then smallest ``archive_id``), or its ``newest``.

    The choice is made on the small (path, time, id) projection; the bytes are
    then selected with a size-checked broadcast semi-join, so archive content is
    never shuffled just to de-duplicate it.
    """
    choose = F.max_by if newest else F.min_by
    chosen = archives.groupBy("archive_path").agg(
        choose("archive_id", F.struct("received_at", "archive_id")).alias("archive_id"))
    ids = bounded_broadcast(chosen.select("archive_id"), max_broadcast_rows)
    return archives.join(ids, "archive_id", "left_semi")


def archive_records(archives: DataFrame, tables: Sequence[str] = RAW_TABLES,
                    year: int | str = 2025, partitions: int | None = None) -> DataFrame:
    """Generic text records of the given members of every landing row passed in.

    Pass de-duplicated archives (``first_copies``) when each path must count once.
    The archives are dealt out evenly over ``partitions`` tasks, by default two
    for each core.  ``year`` is the one that member names begin with.
    """
    widths = {t: len(raw_column_names(t)) for t in tables}
    members = {t: member_name(t, year) for t in tables}
    tasks = partitions or 2 * archives.sparkSession.sparkContext.defaultParallelism
    src = archives.select("archive_path", "content").repartition(tasks)
    return src.mapInPandas(lambda it: _parse_archives(it, members, widths), RECORD_SCHEMA)


def fields_to_columns(records: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project generic records of ``table`` onto its Raw columns by position,
    padding short records with ''."""
    cols: list[Column] = []
    for i, name in enumerate(raw_column_names(table)):
        cols.append(F.coalesce(F.get(F.col("fields"), i), F.lit("")).alias(name))
    return records.where(F.col("table_name") == table).select(*keep, *cols)
