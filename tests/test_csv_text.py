"""The CSV export reader on files written here, odd records included.

All file contents below are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from gastoflow.schemas import raw_column_names
from gastoflow.sources.csv_text import CsvFormatError, read_csv_export


def write_export(folder: str, lines: list[str]) -> str:
    path = os.path.join(folder, "export.csv")
    with open(path, "wb") as f:
        f.write("\r\n".join(lines).encode("latin-1") + b"\r\n")
    return path


def quoted(fields):
    return ";".join('"' + f.replace('"', '""') + '"' for f in fields)


def test_dialect(spark, scratch_dir):
    n = len(raw_column_names("raw_trecho"))
    lines = [quoted([f"h{i}" for i in range(n)]),
             quoted(['São; "x"'] + ["a"] * (n - 1)),
             quoted(["two\nlines"] + ["b"] * (n - 1)),
             "",
             quoted(["", "NA", " p ", "c:\\"] + ["d"] * (n - 4)),
             quoted(["short"] + ["e"] * (n - 3))]
    rows = [tuple(r) for r in read_csv_export(spark, write_export(scratch_dir, lines), "raw_trecho").collect()]
    assert rows[0][0] == 'São; "x"'
    assert rows[1][0] == "two\nlines"
    assert rows[2][:4] == ("", "NA", " p ", "c:\\")
    assert rows[3][0] == "short" and rows[3][-2:] == ("", "")
    assert len(rows) == 4


def test_long_record_fails(spark, scratch_dir):
    n = len(raw_column_names("raw_trecho"))
    lines = [quoted([f"h{i}" for i in range(n)]), quoted(["x"] * (n + 1))]
    with pytest.raises(CsvFormatError):
        read_csv_export(spark, write_export(scratch_dir, lines), "raw_trecho").collect()


def test_one_extra_empty_field_fails(spark, scratch_dir):
    width = len(raw_column_names("raw_pagamento"))
    for name, fields in (("short", width - 1), ("long", width + 1)):
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write("h\r\n" + ";".join(['""'] * fields) + "\r\n")
    assert read_csv_export(spark, f"{scratch_dir}/short.csv", "raw_pagamento").count() == 1
    with pytest.raises(CsvFormatError):
        read_csv_export(spark, f"{scratch_dir}/long.csv", "raw_pagamento")
