"""Arrow helpers shared by the text operators.

Text columns reach Python as Arrow batches; these helpers view them as flat
byte arrays and append result columns to the rows they came from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


#: Which byte values are ASCII white space.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Rows whose texts and results are held as Python objects at a time.
SLICE_ROWS = 1000


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as Python strings, null read as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def utf8_blocks(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``.

    Yields ``(first_row, data, bounds)``: the rows' UTF-8 bytes end to end and
    the ``n + 1`` offsets between them.  A row is never cut, so one very long
    text makes one large block.  Null is the empty text.
    """
    column_ = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(column_):
        return
    _, offsets, data = column_.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column_.offset:column_.offset + len(column_) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column_):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column_))
        yield first, flat[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def text_pieces(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``utf8_blocks``, but longer texts come in several pieces, each a block with one row.

    They are cut after ASCII white space only, so no word is cut; a text without
    any stays whole.
    """
    for first, data, bounds in utf8_blocks(batch, column, max_bytes):
        while len(data) > max_bytes:  # then it is a single text
            at = max_bytes
            while at < len(data) and not SPACE[data[at:at + max_bytes]].any():
                at += max_bytes
            at += int(np.argmax(SPACE[data[at:at + max_bytes]])) + 1 if at < len(data) else 0
            at = min(at, len(data))
            yield first, data[:at], np.array([0, at])
            data = data[at:]
            bounds = np.array([0, len(data)])
        yield first, data, bounds


def append_columns(df: DataFrame, added: StructType,
                   start: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Append computed columns to every row of ``df``, batch by batch.

    ``start`` runs once per task and returns the function that turns a batch
    into one list or array per field of ``added``.  Input columns of the same
    names are replaced.
    """
    base = df.drop(*added.names)
    schema = StructType(base.schema.fields + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = to_arrow_schema(added).types
        compute = start()
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            new = [pa.array(values, kind) for values, kind in zip(compute(batch), kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return base.mapInArrow(run, schema)
