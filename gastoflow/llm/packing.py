"""Pack tokenised documents into training sequences of equal length and balanced cost.

Attention makes long pieces dearer than short ones: a piece of ``n`` tokens is
estimated to cost ``n + n * n / BALANCE``.  Each task packs its own documents, so
nothing is shuffled.  A document first fills whole sequences by itself.  What is
left of it waits in a window; the pieces of a full window are taken in descending
order, and each goes to the cheapest sequence that still has room for it.  Where
none has, the piece is cut to fill the widest gap.  Thus every sequence is full
but for the last few of a task, whose lengths are powers of two.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gastoflow.llm.bpe import vocabulary
from gastoflow.llm.bpe_codec import PIECES, codec

#: Piece length at which the quadratic part of the cost equals the linear part.
BALANCE = 512
#: Tokens that wait for each other before they are packed.
WINDOW_TOKENS = 1_000_000
#: Characters of a text that are encoded at a time.
TEXT_CHARS = 500_000
#: Places where the tokenizer always begins anew.
BREAK = re.compile(r"(?= \S)|(?<=\S[^\S ])(?=\S)")


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """The token ids of a whole text under a byte-level vocabulary file."""
    table = vocabulary(path)
    fast = tiktoken.Encoding("documents", pat_str=PIECES, special_tokens=table.special, mergeable_ranks={
        table.text[number].encode("latin-1"): number for number in table.ids.values()})

    def encode_part(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long runs of white space exceed the library's stack
            return codec(path).encode(text)

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        while len(text) - at > TEXT_CHARS:
            found = BREAK.search(text, at + TEXT_CHARS)
            if not found:
                break
            parts.append(encode_part(text[at:found.start()]))
            at = found.start()
        return np.concatenate([*parts, encode_part(text[at:])])

    return encode


def assign(sizes: Sequence[int], rooms: Sequence[int]) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """Put pieces of the given sizes into sequences with the given rooms.

    Returns the placed parts ``(piece, start, length, sequence, offset)`` and the
    ``(piece, start)`` from which pieces found no room.
    """
    room, cost = np.array(rooms, np.int64), np.zeros(len(rooms))
    waiting = [(-size, piece, 0) for piece, size in enumerate(sizes) if size]
    heapq.heapify(waiting)
    placed, left = [], []
    while waiting:
        size, piece, start = heapq.heappop(waiting)
        size = -size
        fits = np.flatnonzero(room >= size)
        if len(fits):
            sequence = fits[np.argmin(cost[fits])]
        else:
            sequence = np.argmax(room) if len(room) else 0
            if not len(room) or not room[sequence]:
                left.append((piece, start))
                continue
        length = min(size, int(room[sequence]))
        placed.append((piece, start, length, int(sequence), rooms[sequence] - int(room[sequence])))
        room[sequence] -= length
        cost[sequence] += length + length * length / BALANCE
        if length < size:
            heapq.heappush(waiting, (length - size, piece, start + length))
    return placed, left


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack all into sequences.

    Returns one row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place there).  Each
    token lies in one piece, and pieces follow each other without a gap.  A null
    or empty text is just the end id.  Rows that repeat an id are packed one by
    one.  Write the result before it is read twice: packing again may place
    documents elsewhere if their order has changed.
    """
    schema = StructType([docs.schema[id_col]]).add("start", "long").add("length", "long").add("ids", "binary") \
        .add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, encode = to_arrow_schema(schema), encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        window: list[tuple[object, np.ndarray, int, int]] = []  # id, remaining ids, their start, document's tokens

        def place(final: bool) -> None:
            nonlocal sequence
            total = sum(len(ids) for _, ids, _, _ in window)
            rooms = [length] * (total // length)
            if final:
                rooms += [1 << bit for bit in reversed(range(length.bit_length())) if total % length >> bit & 1]
            placed, left = assign([len(ids) for _, ids, _, _ in window], rooms)
            for piece, start, size, number, offset in placed:
                doc, ids, before, tokens = window[piece]
                rows.append((doc, before + start, size, ids[start:start + size].tobytes(), tokens, sequence + number, offset))
            sequence += len(rooms)
            window[:] = [(doc, ids[start:], before + start, tokens)
                         for doc, ids, before, tokens, start in ((*window[piece], start) for piece, start in left)]

        def flush() -> Iterator[pa.RecordBatch]:
            for first in range(0, len(rows), 10_000):
                columns = zip(*rows[first:first + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)
            rows.clear()

        waiting = 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                whole = len(ids) - len(ids) % length
                for start in range(0, whole, length):
                    rows.append((doc.as_py(), start, length, ids[start:start + length].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    window.append((doc.as_py(), ids[whole:].copy(), whole, len(ids)))
                    waiting += len(ids) - whole
                if waiting >= WINDOW_TOKENS:
                    place(final=False)
                    waiting = sum(len(ids) for _, ids, _, _ in window)
                if len(rows) >= 10_000:
                    yield from flush()
        place(final=True)
        yield from flush()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
