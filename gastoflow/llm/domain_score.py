"""Cross-entropy difference: how much more a text resembles a target than the corpus at large.

Two models of word n-grams are counted over all documents: one on the target
texts, one on all.  A document's score is the mean over its words of the
target's loss less the corpus's.

Documents are dealt into blocks of some megabytes.  Each block counts its own
n-grams, so even the most frequent one is shuffled once per block.  A block's
n-grams are sorted by hash and cut into ranges, each packed into one row; the
blocks' counts are summed range by range, and each block gets back the sums in
the order of its n-grams.  The models are never held in one place and grow with
the corpus.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gastoflow.llm.batches import text_pieces
from gastoflow.llm.rolling import RangeHashes, mix
from gastoflow.llm.scripts import UNSPACED

#: Words in the longest n-gram.
ORDER = 2
BLOCK_BYTES = 8_000_000
#: Bytes of text that are split into words at a time.
PIECE_BYTES = 1_000_000
#: A range of hashes holds about as many n-grams as this many blocks.
RANGE_BLOCKS = 1
#: Weight of the shorter n-gram's estimate, in expected occurrences.
SMOOTHING = 1.0
#: The n-gram of no words; it counts all words and is the first of every block.
EMPTY = np.zeros(1, np.uint64)


@lru_cache(maxsize=1)
def characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: 0 between words, 1 in words, 2 a word by itself; and a value that ignores case."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0x110000)], np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] *= 2
    lower = [chr(c).lower() for c in range(0x110000)]
    folded = np.array([ord(s) if len(s) == 1 else c for c, s in enumerate(lower)], np.uint64)
    return kinds, mix((folded + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of some UTF-8 texts, and the offsets between the texts."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
    kinds, values = characters()
    kind = kinds[points]
    before, after = np.append(0, kind)[:len(kind)], np.append(kind, 0)[1:]
    before[bounds[bounds < len(kind)]] = 0
    after[bounds[bounds > 0] - 1] = 0
    first = np.flatnonzero((kind == 2) | (kind == 1) & (before != 1))
    end = np.flatnonzero((kind == 2) | (kind == 1) & (after != 1)) + 1
    return RangeHashes(points, values).of(first, end), np.searchsorted(first, bounds)


class Block:
    """The n-grams of some texts: for each order, where one ends (``places``) and which it is (``which``)."""

    def __init__(self, table: pa.Table, text_col: str, target: str):
        batch = table.select([text_col, target]).combine_chunks().to_batches()[0]
        parts = [(rows, *word_hashes(data, bounds)) for rows, data, bounds in text_pieces(batch, text_col, PIECE_BYTES)]
        words = np.concatenate([w for _, w, _ in parts])
        self.sizes = np.zeros(batch.num_rows, np.int64)
        for first, _, bounds in parts:
            self.sizes[first:first + len(bounds) - 1] += np.diff(bounds)
        marked = np.array(batch.column(target).to_pylist(), bool)
        self.marked = np.repeat(marked, self.sizes).astype(np.int64)
        ends = np.cumsum(self.sizes)
        position = np.arange(len(words)) - np.repeat(ends - self.sizes, self.sizes)
        grams, self.places = [words], [np.arange(len(words))]
        for order in range(2, ORDER + 1):
            longer = mix(np.append(np.uint64(0), grams[-1])[:len(words)] * np.uint64(0xD6E8FEB86659FD93) + words)
            grams.append(longer)
            self.places.append(np.flatnonzero(position >= order - 1))
        found = np.concatenate([g[p] for g, p in zip(grams, self.places)])
        self.names, which, self.n = np.unique(found, return_inverse=True, return_counts=True)
        self.which = np.split(which, np.cumsum([len(p) for p in self.places])[:-1])
        self.n_target = np.bincount(which, np.concatenate([self.marked[p] for p in self.places]),
                                    len(self.names)).astype(np.int64)

    def scores(self, n_words: int, n_target_words: int) -> np.ndarray:
        """Each text's mean loss difference, when ``n`` and ``n_target`` hold the corpus's counts.

        The ratio of the two models' chances is the n-gram's count in the target
        over the count expected from the corpus, smoothed with the ratio of the
        shorter n-gram.  The scored word itself is left out of all counts, or a
        text would resemble the target for being part of it.
        """
        ratio = np.ones(len(self.marked))
        before = np.full(len(ratio) + 1, n_words), np.full(len(ratio) + 1, n_target_words)
        for places, which in zip(self.places, self.which):
            own = self.marked[places]
            n, n_target = self.n[which], self.n_target[which]
            expected = (n - 1) * (before[1][places] - own) / np.maximum(1, before[0][places] - 1)
            ratio[places] = (n_target - own + SMOOTHING * ratio[places]) / (expected + SMOOTHING)
            before = np.zeros(len(ratio) + 1, np.int64), np.zeros(len(ratio) + 1, np.int64)
            before[0][places + 1], before[1][places + 1] = n, n_target
        sums = np.append(0.0, np.cumsum(-np.log(ratio)))
        ends = np.cumsum(self.sizes)
        return (sums[ends] - sums[ends - self.sizes]) / np.maximum(1, self.sizes)


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes: all the lowest ones first, all the highest, mostly equal, last; this compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def summed(counts: pa.Table) -> pa.Table:
    """Replace the counts of one range in each block by their sums over all blocks."""
    names = [np.cumsum(unpacked(x.as_py(), "u8"), dtype=np.uint64) for x in counts.column("names")]
    which = np.unique(np.concatenate(names), return_inverse=True)[1]
    ends = np.cumsum([len(x) for x in names])[:-1]
    columns = []
    for column in ("n", "n_target"):
        own = np.concatenate([unpacked(x.as_py(), "u4") for x in counts.column(column)])
        total = np.zeros(which.max() + 1, np.int64)
        np.add.at(total, which, own)
        columns.append(pa.array([packed(x) for x in np.split(total[which], ends)], pa.binary()))
    return pa.table([counts.column("block"), counts.column("range"), *columns], ["block", "range", "n", "n_target"])


def score_domain(docs: DataFrame, target: str, id_col: str = "doc_id", text_col: str = "text",
                 score_col: str = "loss_difference") -> DataFrame:
    """Append each document's mean loss difference per word; low means close to the target.

    ``target`` names a boolean column that marks the target's documents (null:
    no).  Texts without words score 0, as do all if no text is in the target.
    An input column of the name ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    block_col = "_block"
    while block_col in docs.columns:
        block_col += "_"
    n_blocks = (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BLOCK_BYTES + 1
    n_ranges = -(-n_blocks // RANGE_BLOCKS)
    # by id and text, so that every reader finds a document in the same block
    blocks = docs.withColumn(block_col, F.pmod(F.xxhash64(id_col, text_col), F.lit(n_blocks))).repartition(block_col)

    def count(table: pa.Table) -> pa.Table:
        block = Block(table, text_col, target)
        names = np.append(EMPTY, block.names)
        n = np.append(len(block.marked), block.n).astype("u4")
        n_target = np.append(block.marked.sum(), block.n_target).astype("u4")
        within = ((names >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, within[1:] != within[:-1]))
        rows = [(table.column(block_col)[0].as_py(), int(within[i]), packed(np.diff(names[i:j], prepend=np.uint64(0))),
                 packed(n[i:j]), packed(n_target[i:j])) for i, j in zip(first, [*first[1:], len(names)])]
        return pa.table([*zip(*rows)], ["block", "range", "names", "n", "n_target"])

    sums = blocks.groupBy(block_col).applyInArrow(count, "block long, range long, names binary, n binary, n_target binary") \
        .groupBy("range").applyInArrow(summed, "block long, range long, n binary, n_target binary")
    schema = StructType(docs.schema.fields + [StructField(score_col, DoubleType())])

    def score(table: pa.Table, sums: pa.Table) -> pa.Table:
        block, sums = Block(table, text_col, target), sums.sort_by("range")
        n, n_target = (np.concatenate([unpacked(x.as_py(), "i8") for x in sums.column(c)]) for c in ("n", "n_target"))
        block.n, block.n_target = n[1:], n_target[1:]
        return table.drop_columns(block_col).append_column(score_col, pa.array(block.scores(n[0], n_target[0])))

    return blocks.groupBy(block_col).cogroup(sums.groupBy("block")).applyInArrow(score, schema)
