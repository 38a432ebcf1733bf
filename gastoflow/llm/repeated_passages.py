"""Removal of repeated passages: every byte of a later copy goes, the first stays.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier, in a document with a smaller id or further up in the same one.

1. The start positions of such strings are cut into runs that share an anchor:
   the smallest hash among the short strings inside.  Equal strings have equal
   anchors, so they meet when runs are grouped by anchor.
2. Runs whose bytes are equal throughout are settled at once, within each block
   of documents before anything is shuffled: all but the first are copies.
3. Runs that share an anchor but differ elsewhere are put in suffix order.  The
   nearest strings there, before and after, that start earlier in the corpus give
   each string's longest previous factor.  If that has ``length`` bytes, the
   string is a copy.
4. An anchor of very many such runs, as from a phrase that stands in many
   surroundings, would overload one task.  Its strings are hashed one by one and
   grouped by that hash instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gastoflow.llm.batches import utf8_blocks
from gastoflow.llm.rolling import RangeHashes, sliding_minimum
from gastoflow.operators.joins import bounded_broadcast
from gastoflow.operators.materialize import materialize

ANCHOR = 24
BLOCK_BYTES = 1_000_000
#: Runs held by a task before those that repeat each other are settled.
BLOCK_RUNS = 500_000
#: Most runs of one anchor that are put in suffix order together.
ANCHOR_RUNS = 10_000
#: Largest number of more frequent anchors that is broadcast.
BROADCAST_ANCHORS = 1_000_000
LOW = np.uint64((1 << 20) - 1)

RUNS = StructType().add("anchor", "long").add("run", "long").add("doc", "long").add("first", "integer").add("end", "integer")


def cut_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of start positions with one anchor: ``(anchor, run, row, first, end)``.

    ``end`` is where the last string of the run ends; both offsets count from
    the row's beginning.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = RangeHashes(data)
    short = hashes.all(ANCHOR)
    places = np.arange(len(short), dtype=np.uint64) & LOW
    chosen = sliding_minimum((short & ~LOW) | places, length - ANCHOR + 1) & LOW
    sizes = np.diff(bounds)
    invalid = np.zeros(len(data) + 1, np.int32)
    np.add.at(invalid, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(invalid, bounds[1:], -1)
    valid = np.cumsum(invalid)[:len(chosen)] == 0
    begins = valid.copy()
    begins[1:] &= (chosen[1:] != chosen[:-1]) | ~valid[:-1]
    starts = bounds[:-1][sizes >= length]
    begins[starts] = True
    first = np.flatnonzero(begins)
    ends_valid = valid & ~np.append(valid[1:] & ~begins[1:], False)
    end = np.flatnonzero(ends_valid) + length
    anchor_at = first + ((chosen[first] - first.astype(np.uint64)) & LOW).astype(np.int64)
    row = np.searchsorted(bounds, first, "right") - 1
    return short[anchor_at], hashes.of(first, end), row, first - bounds[row], end - bounds[row]


def overlapping(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A very long text in parts, each string of ``length`` bytes in one of them; other blocks as they are."""
    if len(data) <= 2 * BLOCK_BYTES:
        yield 0, data, bounds
        return
    for at in range(0, len(data) - length + 1, BLOCK_BYTES):
        part = data[at:at + BLOCK_BYTES + length - 1]
        yield at, part, np.array([0, len(part)])


def settle(anchor, run, doc, first, end) -> tuple[np.ndarray, np.ndarray]:
    """Row order by run and position, and which of these rows copy an earlier one."""
    order = np.lexsort((first, doc, run))
    run, doc, first = run[order], doc[order], first[order]
    leads = np.append(True, run[1:] != run[:-1])[:len(run)]
    lead = np.maximum.accumulate(np.where(leads, np.arange(len(run)), 0))
    return order, (doc != doc[lead]) | (first != first[lead])


def joined(doc: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge ranges of the same document that touch or overlap."""
    order = np.lexsort((end, first, doc))
    doc, first, end = doc[order], first[order], end[order]
    if not len(doc):
        return doc, first, end
    group = np.cumsum(np.append(0, doc[1:] != doc[:-1]))
    reach = np.maximum.accumulate(end + group * (1 << 40)) - group * (1 << 40)
    begins = np.append(True, (doc[1:] != doc[:-1]) | (first[1:] > reach[:-1]))
    return doc[begins], first[begins], reach[np.append(np.flatnonzero(begins)[1:] - 1, len(doc) - 1)]


def _batch(anchor, run, doc, first, end, copies) -> pa.RecordBatch:
    """Open runs as they are, and copies as merged ranges that need no anchor."""
    keep = ~copies
    doc_, first_, end_ = joined(doc[copies], first[copies], end[copies])
    columns = [np.append(a[keep].view(np.int64), b) for a, b in ((anchor, doc_), (run, np.zeros(len(doc_), np.int64)))]
    columns += [np.append(a[keep], b) for a, b in ((doc, doc_), (first, first_), (end, end_))]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, ("i8", "i8", "i8", "i4", "i4"))],
                                      RUNS.names)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` and ``text``.  A column that is never null needs no filter before a join,
    so all joins read the same shuffled texts; null ids stand for one document."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("doc"), F.col(text_col).alias("text"))


def repeated_ranges(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges ``(doc, first, end)`` of the documents' texts that repeat earlier text.

    Ranges may overlap.  Ids are integers; rows that repeat an id are taken for
    the same document.  Texts shorter than ``length`` bytes hold no range.
    """
    rows = _rows(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def settled() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            held.clear()
            order, copies = settle(*columns)
            return _batch(*(c[order] for c in columns), copies)

        for batch in batches:
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            for at, data, bounds in utf8_blocks(batch, "text", BLOCK_BYTES):
                for shift, part, part_bounds in overlapping(data, bounds, length):
                    anchor, run, row, first, end = cut_runs(part, part_bounds, length)
                    held.append((anchor, run, ids[at + row], first + shift, end + shift))
                    if sum(len(c[0]) for c in held) >= BLOCK_RUNS:
                        yield settled()
        if held:
            yield settled()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle equal runs and pass on those whose anchor has others, of rows sorted by anchor, run and place.

        Between batches only the first of the last equal runs is held.
        """
        last, sent = None, False
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            done = columns[1] == 0
            ranges = [c[done] for c in columns[2:]]
            columns = [c[~done] for c in columns]
            if last:
                columns = [np.append(a, b) for a, b in zip(last, columns)]
            anchor, run, doc, first, end = columns
            open_ = np.zeros(0, np.int64)
            if len(run):
                leads = np.append(True, (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1]))
                lead = np.maximum.accumulate(np.where(leads, np.arange(len(run)), 0))
                copies = (doc != doc[lead]) | (first != first[lead])
                ranges = [np.append(a, b[copies]) for a, b in zip(ranges, (doc, first, end))]
                _, back, counts = np.unique(anchor[leads], return_inverse=True, return_counts=True)
                open_ = np.flatnonzero(leads)[counts[back] > 1]
                if sent:
                    open_ = open_[open_ > 0]
                sent = bool(counts[back[-1]] > 1 or sent and lead[-1] == 0)
                last = [c[lead[-1]:lead[-1] + 1] for c in columns]
            ranges = joined(*ranges)
            zero = np.zeros(len(ranges[0]), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(a[open_], b).astype(t)) for a, b, t in zip(
                    columns, (zero, zero, *ranges), ("i8", "i8", "i8", "i4", "i4"))], RUNS.names)

    runs = materialize(rows.mapInArrow(cut, RUNS).repartition("anchor")
                       .sortWithinPartitions("anchor", "run", "doc", "first").mapInArrow(compare, RUNS))
    settled_ranges = runs.where("run = 0").select("doc", "first", "end")
    return settled_ranges.unionByName(_factor_ranges(rows, runs.where("run <> 0"), length))


def by_document(rows: DataFrame) -> DataFrame:
    """Texts dealt out by document; every reader of this plan shares one shuffle."""
    return rows.repartition("doc")


def _factor_ranges(rows: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The repeated ranges among runs that share an anchor but not all their bytes."""
    frequent = bounded_broadcast(runs.groupBy("anchor").count().where(f"count > {ANCHOR_RUNS}")
                                 .select("anchor", F.lit(True).alias("frequent")), BROADCAST_ANCHORS)
    any_frequent = not frequent.isEmpty()
    runs = runs.join(frequent, "anchor", "left") if any_frequent else runs.withColumn("frequent", F.lit(None).cast("boolean"))
    wanted = runs.groupBy("doc").agg(F.collect_list(F.struct("anchor", "first", "end", "frequent")).alias("runs"))
    cut = by_document(rows).join(wanted, "doc").select("doc", F.col("text").cast("binary").alias("data"), "runs") \
        .select("doc", F.expr("transform(array(data), d -> transform(runs, r -> struct(r.anchor as anchor, "
                              "r.frequent as frequent, r.first as first, substring(d, r.first + 1, r.end - r.first) as data)))[0]").alias("runs")) \
        .select("doc", F.inline_outer("runs")).distinct()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by("anchor")
        doc, anchor, first = (table.column(c).to_numpy() for c in ("doc", "anchor", "first"))
        data = table.column("data").to_pylist()
        ends = np.cumsum([len(d) for d in data])
        changes = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor))
        begin = 0
        while begin < len(anchor):  # whole anchors, about a block at a time
            base = ends[begin - 1] if begin else 0
            stop = changes[max(np.searchsorted(ends[changes - 1], base + BLOCK_BYTES, "right") - 1,
                               np.searchsorted(changes, begin, "right"))]
            flat = np.frombuffer(b"".join(data[begin:stop]), np.uint8)
            sizes = np.diff(np.append(base, ends[begin:stop]))
            starts = np.repeat(np.append(0, np.cumsum(sizes)[:-1]), sizes - length + 1)
            within = np.arange(len(starts)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
            of = np.repeat(np.arange(begin, stop), sizes - length + 1)
            at = first[of] + within
            again = previous_factors(flat, starts + within, doc[of], at, length) >= length
            d, f, e = joined(doc[of][again], at[again], at[again] + length)
            yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(f.astype("i4")), pa.array(e.astype("i4"))],
                                             ["doc", "first", "end"])
            begin = stop

    if not any_frequent:
        return cut.repartition("anchor").mapInArrow(match, "doc long, first int, end int")
    return cut.where("frequent IS NULL").repartition("anchor").mapInArrow(match, "doc long, first int, end int") \
        .unionByName(_hashed_ranges(cut.where("frequent"), length))


def _hashed_ranges(runs: DataFrame, length: int) -> DataFrame:
    """The repeated ranges among runs of any number, found by a hash of every string.

    Each batch settles its own copies, so a string that stands in very many
    documents is shuffled once per batch.
    """
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, first = (batch.column(c).to_numpy() for c in ("doc", "first"))
            data = batch.column("data").to_pylist()
            sizes = np.array([len(d) for d in data])
            n = sizes - length + 1
            of = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            hashes = RangeHashes(np.frombuffer(b"".join(data), np.uint8)).all(length)[(np.cumsum(sizes) - sizes)[of] + within]
            at = first[of] + within
            columns = hashes, hashes, doc[of], at, at + length
            order, copies = settle(*columns)
            yield _batch(*(c[order] for c in columns), copies)

    # ranges that are settled have run 0 and stay with their document
    equal = Window.partitionBy("run", F.when(F.col("run") == 0, F.col("doc")))
    place = F.struct("doc", "first")
    return runs.mapInArrow(strings, RUNS).withColumn("earliest", F.min(place).over(equal)) \
        .where((F.col("run") == 0) | (place != F.col("earliest"))).select("doc", "first", "end")


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix by its first ``length`` bytes, by prefix doubling."""
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    ranks = np.zeros(len(data) + length, np.uint64)
    for i in range(8):
        ranks = (ranks << np.uint64(8)) | padded[i:i + len(ranks)]
    known = 8
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    while known < length:
        step = min(known, length - known)
        ahead = np.append(ranks[step:], np.zeros(step, np.uint64))
        ranks = np.unique((ranks << np.uint64(32)) | ahead, return_inverse=True)[1].astype(np.uint64)
        known += step
    return ranks


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the nearest place before it with a smaller one, or -1.

    All values look at once; one that finds no smaller value follows the link of
    the value that it met.
    """
    link = np.arange(-1, len(values) - 1)
    looking = np.flatnonzero(link >= 0)
    while len(looking):
        looking = looking[values[link[looking]] >= values[looking]]
        link[looking] = link[link[looking]]
        looking = looking[link[looking] >= 0]
    return link


def common_lengths(hashes: RangeHashes, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, agree from places ``a`` and ``b`` on."""
    known = np.zeros(len(a), np.int64)
    for bit in reversed(range(most.bit_length())):
        longer = np.minimum(known + (1 << bit), most)
        known = np.where(hashes.of(a, a + longer) == hashes.of(b, b + longer), longer, known)
    return known


def previous_factors(data: np.ndarray, starts: np.ndarray, doc: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The longest match, up to ``length`` bytes, of each string at ``starts`` with one that starts earlier.

    ``doc`` and ``at`` say where in the corpus a string starts.  In suffix order,
    the longest earlier match is the nearest earlier string on either side.
    """
    by_place = np.lexsort((at, doc))
    place = np.empty(len(starts), np.int64)
    place[by_place] = np.cumsum(np.append(0, (np.diff(doc[by_place]) != 0) | (np.diff(at[by_place]) != 0)))
    order = np.lexsort((place, suffix_ranks(data, length)[starts]))
    place, starts = place[order], starts[order]
    before = previous_smaller(place)
    after = len(place) - 1 - previous_smaller(place[::-1])[::-1]
    hashes, longest = RangeHashes(data), np.zeros(len(starts), np.int64)
    for other, found in ((before, before >= 0), (after, after < len(place))):
        longest[found] = np.maximum(longest[found], common_lengths(hashes, starts[found], starts[other[found]], length))
    result = np.empty(len(starts), np.int64)
    result[order] = longest
    return result


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of every whole text.

    Returns one row per input row: the id, ``n_bytes``, ``removed`` (the maximal
    removed byte ranges) and ``kept`` (the remaining bytes, joined; a cut may
    fall inside a character).  Null is the empty text.
    """
    rows = _rows(docs, id_col, text_col)
    ranges = repeated_ranges(docs, length, id_col, text_col).groupBy("doc") \
        .agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    span = StructType().add("first", "integer").add("end", "integer")
    schema = StructType([docs.schema[id_col]]).add("n_bytes", "long").add("removed", ArrayType(span)).add("kept", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            out = []
            for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "ranges"))):
                data, kept, at, removed = (text or "").encode(), [], 0, []
                for r in sorted(found or (), key=lambda r: r["first"]):
                    if removed and r["first"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], r["end"])
                    else:
                        removed.append(r)
                for r in removed:
                    kept.append(data[at:r["first"]])
                    at = r["end"]
                out.append((doc, len(data), removed, b"".join([*kept, data[at:]])))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), arrow.types)], schema=arrow)

    return by_document(rows).join(ranges, "doc", "left").mapInArrow(cut, schema)
