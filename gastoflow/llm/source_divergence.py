"""Source divergence audit: how the vocabulary of each source differs from the others of its language.

Every source has, for each term of its language, a smoothed frequency in parts
per thousand million; two sources are compared by the sum over all terms of
``(p - q)**2 / q``, rounded down term by term, in whole numbers throughout.

Most terms occur in few sources.  The sum therefore starts from what it would be
if no term occurred in either source, and is corrected for terms that occur in
one of them and for terms that occur in both.  For the second correction, each
term's row of sources and frequencies is inserted in a frequent-pattern tree:
rows that begin alike share a path, and a pair of sources is corrected once per
node and ancestor, times the number of terms that pass through the node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastoflow.operators.joins import bounded_broadcast
from gastoflow.operators.materialize import materialize

#: A frequency of one.
UNIT = 1_000_000_000
#: Different terms that a task counts before it passes the counts on.
COUNTED_TERMS = 400_000
#: Bytes of one text that are split into terms at a time.
TEXT_BYTES = 4_000_000
#: Most (language, source) groups that are broadcast; more are joined by a shuffle.
BROADCAST_GROUPS = 200_000
#: Pairs of a node and an ancestor that are corrected at a time.
TREE_PAIRS = 500_000
#: ASCII letters in lower case and all bytes of other characters; the rest separates terms.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded part at a time."""
    at = 0
    while at < len(text):
        # a part ends at a separator; a byte below 0x80 is always a whole character
        end = min(at + TEXT_BYTES, len(text))
        while end < len(text) and LETTERS[text[end]] != 0x20:
            end += 1
        yield text[at:end].translate(LETTERS).split()
        at = end


def count_terms(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Partial counts ``(lang, source, term, n, docs)``; each group also gets the empty term, with none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs_) in found.items():
                names = list(n)
                for first in range(0, len(names), 50_000):
                    part = names[first:first + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part), pa.string()), pa.array([source] * len(part), pa.string()),
                         pa.array(part, pa.binary()).cast(pa.string()),
                         pa.array([n[t] for t in part], pa.int64()), pa.array([docs_[t] for t in part], pa.int64())],
                        ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for text, lang, source in zip(*batch.columns):
                n, docs_ = found.setdefault((lang.as_py(), source.as_py()), (Counter({b"": 0}), Counter()))
                seen: set[bytes] = set()
                for words in terms(text.as_py()):
                    n.update(words)
                    seen.update(words)
                docs_.update(seen)
            if sum(len(n) for n, _ in found.values()) > COUNTED_TERMS:
                yield from counted()
        yield from counted()

    known = docs.select(F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a)
                          for c, a in ((lang_col, "lang"), (source_col, "source"))])
    return known.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def frequency(n: str, total: str, vocabulary: str) -> Column:
    """``1 + floor(UNIT * (n + 1) / (total + vocabulary))``, exact for counts of any size."""
    return F.expr(f"1L + cast({UNIT} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0)) "
                  f"div cast(greatest({total} + {vocabulary}, 1) as decimal(19, 0))")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def shared_corrections(rows: DataFrame) -> DataFrame:
    """Per ordered pair of sources, the correction for terms that occur in both.

    ``rows`` holds distinct ``row`` arrays of ``(source, p, p0)`` in the order of
    the sources, and ``n``, the number of terms with that row; ``p0`` is the
    frequency of a term that does not occur.  A pair gets ``f(p, q) - f(p, q0) -
    f(p0, q) + f(p0, q0)`` for every such term.  Sorted rows are the tree in
    depth-first order.  A path cut by the end of a batch is two paths with a part
    of its terms each, which adds up to the same.
    """
    f = lambda p, q: (p - q) * (p - q) // q

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            items = batch.column("row")
            bounds = items.offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            flat = items.flatten()
            source, p, p0 = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)
            depth = np.arange(len(row)) - bounds[row]
            # an item opens a node unless the row before has the same path up to it
            above = np.where((row > 0) & (depth < np.append(0, sizes)[row]), bounds[row - 1] + depth, -1)
            same = (above >= 0) & (source == source[above]) & (p == p[above])
            opens = np.maximum.accumulate(np.where(same, -1, np.arange(len(row)))) >= bounds[row]
            by_depth = np.argsort(depth, kind="stable")
            node = np.empty(len(row), np.int64)
            node[by_depth] = np.cumsum(opens[by_depth]) - 1
            passing = np.zeros(int(opens.sum()), np.int64)
            np.add.at(passing, node, batch.column("n").to_numpy()[row])

            nodes = np.flatnonzero(opens & (depth > 0))
            ends = np.cumsum(depth[nodes])
            first = 0
            while first < len(nodes):
                base = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, base + TREE_PAIRS, "right")))
                chosen = nodes[first:last]
                b = np.repeat(chosen, depth[chosen])
                a = bounds[row[b]] + np.arange(len(b)) - np.repeat(ends[first:last] - depth[chosen] - base, depth[chosen])
                times = passing[node[b]]
                for x, y in ((a, b), (b, a)):
                    value = times * (f(p[x], p[y]) - f(p[x], p0[y]) - f(p0[x], p[y]) + f(p0[x], p0[y]))
                    order = np.lexsort((source[y], source[x]))
                    x, y = source[x][order], source[y][order]
                    new = np.flatnonzero(np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])))
                    yield pa.RecordBatch.from_arrays([pa.array(x[new]), pa.array(y[new]),
                                                      pa.array(np.add.reduceat(value[order], new))], ["a", "b", "value"])
                first = last

    return rows.repartitionByRange("row").sortWithinPartitions("row").mapInArrow(correct, "a long, b long, value long")


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare every source with the others of its language, and name its own terms.

    Terms are runs of letters and non-ASCII characters, A-Z read as a-z; a
    language keeps those that occur in at least ``min_docs`` of its documents.
    Null texts, languages and sources are empty ones.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: each other source of the language, the most different first;
      0 for all if the language keeps no term;
    * part ``term``: the terms that are more frequent in the source than in its
      language, the most distinctive ``top_terms``.

    Equal values are ranked by item.  An empty table gives no rows.
    """
    # one shuffle by term serves both steps: sum up each source, then list the sources
    counts = count_terms(docs, text_col, lang_col, source_col).repartition("lang", "term") \
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = materialize(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(f"term = '' OR docs >= {min_docs}").drop("docs"))

    items = kept.where("term <> ''").select("lang", "term", "n_lang", F.inline("sources"))
    languages = kept.groupBy("lang").agg(F.count_if(F.expr("term <> ''")).alias("vocabulary"), F.sum("n_lang").alias("total_lang"))
    totals = items.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = kept.where("term = ''").select("lang", F.inline("sources")).drop("n") \
        .join(languages, "lang").join(totals, ["lang", "source"], "left").na.fill(0, ["total"]) \
        .withColumn("p0", frequency("0L", "total", "vocabulary")) \
        .withColumn("id", F.monotonically_increasing_id())
    groups = bounded_broadcast(groups, BROADCAST_GROUPS)

    frequencies = items.join(groups, ["lang", "source"]) \
        .withColumn("p", frequency("n", "total", "vocabulary"))
    own = frequencies.withColumn("q", frequency("n_lang", "total_lang", "vocabulary")).where("p > q") \
        .select("lang", "source", F.col("term").alias("item"), divergence("p", "q").alias("value"))

    other = groups.select("lang", F.col("source").alias("item"), F.col("id").alias("b"), F.col("p0").alias("q0"))
    pairs = groups.join(other, "lang").where("id <> b")
    none = pairs.select(F.col("id").alias("a"), "b", (F.col("vocabulary") * divergence("p0", "q0")).alias("value"))
    one = frequencies.groupBy("lang", "id", "p", "p0").count().join(other, "lang").where("id <> b")
    one = one.select(F.inline(F.array(
        F.struct(F.col("id").alias("a"), "b",
                 (F.col("count") * (divergence("p", "q0") - divergence("p0", "q0"))).alias("value")),
        F.struct(F.col("b").alias("a"), F.col("id").alias("b"),
                 (F.col("count") * (divergence("q0", "p") - divergence("q0", "p0"))).alias("value")))))
    rows = frequencies.groupBy("lang", "term") \
        .agg(F.array_sort(F.collect_list(F.struct("id", "p", "p0"))).alias("row")).where("size(row) > 1") \
        .groupBy("row").agg(F.count("*").alias("n"))
    sums = none.unionByName(one).unionByName(shared_corrections(rows)) \
        .groupBy("a", "b").agg(F.sum(F.col("value").cast("decimal(20, 0)")).cast("long").alias("value"))
    compared = pairs.select("lang", "source", "item", F.col("id").alias("a"), "b").join(sums, ["a", "b"])

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return compared.withColumn("rank", F.row_number().over(ranked)).select(*columns("pair")).unionByName(
        own.withColumn("rank", F.row_number().over(ranked)).where(f"rank <= {top_terms}").select(*columns("term")))
