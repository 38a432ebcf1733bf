"""Benchmark passages in documents, found by spaced seeds with DataFrame functions only.

A seed is a hash of some of the words in a short window; the mask that picks
them ignores fixed positions, so a replaced word at one of these leaves the seed
unchanged.  Seeds of documents are joined to seeds of benchmark items.  Each hit
fixes how an item lies over a document, and the words of both are then compared
along that alignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastoflow.llm.scripts import UNSPACED
from gastoflow.operators.materialize import materialize

#: A leak is a stretch of so many words of an item (or all, if it has fewer) ...
STRETCH = 13
#: ... of which this share stands in the document at the same place.
LEAST_MATCH = 0.8
#: By the length of a stretch, the word positions that each mask hashes; words at the others may differ.
#: Wherever the replaced words of a leak stand, one of its masks fits between them.
MASKS = {
    1: ((0,),),
    2: ((0, 1),),
    3: ((0, 1, 2),),
    4: ((0, 1, 2, 3),),
    5: ((0, 1, 2), (0, 1, 3)),
    6: ((0, 1, 2, 3), (0, 1, 3, 4)),
    7: ((0, 1, 3, 4),),
    8: ((0, 1, 2, 4, 5), (0, 1, 3, 4, 5)),
    9: ((0, 1, 2, 3, 5, 6), (0, 1, 3, 4, 5, 6)),
    10: ((0, 1, 2, 4, 5), (0, 1, 3, 5, 6), (0, 1, 2, 5, 6)),
    11: ((0, 1, 3, 5, 6), (0, 1, 2, 5, 6)),
    12: ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7)),
    13: ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8)),
}
#: Bounds on what is broadcast; larger tables are shuffled.
BROADCAST_SEEDS = 1_000_000
BROADCAST_DOCUMENTS = 200_000


LONE = "[" + "".join(f"\\x{{{first:X}}}-\\x{{{last:X}}}" for first, last in UNSPACED) + "]"


def words(text: Column) -> Column:
    """Lower-case words: runs of letters, marks and digits; null has none.

    In scripts written without spaces every character is a word.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when((F.octet_length(lower) > F.length(lower)) & lower.rlike(LONE),
                    F.regexp_replace(lower, f"({LONE})", " $1 ")).otherwise(lower)
    return F.filter(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def seeds(rows: DataFrame, tokens: str, lengths: set[int], items: bool = False) -> DataFrame:
    """One row per window and mask: the other columns, ``at`` (from 0) and ``seed``.

    ``lengths`` are those of the stretches to find.  Benchmark items (``items``)
    get only the masks of their own length.  The array of word hashes is bound to
    a lambda variable, so it is computed once per text and not once per window.
    """
    of: dict[tuple[int, ...], list[int]] = {}
    for n in sorted(lengths):
        for mask in MASKS[n]:
            of.setdefault(mask, []).append(n)
    at_mask = ", ".join(
        "if(i + {} < size(h){}, xxhash64({}, {}), null)".format(
            mask[-1], f" AND least(size(h), {STRETCH}) IN ({', '.join(map(str, own))})" if items else "",
            sum(1 << p for p in mask), ", ".join(f"h[i + {p}]" for p in mask))
        for mask, own in of.items())
    windows = F.expr(f"transform(array(transform({tokens}, w -> xxhash64(w))), "
                     f"h -> transform(sequence(0, size(h) - 1), i -> array({at_mask})))[0]")
    kept = [c for c in rows.columns if c != tokens]
    return rows.where(F.size(tokens) >= min(lengths)).select(*kept, F.posexplode(windows).alias("at", "masks")) \
        .select(*kept, "at", F.explode("masks").alias("seed")).where("seed IS NOT NULL")


def _broadcast(df: DataFrame, most: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= most else df


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the benchmark items that documents contain, with some words replaced or not.

    Returns one row per document and item: the ids, ``first_word`` (where the
    item's first word would stand in the document, from 1), ``n_words`` (of the
    item) and ``n_matched``.  Items of any length are searched, so one of a single
    word is found wherever that word stands.  Repeated rows give one result.
    """
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("item_words")).distinct() \
        .withColumn("n", F.size("item_words"))
    lengths = {n for n, in items.select(F.least("n", F.lit(STRETCH))).distinct().collect() if n} or {STRETCH}
    item_seeds = materialize(seeds(items, "item_words", lengths, items=True).select("item", "n", F.col("at").alias("item_at"), "seed"))
    hits = seeds(docs.select(F.col(id_col).alias("doc"), words(F.col(text_col)).alias("words")), "words", lengths) \
        .join(_broadcast(item_seeds, BROADCAST_SEEDS), "seed") \
        .select("doc", "item", "n", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    aligned = materialize(hits.groupBy("doc").agg(F.collect_list(F.struct("item", "n", "shift")).alias("hits")))

    found = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")) \
        .join(_broadcast(aligned, BROADCAST_DOCUMENTS), "doc") \
        .select("doc", words(F.col("text")).alias("words"), "hits")
    # only the document's words that lie under an item go on; positions outside the document match nothing
    pairs = found.select("doc", "words", F.explode("hits").alias("hit")) \
        .select("doc", "hit.*", F.expr("transform(sequence(0, hit.n - 1), i -> get(words, i + hit.shift))").alias("under")) \
        .join(items, ["item", "n"]) \
        .withColumn("same", F.expr("transform(item_words, (w, i) -> if(coalesce(under[i] = w, false), 1, 0))")) \
        .select("doc", "item", "shift", "same", F.least(F.size("same"), F.lit(STRETCH)).alias("stretch"))
    leaks = pairs.where(F.expr(
        f"exists(sequence(1, size(same) - stretch + 1), i -> "
        f"aggregate(slice(same, i, stretch), 0, (n, x) -> n + x) >= {LEAST_MATCH} * stretch)"))
    best = F.max(F.struct(F.expr("aggregate(same, 0, (n, x) -> n + x)").alias("n_matched"),
                          (-F.col("shift")).alias("back"), F.size("same").alias("n_words"))).alias("best")
    return leaks.groupBy("doc", "item").agg(best).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), (1 - F.col("best.back")).alias("first_word"),
        "best.n_words", "best.n_matched")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_words: int = 5) -> DataFrame:
    """The documents that contain no benchmark item of at least ``min_words`` words.

    Shorter items are ordinary phrases, which many clean documents hold.
    """
    leaked = benchmark_leaks(docs, benchmark, id_col, text_col).where(F.col("n_words") >= min_words).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(docs.columns)
