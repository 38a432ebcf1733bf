"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

The join is exact.  A set is marked by its neighbours: pairs of shingles that
follow each other in the order of their hashes.  Similar sets have many pairs in
common, while texts that share a few phrases by chance hardly have any, however
many texts there are.  Two sets can only be similar if the smallest marks of
each, a fixed share of the set, have enough in common.

1. Equal sets are merged; one document of each is compared with others.
2. Of the smallest marks, those found in several documents are kept, and only
   documents with enough of these can have a partner.
3. Documents that share any of their rarest such marks form a cluster.
4. Within each cluster a signature tree finds the similar sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gastoflow.llm.batches import utf8_blocks
from gastoflow.llm.rolling import mix
from gastoflow.llm.shingles import shingle_sets
from gastoflow.llm.signature_tree import similar_groups
from gastoflow.operators.graph import connected_components
from gastoflow.operators.joins import bounded_broadcast
from gastoflow.operators.materialize import materialize

BLOCK_BYTES = 1_000_000
#: One in so many of a set's shingles must be shared among the smallest marks.
SHARED = 16
#: Sets compared in one task; larger clusters are compared in pairs of blocks.
BLOCK_SETS = 2_000
BROADCAST_DOCUMENTS = 1_000_000


def least_overlap(size, percent: int):
    """Shingles that a set of ``size`` has in common with any similar set, at least."""
    return (percent * size + 99) // 100


def least_pairs(size, percent: int):
    """Neighbouring pairs that a set of ``size`` has in common with any similar set, at least.

    A shingle that the other set lacks breaks two pairs, one that it has besides
    breaks one.
    """
    return (least_overlap(size, percent) * (2 * percent - 100) + percent - 1) // percent


def neighbours(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each shingle its hash with the next one of its set, the first after the last."""
    after = np.append(hashes[1:], hashes[:1])
    some = ends[1:] > ends[:-1]
    after[ends[1:][some] - 1] = hashes[ends[:-1][some]]
    return mix(hashes + mix(after ^ np.uint64(3)))


def common_marks(size, percent: int):
    """Marks that a set of ``size`` has in common with any similar set, at least."""
    return least_pairs(size, percent) if percent > 50 else least_overlap(size, percent)


def _sets(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``doc``, the size ``n`` of its set, a key that equal sets share, and ``needed``.

    So many of a set's smallest marks are among those of any similar set.
    """
    schema = StructType().add("doc", "long").add("n", "long").add("key", "long").add("key2", "long").add("needed", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in utf8_blocks(batch, "text", BLOCK_BYTES):
                hashes, ends = shingle_sets(data, bounds, shingle)
                n = np.diff(ends)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(salt)))) for salt in (1, 2)]
                # a partner may be smaller, and then guarantees fewer shared marks
                needed = np.minimum(common_marks(n, percent), 1 + least_overlap(n, percent) // SHARED)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(at, len(n)), pa.array(n),
                     *(pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums), pa.array(needed.astype("i4"))],
                    schema.names)

    return rows.mapInArrow(run, schema)


def _marks(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``doc``, ``mark``: the smallest marks of each set.

    Marks are pairs of neighbours, or single shingles where sets may be similar
    without a common pair.  They have 48 bits, as their rows are most of what is
    shuffled; marks that are equal by chance only add comparisons.
    """
    schema = StructType().add("doc", "long").add("mark", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in utf8_blocks(batch, "text", BLOCK_BYTES):
                marks, ends = shingle_sets(data, bounds, shingle)
                n = np.diff(ends)
                if percent > 50:
                    marks = neighbours(marks, ends)
                    marks = marks[np.lexsort((marks, np.repeat(np.arange(len(n)), n)))]
                size = np.minimum(n, n - common_marks(n, percent) + 1 + n // SHARED)
                smallest = np.arange(len(marks)) - np.repeat(ends[:-1], n) < np.repeat(size, n)
                docs = batch.column("doc").slice(at, len(n)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(docs, size)), pa.array((marks[smallest] >> np.uint64(16)).view(np.int64))], schema.names)

    return rows.mapInArrow(run, schema)


def _clusters(marks: DataFrame, leaders: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the documents that may have a similar partner."""
    shared = marks.withColumn("count", F.count("*").over(Window.partitionBy("mark"))).where("count > 1")
    rarest = shared.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("count", "mark"))).alias("shared")) \
        .join(leaders, "doc").withColumn("spare", F.size("shared") - F.col("needed")).where("spare >= 0") \
        .select("doc", F.explode(F.expr("slice(shared, 1, spare + 1)")).alias("shared")) \
        .select("doc", "shared.mark")
    rarest = materialize(rarest)
    edges = rarest.join(rarest.groupBy("mark").agg(F.min("doc").alias("dst")), "mark") \
        .where("doc <> dst").select(F.col("doc").alias("src"), "dst").distinct()
    edges = materialize(edges)
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    return connected_components(nodes, edges)


def _links(rows: DataFrame, clusters: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``src``, ``dst``: each document and one that stands for its group of similar ones."""
    sized = clusters.join(clusters.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks")), "component") \
        .select(F.col("id").alias("doc"), "component", "blocks")
    schema = StructType().add("component", "long").add("blocks", "integer").add("doc", "long").add("tokens", "binary")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in utf8_blocks(batch, "text", BLOCK_BYTES):
                hashes, ends = shingle_sets(data, bounds, shingle)
                packed = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(packed)) for c in ("component", "blocks", "doc")), pa.array(packed, "binary")],
                    schema.names)

    # in a cluster of several blocks each set goes to every pair of blocks that has its own
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = rows.join(bounded_broadcast(sized, BROADCAST_DOCUMENTS), "doc").mapInArrow(sets, schema) \
        .withColumn("own", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select("component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "doc", "tokens") \
        .repartition("component", "a", "b").dropDuplicates(["component", "a", "b", "doc"]) \
        .sortWithinPartitions("component", "a", "b", "own")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        current = None

        def groups() -> pa.RecordBatch:
            own, docs, tokens = zip(*held)
            docs, sizes = np.array(docs), [len(t) // 8 for t in tokens]
            split = own.count(own[0]) if own[0] != own[-1] else 0  # two blocks are compared with each other
            found = similar_groups(np.frombuffer(b"".join(tokens), np.uint64), np.append(0, np.cumsum(sizes)), percent, split)
            return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(docs[found])], ["src", "dst"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("component", "a", "b")))
            for key, *row in zip(keys, *(batch.column(c).to_pylist() for c in ("own", "doc", "tokens"))):
                if key != current and held:
                    yield groups()
                    held.clear()
                current = key
                held.append(tuple(row))
        if held:
            yield groups()

    return dealt.mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by similar shingle sets.

    Two documents are linked if their sets of ``shingle``-word shingles have at
    least ``percent`` hundredths of their union in common.  Returns one row per
    input row: the id, ``n_shingles`` and ``component_id``, the smallest id of
    the group.  A text of fewer words has one shingle; null, empty and blank
    texts have none and are linked with nothing.  Ids are integers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sets = materialize(_sets(rows, shingle, percent))
    equal = sets.where("n > 0").groupBy("key", "key2", "n").agg(F.min("doc").alias("leader"), F.count("*").alias("copies"), F.min("needed").alias("needed"))
    clusters = _clusters(_marks(rows, shingle, percent), equal.select(F.col("leader").alias("doc"), "needed"))
    links = materialize(_links(rows, clusters, shingle, percent)
                        .where("src <> dst").distinct())
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("id", "leader")
    known = equal.join(groups, "leader", "left").select(
        "key", "key2", "n", "leader", "copies", F.coalesce("component", "leader").alias("component"))
    # stored first, so that the rows of one large group can be split over many tasks
    known = bounded_broadcast(known.where("copies > 1 OR component <> leader").drop("copies", "leader"), BROADCAST_DOCUMENTS)
    return sets.select("doc", "n", "key", "key2").join(known, ["key", "key2", "n"], "left").select(
        F.col("doc").cast(docs.schema[id_col].dataType).alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc").cast(docs.schema[id_col].dataType).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without all but one (the smallest id) of each group of near duplicates."""
    copies = near_duplicates(docs, shingle, percent, id_col, text_col) \
        .where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(copies, id_col, "left_anti").select(docs.columns)
