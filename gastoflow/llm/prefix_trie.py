"""The trie of conversations that begin with the same turns.

A node stands for a sequence of turns with which conversations begin.  It is
named by the combined hashes of its turns, each hashed with its place.

1. Conversations are cut into blocks of a few turns.  Blocks that follow the same
   turns are siblings; equal ones are counted as one from here on.
2. A block without siblings has the same conversations at each of its turns.  Only
   where siblings diverge are the turns inside looked at one by one.
3. A node's sums over its subtree are added up along one path per leaf, each node
   belonging to the path of the smallest leaf below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gastoflow.operators.materialize import materialize

#: Turns in a block.
BLOCK_TURNS = 4
#: Conversations whose ids agree but for so many low bits are listed as one text.
LIST_BITS = 12


def turn_places(turns: DataFrame, conversations: DataFrame, conv_col: str, turn_col: str) -> DataFrame:
    """``conv``, ``depth``, ``node``, ``parent``, ``chars`` and whether the turn is the ``last``.

    Every conversation also has a row at depth 0, for the root.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    order = Window.partitionBy("conv").orderBy("depth")
    said = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        text("role").alias("role"), text("text").alias("text"))
    by_turn = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = said.withColumn("depth", F.row_number().over(by_turn).cast("long"))
    # two hashes of 64 bits each; a prefix has the exclusive or of its turns' hashes
    one = lambda salt: F.xxhash64(F.lit(salt), "depth", "role", "text")
    rows = rows.select("conv", "depth", one("a").alias("a"), one("b").alias("b"), F.char_length("text").cast("long").alias("chars"))
    roots = conversations.select(F.col(conv_col).cast("long").alias("conv")).distinct() \
        .select("conv", *[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "chars")])
    prefix = lambda c: F.bit_xor(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
    named = rows.unionByName(roots).withColumn("node", F.struct(prefix("a"), prefix("b")))
    return named.select("conv", "depth", "node", F.lag("node").over(order).alias("parent"), "chars",
                        F.lead("depth").over(order).isNull().alias("last"))


def trie_nodes(places: DataFrame) -> DataFrame:
    """One row per node: ``node``, ``parent``, ``depth``, ``chars``, ``n_convs`` and the smallest ``conv``."""
    turn = F.struct("depth", "node", "parent", "chars")
    blocks = places.where("depth > 0").groupBy("conv", F.expr(f"(depth - 1) div {BLOCK_TURNS}").alias("block")) \
        .agg(F.array_sort(F.collect_list(turn)).alias("turns")) \
        .groupBy(F.col("turns")[0]["parent"].alias("before"), F.element_at("turns", -1)["node"].alias("after")) \
        .agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv"), F.first("turns").alias("turns"))
    blocks = materialize(blocks)
    diverging = blocks.groupBy("before").count().where("count > 1").select("before")
    turns = lambda how: blocks.join(diverging, "before", how).select("n_convs", "conv", F.inline("turns"))
    key = ["node", "parent", "depth", "chars"]
    merged = lambda rows, n: rows.groupBy(*key).agg(n.alias("n_convs"), F.min("conv").alias("conv"))
    return merged(places.where("depth = 0"), F.count("*")) \
        .unionByName(turns("left_anti")).unionByName(merged(turns("left_semi"), F.sum("n_convs")))


def listed_digests(members: DataFrame) -> DataFrame:
    """Per ``node``, the SHA-256 of its ``conv`` ids in ascending order, joined by commas.

    Ids are first joined in ranges, which bounds each text; a node's texts then
    stream through its hash.
    """
    texts = members.groupBy("node", F.shiftright("conv", LIST_BITS).alias("range")) \
        .agg(F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string"))).alias("ids")) \
        .select("node.a", "node.b", "range", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def flush() -> pa.RecordBatch:
            a, b, digests = zip(*done)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests)],
                                              ["a", "b", "digest"])

        for batch in batches:
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield flush()
        if node:
            done.append((*node, state.hexdigest()))
            yield flush()

    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "range") \
        .mapInArrow(digest, "a long, b long, digest string").select(F.struct("a", "b").alias("node"), "digest")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn") -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on.

    ``turns`` holds ``role`` and ``text`` by conversation (integer ids) and turn:
    null turns first, equal ones by role and text; null role and text are empty.
    ``conversations`` may list more ids, of conversations without turns.  Returns
    per node, with the smallest member as ``conv_id``: ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` below or at it, ``saved_tokens`` (characters that need not be
    read again if every turn in the subtree is read once for all its
    conversations) and ``ends_sha256`` (of the ids that end there).  An empty
    table gives no rows.
    """
    listed = turns.select(conv_col)
    places = materialize(turn_places(turns, listed if conversations is None else listed.union(conversations.select(conv_col)),
                                     conv_col, turn_col))
    nodes = materialize(trie_nodes(places))

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])
    paths = places.join(nodes.where("n_children = 0").select("conv"), "conv", "left_semi").select("conv", "depth", "node")
    below = materialize(paths.groupBy("node").agg(F.count("*").alias("n_leaves"), F.min("conv").alias("leaf")))
    saved: Column = (F.col("n_convs") - 1) * F.col("chars")
    owned = nodes.join(below, "node").select(F.col("leaf").alias("conv"), "depth", saved.alias("saved"))
    upward = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = paths.join(owned, ["conv", "depth"], "left") \
        .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(upward)) \
        .groupBy("node").agg(F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    ends = listed_digests(places.where("last").select("node", "conv"))
    return nodes.join(parents, "parent", "left").join(below, "node").join(sums, "node").join(ends, "node", "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
