"""Exact duplicates by progressive refinement, with DataFrame functions only.

Texts are told apart by the cheapest property that differs: first their length,
then a hash of their first characters.  Only texts that agree in both with some
other text are read whole and hashed in full.  The groups that are left are told
to the scan of the texts as a table of bits, whose size is the same for every
corpus; a text that shares a bit with such a group by chance is hashed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gastoflow.operators.joins import bounded_broadcast
from gastoflow.operators.materialize import materialize

PREFIX = 64
#: Rows of 64 bits that tell which texts are read whole.
BIT_ROWS = 1_000_000
#: Largest number of groups of equal texts that is broadcast; beyond it they are shuffled.
BROADCAST_GROUPS = 200_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def _grouped(docs: DataFrame, id_col: str, text_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``exact_duplicates`` with ``_key``, the text's hash if another text may equal it."""
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    length = F.octet_length(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col), *carry, text.alias("_text"), length.alias("_length"),
                       F.xxhash64(F.substring(text, 1, PREFIX)).alias("_prefix")) \
        .withColumn("_bit", F.pmod(F.xxhash64("_length", "_prefix"), F.lit(64 * BIT_ROWS)))

    left = rows.groupBy("_length", "_prefix").agg(F.count("*").alias("texts"), F.first("_bit").alias("_bit")).where("texts > 1")
    bits = left.groupBy(F.expr("_bit div 64").alias("_row")).agg(F.expr("bit_or(shiftleft(1L, int(_bit % 64)))").alias("_bits"))
    marked = rows.withColumn("_row", F.expr("_bit div 64")).join(F.broadcast(bits), "_row", "left") \
        .withColumn("_read", F.expr("coalesce(shiftright(_bits, int(_bit % 64)) & 1L, 0L) = 1L"))
    alone = F.concat_ws(" ", F.lit("id"), F.col(id_col).cast("string"), "_length", "_prefix")
    hashed = materialize(marked.select(id_col, *carry, F.when(F.col("_read"), F.sha2("_text", 256)).otherwise(alone).alias("_key")))
    groups = hashed.groupBy("_key").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size")) \
        .where("group_size > 1")
    # stored first, so that the rows of one large group can be split over many tasks
    return hashed.join(bounded_broadcast(groups, BROADCAST_GROUPS), "_key", "left").select(
        "_key", id_col, *carry, F.coalesce("keep_id", id_col).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col(id_col), F.lit(True)).alias("kept"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Find the groups of texts that are equal but for the case of A-Z.

    Returns one row per input row: the id, the ``carry`` columns, ``keep_id``
    (the largest id among the equal texts), ``group_size`` and ``kept``.  Null
    counts as the empty text, and empty texts equal each other.  Rows that
    repeat an id with its text count in ``group_size`` and share ``kept``.
    """
    return _grouped(docs, id_col, text_col, carry).drop("_key")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts: that with the largest id.

    Texts that share an id but are not equal are told apart.
    """
    found = _grouped(docs, id_col, text_col)
    dropped, repeated = found.where(~F.col("kept")), found.groupBy(id_col).count().where("count > 1").select(id_col)
    by_id = docs.join(dropped.select(id_col), id_col, "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return by_id
    key = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    by_text = docs.join(repeated, id_col).withColumn("_key", key).join(dropped.select(id_col, "_key"), [id_col, "_key"], "left_anti") \
        .dropDuplicates([id_col, "_key"]).select(docs.columns)
    return by_id.join(repeated, id_col, "left_anti").select(docs.columns).unionByName(by_text)
