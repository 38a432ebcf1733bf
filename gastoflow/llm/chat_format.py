"""Chat formatting at token level.

Every turn is encoded by itself, on its own row.  The marks around a turn are
reserved ids above the tokenizer's vocabulary, spliced in around the encoded
text, so no text can produce them.  For readers that see only characters,
control strings that occur in a text are escaped, reversibly.  Prefix sums give
the loss mask within turns and each turn's place in its conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from gastoflow.llm.batches import append_columns, texts

#: The mark that opens a turn of each role; any other role stands between its own two marks.
OPENING = {"system": "<<SYS>>", "user": "[INST]", "assistant": "[/INST]"}
ROLE, ROLE_END, CLOSING = "<<ROLE>>", "<</ROLE>>", "</s>"
MARKS = [*OPENING.values(), ROLE, ROLE_END, CLOSING]
#: A control string in a text gets one more backslash after its first character.
CONTROL = r"(?=INST\]|/INST\]|<SYS>>|</SYS>>|<ROLE>>|</ROLE>>|/?s>)"
ESCAPE = re.compile(r"([<\[]\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[]\\*)\\" + CONTROL)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[str, int]]:
    """The tokenizer, reading special strings as plain text, and the reserved ids."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    first = tokenizer.get_vocab_size(with_added_tokens=True)
    return tokenizer, {mark: first + i for i, mark in enumerate(MARKS)}


def format_turns(conversations: DataFrame, tokenizer: str, conv_col: str = "conv_id",
                 turn_col: str = "turn") -> DataFrame:
    """Format every turn (``role``, ``text``) of every conversation.

    Appends ``formatted`` (the turn as a string), ``token_ids``, ``loss_mask``
    (true for the tokens of an assistant's text) and ``first_token`` (the
    turn's offset in its conversation).  Turns follow ``turn``, null first;
    equal numbers follow role and text.  Null text and role are empty.  Input
    columns of the added names are replaced.
    """
    added = (StructType().add("formatted", StringType()).add("token_ids", ArrayType(IntegerType(), False))
             .add("loss_mask", ArrayType(BooleanType(), False)))

    def start():
        encoder, reserved = _tokenizer(tokenizer)
        encode = lambda parts: [e.ids for e in encoder.encode_batch(parts, add_special_tokens=False)]

        def compute(batch):
            roles, contents = texts(batch, "role"), [escape(t) for t in texts(batch, "text")]
            other = sorted(set(roles) - set(OPENING))
            named = dict(zip(other, encode([*map(escape, other)])))
            heads = [[reserved[OPENING[r]]] if r in OPENING else [reserved[ROLE], *named[r], reserved[ROLE_END]]
                     for r in roles]
            bodies = encode(contents)
            rows = [[*head, *body, reserved[CLOSING]] for head, body in zip(heads, bodies)]
            # +1 where an assistant's text begins and -1 where it ends; the running sum is the mask
            ends = np.cumsum([len(r) for r in rows])
            change = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int8)
            for role, body, end in zip(roles, bodies, ends):
                if role == "assistant" and body:
                    change[end - 1 - len(body)] += 1
                    change[end - 1] -= 1
            mask = np.cumsum(change[:-1]).astype(bool)
            openings = [OPENING.get(r) or ROLE + escape(r) + ROLE_END for r in roles]
            return [[o + c + CLOSING for o, c in zip(openings, contents)], rows, np.split(mask, ends[:-1])]

        return compute

    turns = append_columns(conversations.drop("first_token"), added, start)
    earlier = Window.partitionBy(conv_col).orderBy(F.col(turn_col).asc_nulls_first(), "role", "text") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return turns.withColumn("first_token", F.coalesce(F.sum(F.size("token_ids")).over(earlier), F.lit(0)))


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read turns back from their tokens: appends ``read_role``, ``read_text`` and
    ``loss_text`` (what stands under the loss mask)."""
    added = StructType().add("read_role", "string").add("read_text", "string").add("loss_text", "string")

    def start():
        decoder, reserved = _tokenizer(tokenizer)
        roles = {reserved[mark]: role for role, mark in OPENING.items()}
        decode = lambda rows: [unescape(t) for t in decoder.decode_batch(rows, skip_special_tokens=False)]

        def compute(batch):
            rows = batch.column("token_ids").to_pylist()
            masks = batch.column("loss_mask").to_pylist()
            body = [1 if r[0] in roles else r.index(reserved[ROLE_END]) + 1 for r in rows]
            names = decode([[] if r[0] in roles else r[1:b - 1] for r, b in zip(rows, body)])
            return [[roles.get(r[0], name) for r, name in zip(rows, names)],
                    decode([r[b:-1] for r, b in zip(rows, body)]),
                    decode([[t for t, m in zip(r, mask) if m] for r, mask in zip(rows, masks)])]

        return compute

    return append_columns(formatted, added, start)


def conversation_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation with digests of what ``read_turns`` found.

    Turns stream through in order, so a conversation of any length needs no
    more memory than one batch.
    """
    ordered = turns.select(conv_col, "first_token", "read_role", "read_text", "loss_text",
                           F.length("formatted").alias("chars")) \
        .repartition(conv_col).sortWithinPartitions(conv_col, "first_token")
    schema = (StructType([turns.schema[conv_col]]).add("n_turns", "long").add("turns_sha256", "string")
              .add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, state, done = to_arrow_schema(schema), None, []

        def close():
            conv, n, turns_, loss_chars, loss, chars = state
            done.append((conv, n, turns_.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), arrow.types)], schema=arrow)
            done.clear()
            return out

        for batch in batches:
            for conv, _, role, text, loss_text, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv:
                    if state:
                        close()
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(loss_text)
                state[4].update(loss_text.encode())
                state[5] += chars
            if done:
                yield flush()
        if state:
            close()
            yield flush()

    return ordered.mapInArrow(digest, schema)
