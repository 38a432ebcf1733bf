"""Exact byte-pair encoding and decoding of whole texts.

Encoding takes the longest token at each position and keeps it only if it is
compatible with the token before it; otherwise it tries the next shorter one
and, when none is left, takes the previous token back.  Each prefix of a text
has one valid encoding, so a position that failed is never tried again and the
work is linear.  Decoding copies each token's bytes from one table by offset.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from gastoflow.llm.batches import append_columns, texts
from gastoflow.llm.bpe import vocabulary

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?!\S)")
REMEMBERED_UNITS = 400_000


class ByteCodec:
    """Encoder and decoder for a byte-level vocabulary file."""

    def __init__(self, path: str):
        self.vocabulary = vocabulary(path)
        known = self.vocabulary.text
        self.lengths = [len(s) for s in known]
        longest = ahocorasick.Automaton()
        for token in self.vocabulary.ids.values():
            longest.add_word(known[token][::-1], token)
        longest.make_automaton()
        self.matches = longest.iter
        by_text = {known[t]: t for t in self.vocabulary.ids.values()}
        self.shorter = {t: next((by_text[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in by_text), None)
                        for s, t in by_text.items()}
        self.find = regex.compile(PIECES).findall
        self.special = self.vocabulary.special
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split, self.special_in = special.split, special.search
        self.remembered: dict[str, bytes] = {}
        specials = {number: text.encode() for text, number in self.special.items()}
        stored = [specials.get(i, known[i].encode("latin-1")) for i in range(self.vocabulary.size)]
        self.table = np.frombuffer(b"".join(stored), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(s) for s in stored])))

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece (a string of Latin-1 characters, one per byte)."""
        size, lengths, shorter = len(piece), self.lengths, self.shorter
        known, compatible = self.vocabulary.known_pairs.get, self.vocabulary.compatible
        # matches of the reversed tokens come longest first at each end
        longest = dict(reversed([*self.matches(piece[::-1])]))
        out: list[int] = []
        failed: set[int] = set()
        at, before, token = 0, None, longest[size - 1]
        while True:
            while token is not None:
                end = at + lengths[token]
                if end not in failed and (before is None or (
                        fits if (fits := known((before, token))) is not None else compatible(before, token))):
                    break
                token = shorter[token]
            else:
                failed.add(at)
                token = out.pop()
                at -= lengths[token]
                before, token = out[-1] if out else None, shorter[token]
                continue
            out.append(token)
            if end == size:
                return out
            at, before, token = end, token, longest[size - 1 - end]

    def _unit(self, unit: str) -> bytes:
        """Packed ids of a space and the text after it, up to the next such space."""
        packed = self._pieces(" " + unit)
        if len(self.remembered) >= REMEMBERED_UNITS:
            self.remembered.clear()
        self.remembered[unit] = packed
        return packed

    def _pieces(self, text: str) -> bytes:
        ids = [i for piece in self.find(text) for i in self.encode_piece(piece.encode().decode("latin-1"))]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written in it keep their own id.

        A space before a visible character always starts a piece, so what lies
        between such spaces is encoded by itself and remembered.
        """
        known, unit, out = self.remembered.get, self._unit, []
        for part in self.split(text) if self.special_in(text) else (text,):
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
            elif part:
                first, *rest = SPACE.split(part) if LOOSE_SPACE.search(part) else part.split(" ")
                if first:
                    out.append(self._pieces(first))
                out += [known(x) or unit(x) for x in rest]
        return np.frombuffer(b"".join(out), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of token ids, copied from the byte table."""
        first = self.offsets[ids]
        sizes = self.offsets[ids.astype(np.int64) + 1] - first
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)
        return self.table[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> ByteCodec:
    """One codec per file and Python process."""
    return ByteCodec(path)


def encode_documents(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Append the token ids of every whole text as an array column.

    Null and empty texts give an empty array; all input columns are kept, and
    one named like the new column is replaced.
    """
    def start():
        encode = codec(tokenizer).encode
        return lambda batch: [[encode(t).astype(np.int32) for t in texts(batch, text_col)]]

    return append_columns(docs, StructType().add(ids_col, ArrayType(IntegerType(), False)), start)


def decode_documents(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Append the text that each row's token ids stand for; null ids give the empty text."""
    def start():
        decode = codec(tokenizer).decode

        def compute(batch):
            column = batch.column(ids_col)
            return [[decode(np.asarray(ids.values, np.int64)) if ids.is_valid else "" for ids in column]]

        return compute

    return append_columns(docs, StructType().add(text_col, StringType()), start)


def round_trip_digests(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text in one pass and append only digests.

    Appends ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers) and ``decoded_sha256``.  Null is the empty text.
    """
    def start():
        tables = codec(tokenizer)

        def digests(text: str) -> tuple[int, str, str]:
            ids = tables.encode(text)
            return len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(), \
                hashlib.sha256(tables.decode(ids).encode()).hexdigest()

        return lambda batch: list(zip(*map(digests, texts(batch, text_col))))

    added = StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return append_columns(docs, added, start)
