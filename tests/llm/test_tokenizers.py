"""Encoding, decoding and counting against the tokenizer library, on made-up texts."""

import os
import random
from functools import reduce

import numpy as np
import pytest
from tokenizers import Tokenizer

from gastoflow.llm import token_counts
from gastoflow.llm.bpe_codec import codec, decode_documents, encode_documents, round_trip_digests
from gastoflow.llm.token_counts import chunks, count_tokens, counter

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(1)
    letters = "aabcde  the\n\t'sS1230!?.é漢字😀\x1c\x85 　́ΣσİK"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    return made + ["", "a" * 5000, "  two  spaces ", "a<|endoftext|>b <|endoftext|>", "Ends with space ", "it's we'll", "\ua7cb\ua7dc x\ua7dc"]


def test_encoding_equals_the_library_and_decodes_back(samples):
    library, own = Tokenizer.from_file(BYTES), codec(BYTES)
    for text in samples:
        ids = own.encode(text)
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_counts_equal_the_library(samples):
    library, own = Tokenizer.from_file(WORDS), counter(WORDS)
    for text in samples:
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def endless_words():
    """Made-up texts with words longer than a chunk, and with endings that depend on what stands before them."""
    rng = random.Random(3)
    parts = {"letters": "abcdefghijklmnopqrstuvwxyz", "marks": "-=!'*_.", "mixed": ["the", "ing", "'s", "ar", "!!"],
             "ideographs": [chr(c) for c in range(0x4E00, 0x9FFF)], "spaced": ["word ", "the", "ing "]}
    made = {name: "".join(rng.choices(part, k=4000)) for name, part in parts.items()}
    return made | {"one letter": "a" * 9000, "apostrophes": "'" * 3000 + "s" * 3000, "endings": "x" * 3000 + "'re" + "v" * 3000,
                   "composed": "e\u0301" * 4000, "points": "\u05e9\u05b8\u05c1" * 2000, "special": "<|endoftext|>" * 300 + "q" * 3000}


@pytest.mark.parametrize("name, text", endless_words().items())
def test_state_maps_compose_to_the_whole_count(name, text):
    own = counter(WORDS)
    whole = len(Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).ids)
    assert own.count(text) == whole
    for size in (100, 1500):
        maps = [own.state_map(*chunk) for chunk in chunks(own.prepare(text), size)]
        compose = own.machine.compose
        middle = len(maps) // 2
        grouped = [reduce(compose, half) for half in (maps[:middle], maps[middle:]) if half]
        for order in (maps, grouped):
            (path,) = reduce(compose, order)
            assert path.tokens == whole


def test_document_columns(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK", 100)
    monkeypatch.setattr(token_counts, "COMPOSED", 4)
    rows = [(1, "Some words here", "x"), (2, None, "y"), (2, None, "y"), (3, "", None), (4, "long text " * 400, "z"), (5, "a" * 5000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    back = decode_documents(encode_documents(docs, BYTES), BYTES).orderBy("doc_id").collect()
    assert [r["decoded"] for r in back] == [t or "" for _, t, _ in rows]
    assert encode_documents(docs.limit(0), BYTES).count() == 0
    digests = round_trip_digests(docs, BYTES).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in digests] == [len(r["token_ids"]) for r in back]
    library = Tokenizer.from_file(WORDS)
    counts = count_tokens(docs, WORDS).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in counts] == [
        (d, len(t or ""), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in rows]


def test_decoding_broken_characters():
    own = codec(BYTES)
    ids = own.encode("漢")[:1]
    assert own.decode(np.asarray(ids)) == Tokenizer.from_file(BYTES).decode(list(ids), skip_special_tokens=False)
