"""Packing: every token once, full sequences, and balanced costs, on made-up documents."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from gastoflow.llm import packing
from gastoflow.llm.packing import BALANCE, assign, encoder, pack_documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_pieces(rows, texts, length):
    """Pieces give back every document's tokens, and sequences have no gap and no padding."""
    library, pieces, sequences = Tokenizer.from_file(BYTES), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(pieces) == set(texts)
    for doc, text in texts.items():
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        found = sorted(pieces[doc], key=lambda r: r["start"])
        assert all(r["doc_tokens"] == len(want) for r in found)
        assert np.frombuffer(b"".join(r["ids"] for r in found), "<u4").tolist() == want
        assert [r["start"] for r in found] == np.cumsum([0, *[r["length"] for r in found]])[:-1].tolist()
    for found in sequences.values():
        found.sort(key=lambda r: r["offset"])
        total = sum(r["length"] for r in found)
        assert [r["offset"] for r in found] == np.cumsum([0, *[r["length"] for r in found]])[:-1].tolist()
        assert total == length or total < length and total & (total - 1) == 0


def test_every_token_is_packed_once(spark, monkeypatch):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice(["one", "two", "Größe", "漢字", "<|endoftext|>", "\n\n", ""]) for _ in range(rng.randrange(90)))
             for i in range(300)} | {900: None, 901: "", 902: "long " * 5000}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, ids string")
    check_pieces(pack_documents(docs.repartition(3), BYTES, 64).collect(), texts, 64)
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 300)
    check_pieces(pack_documents(docs.coalesce(1), BYTES, 64).collect(), texts, 64)
    assert pack_documents(docs.limit(0), BYTES).count() == 0


def test_repeated_rows_are_packed_one_by_one(spark):
    rows = pack_documents(spark.createDataFrame([(1, "twice"), (1, "twice")], "doc_id long, text string"), BYTES).collect()
    assert sum(r["length"] for r in rows) == 2 * rows[0]["doc_tokens"]


def test_costs_are_balanced():
    """The spread of costs is well below that of filling sequences in the order of the documents."""
    rng = random.Random(1)
    sizes = [rng.randrange(1, 400) for _ in range(2000)]
    rooms = [1024] * (sum(sizes) // 1024)
    placed, left = assign(sizes, rooms)
    costs = np.zeros(len(rooms))
    for _, _, length, sequence, _ in placed:
        costs[sequence] += length + length * length / BALANCE
    in_order, at = np.zeros(len(rooms) + 1), 0
    for size in sizes:
        while size:
            part = min(size, 1024 - at % 1024)
            in_order[at // 1024] += part + part * part / BALANCE
            at, size = at + part, size - part
    assert costs.std() < 0.5 * in_order[:-1].std()
    assert sum(sizes[piece] - start for piece, start in left) == sum(sizes) % 1024


def test_long_texts_are_encoded_in_parts(monkeypatch):
    rng = random.Random(2)
    text = "".join(rng.choice(["a", "b ", " ", "\n", "'s", "1", "漢", "!", "\t"]) for _ in range(20_000)) + " " * 50 + "x"
    want = Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "TEXT_CHARS", 20)
    assert encoder(BYTES)(text).tolist() == want
