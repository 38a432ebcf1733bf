"""The jobs over a folder of corpus tables, against values computed in plain Python from made-up texts."""

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gastoflow.llm import corpus_queries

WORDS = [f"{a}{b}" for a in ("river", "stone", "green", "cloud", "table", "paper") for b in ("", "s", "ing", "ward", "less")]
LEAK = "the seventh lantern keeper counted forty silver herons above a frozen harbour before dawn"


def text_of(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def made_rows():
    """Sixty clean texts, every third of another sixty with made-up insults, and planted cases."""
    rows = {i: text_of(i) for i in range(120)}
    toxic = {i for i in range(60, 120, 3)}
    for i in toxic:
        rows[i] = f"{rows[i]} nitwit blockhead nitwit blockhead {text_of(-i, 5)}"
    planted = {200: rows[1].upper(), 201: rows[2] + " end", 202: f"{text_of(202)} {LEAK} {text_of(203)}",
               203: None, 204: "", 205: "a " * 2049}
    return rows | planted, toxic


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("corpus")), lambda i: False)


def write(spark, folder, flipped):
    """The tables, with the labels of the ids for which ``flipped`` holds turned round."""
    rows, toxic = made_rows()
    tables = {
        "documents": (list(rows.items()), "doc_id long, text string"),
        "labels": ([(i, int((i % 2 == 0) != flipped(i)), int((i in toxic) != flipped(i))) for i in range(120)],
                   "doc_id long, quality int, toxic int"),
        "benchmark": ([("b1", LEAK)], "item_id string, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert set(rows) == set(made_rows()[0])
    return rows


@pytest.mark.parametrize("job, folds, fold, limit", [
    (corpus_queries.quality_scores, 3, 1, 0.5), (corpus_queries.toxicity_scores, 4, 2, 0.3)])
def test_held_out_labels_are_never_learned(spark, source, scratch_dir, job, folds, fold, limit):
    held_out = lambda i: zlib.crc32(str(i).encode()) % folds == fold
    found = by_id(job(spark, source))
    other = by_id(job(spark, write(spark, scratch_dir, held_out)))
    for i, row in found.items():
        assert row["held_out"] == held_out(i) and row["predicted"] == int(row["score"] >= limit)
        assert row["score"] == other[i]["score"]


def test_copies_and_similar_documents(spark, source):
    texts = made_rows()[0]
    copies, similar = by_id(corpus_queries.exact_copies(spark, source)), by_id(corpus_queries.similar_documents(spark, source))
    for i, text in texts.items():
        keep, size = {1: (200, 2), 200: (200, 2), 203: (204, 2), 204: (204, 2)}.get(i, (i, 1))
        row = copies[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, size, keep == i)
        assert row["text_sha256"] == hashlib.sha256((text or "").lower().encode()).hexdigest()
        words = (text or "").lower().split()
        assert similar[i]["n_shingles"] == len({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} - {()})
        assert similar[i]["component_id"] == {200: 1, 201: 2}.get(i, i)


def test_repeats_are_counted(spark, source):
    texts = made_rows()[0]
    found = by_id(corpus_queries.without_repeats(spark, source))
    seen, size = set(), 100
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - size + 1):
            part = data[at:at + size]
            if part in seen:
                gone[at:at + size] = [True] * size
            seen.add(part)
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"]) == (len(data), sum(gone), spans)
        assert found[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_tokens(spark, source):
    folder, texts = os.environ["TOKENIZER_DIR"], made_rows()[0]
    words, pieces = (Tokenizer.from_file(os.path.join(folder, f)) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    counts, encoded = by_id(corpus_queries.token_counts(spark, source)), by_id(corpus_queries.encoded_documents(spark, source))
    packed = {}
    for row in corpus_queries.packed_documents(spark, source).collect():
        packed[row["doc_id"]] = packed.get(row["doc_id"], 0) + row["length"]
    for i, text in texts.items():
        n = len(words.encode(text or "", add_special_tokens=False).ids)
        assert (counts[i]["n_tokens"], counts[i]["over_limit"]) == (n, n > 2048)
        ids = pieces.encode(text or "", add_special_tokens=False).ids
        assert encoded[i]["ids_sha256"] == hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest()
        assert encoded[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert packed[i] == len(ids) + 1
    assert counts[205]["over_limit"]


def test_leaks_and_domain_scores(spark, source):
    assert [(r["doc_id"], r["item_id"]) for r in corpus_queries.leaked_items(spark, source).collect()] == [(202, "b1")]
    by_id(corpus_queries.domain_scores(spark, source))


def test_pipeline_keeps_clean_documents_only(spark, source):
    texts, toxic = made_rows()
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, source).select("doc_id").collect()}
    # of equal texts the later one stays, of similar ones the earlier; one of the two empty texts goes
    assert kept == set(texts) - toxic - {1, 201, 202, 203}
