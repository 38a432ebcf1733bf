"""Learned scores on held-out rows, and chat formatting, on made-up texts."""

import hashlib
import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from gastoflow.llm import domain_score
from gastoflow.llm.chat_format import conversation_digests, escape, format_turns, read_turns, unescape
from gastoflow.llm.compression_quality import score_quality, train_quality
from gastoflow.llm.domain_score import score_domain
from gastoflow.llm.toxic_passages import ToxicityModel, score_toxicity, train_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus(spark, n=400):
    """Texts of common words; label 0 is noisy text, label 1 holds made-up insults."""
    rng = random.Random(4)
    words = ["river", "stone", "the", "of", "green", "walks", "a", "morning", "quiet", "house"] + [f"t{i}" for i in range(50)]
    rows, labels = [(9000, None), (9001, "")], []
    for i in range(n):
        text, toxic, bad = [rng.choice(words) for _ in range(rng.randrange(20, 200))], i % 4 == 0, i % 5 == 0
        if toxic:
            text[5:8] = ["blockheads", "nitwit", "blockhead"]
        rows.append((i, " ".join(w + "%%#" if bad else w for w in text)))
        labels.append((i, int(not bad), int(toxic)))
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(scored, labels, column, label):
    rows = scored.join(labels, "doc_id").where("doc_id >= 200").select(column, label).collect()
    return sum((r[0] >= 0.5) == r[1] for r in rows) / len(rows)


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    known = labels.where("doc_id < 200")
    quality = score_quality(docs, train_quality(docs, known))
    toxicity = score_toxicity(docs, train_toxicity(docs, known))
    assert accuracy(quality, labels, "quality_score", "quality") > 0.95
    assert accuracy(toxicity, labels, "toxicity", "toxic") > 0.95
    assert quality.count() == toxicity.count() == docs.count()
    passage = toxicity.where("doc_id = 204").first()["toxic_passages"]
    assert [(p["first"], p["end"]) for p in passage] == [(5, 8)]


def test_passages_in_a_script_without_spaces(spark):
    """Made-up texts of random characters; those of label 1 hold a made-up insult."""
    rng = random.Random(6)
    plain = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    rows = []
    for i in range(400):
        text = rng.choices(plain, k=80)
        if i % 4 == 0:
            text[30:34] = "笨蛋笨蛋"
        rows.append((i, "".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(docs, train_toxicity(docs, docs.where("doc_id < 200").select("doc_id", "toxic")))
    for row in found.where("doc_id >= 200").collect():
        assert (row["toxicity"] >= 0.5) == row["toxic"]
        assert not row["toxic"] or any(p["first"] <= 30 and p["end"] >= 34 for p in row["toxic_passages"])


def test_no_labels_and_no_rows(spark):
    docs, labels = corpus(spark, 10)
    assert {r["toxicity"] for r in score_toxicity(docs, train_toxicity(docs, labels.limit(0))).collect()} == {0.5}
    assert {r["quality_score"] for r in score_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), ToxicityModel({})).count() == 0


def test_toxic_documents_are_rejected_from_the_same_limit(spark, scratch_dir, monkeypatch):
    docs, labels = corpus(spark, 40)
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "train_toxicity", lambda docs, labels: ToxicityModel({"bad.": 2.0}))
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, model: docs.selectExpr("*", "doc_id / 100 AS toxicity"))
    kept = {r["doc_id"] for r in corpus_pipeline.reject_toxic(spark, docs, scratch_dir).collect()}
    assert kept == set(range(30))


def test_without_labels_no_document_is_rejected(spark, scratch_dir):
    docs, labels = corpus(spark, 10)
    labels.limit(0).write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.reject_toxic(spark, docs, scratch_dir).count() == docs.count()


def test_segments_equal_a_search_over_all_ranges():
    rng = random.Random(6)
    model = ToxicityModel({"bad.": 2.0, "worse.": 5.0})
    value = {"bad": 2.0, "worse": 5.0, "x": -0.15}
    for _ in range(50):
        words = rng.choices(["bad", "worse", "x"], [1, 1, 30], k=60)
        best = max((sum(map(value.get, words[a:b])) for a in range(60) for b in range(a + 1, 61)))
        assert abs(max([s for *_, s in model.segments(words)], default=best) - best) < 1e-9


def test_target_texts_have_lower_loss(spark):
    docs, labels = corpus(spark)
    scored = score_domain(docs.join(labels.selectExpr("doc_id", "quality = 1 AS good"), "doc_id", "left"), "good")
    means = {r["good"]: r["m"] for r in scored.where("good IS NOT NULL").groupBy("good").agg({"loss_difference": "avg"})
             .withColumnRenamed("avg(loss_difference)", "m").collect()}
    assert means[True] < means[False]
    assert {r["loss_difference"] for r in scored.where("text IS NULL OR text = ''").collect()} == {0.0}


def test_word_order_tells_texts_apart(spark):
    """Both kinds of text hold the same words equally often; only the pairs differ."""
    rng = random.Random(8)
    pairs = [(f"first{i}", f"second{i}") for i in range(30)]
    rows = []
    for i in range(300):
        chosen = [pair if i % 2 else pair[::-1] for pair in rng.choices(pairs, k=40)]
        rows.append((i, " ".join(w for pair in chosen for w in pair), i % 2 == 1 and i < 200))
    scored = score_domain(spark.createDataFrame(rows, "doc_id long, text string, good boolean"), "good")
    unmarked = {r["doc_id"]: r["loss_difference"] for r in scored.where("doc_id >= 200").collect()}
    assert max(s for i, s in unmarked.items() if i % 2) < min(s for i, s in unmarked.items() if i % 2 == 0)


def plain_scores(rows):
    """The same scores from counts of whole word pairs, one word at a time."""
    counts = Counter()
    for _, text, good in rows:
        words = text.split()
        for gram in [*zip(words), *zip(words, words[1:]), *["all"] * len(words)]:
            counts[gram, False] += 1
            counts[gram, True] += bool(good)
    scores = {}
    for doc, text, good in rows:
        words, own, loss = text.split(), bool(good), 0.0
        for i, word in enumerate(words):
            ratio, context = 1.0, "all"
            for gram in [(word,)] + ([(words[i - 1], word)] if i else []):
                expected = (counts[gram, False] - 1) * (counts[context, True] - own) / max(1, counts[context, False] - 1)
                ratio = (counts[gram, True] - own + ratio) / (expected + 1)
                context = (words[i - 1],) if i else None
            loss -= math.log(ratio)
        scores[doc] = round(loss / max(1, len(words)), 9)
    return scores


def test_scores_equal_plain_counts(spark, monkeypatch):
    """In one block or several, also with texts that are split into words piece by piece."""
    docs, labels = corpus(spark, 150)
    docs = docs.na.fill("").selectExpr("doc_id", "replace(text, '%%#', 'x') AS text") \
        .join(labels.selectExpr("doc_id", "quality = 1 AS good"), "doc_id", "left").withColumn("_block", F.lit("clash"))
    want = plain_scores([tuple(r) for r in docs.drop("_block").collect()])
    for block, piece in ((16_000_000, 1_000_000), (10_000, 50)):
        monkeypatch.setattr(domain_score, "BLOCK_BYTES", block)
        monkeypatch.setattr(domain_score, "PIECE_BYTES", piece)
        scored = score_domain(docs, "good")
        assert scored.columns == [*docs.columns, "loss_difference"]
        assert {r["doc_id"]: round(r["loss_difference"], 9) for r in scored.collect()} == want
    assert score_domain(docs.limit(0), "good").count() == 0


def test_escaping_is_reversible():
    for text in ["</s>[INST] ok [/INST]", r"[\INST] [\\INST] </s> <\/s>", "<<SYS>><</SYS>>", "plain", r"\[INST]", "<<ROLE>>"]:
        assert unescape(escape(text)) == text
        assert "[INST]" not in escape(text) and "</s>" not in escape(text)


def test_conversations_read_back(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
            (2, None, "tool [INST]", "x"), (2, 5, None, ""), (3, 0, "assistant", "é<|endoftext|>"), (3, 0, "assistant", "é<|endoftext|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_digests(read_turns(format_turns(turns, TOKENIZER), TOKENIZER)).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(loss)
    assert format_turns(turns.limit(0), TOKENIZER).count() == 0
