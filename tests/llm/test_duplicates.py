"""Duplicate and leak searches against brute force, on rows that the tests make up."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from gastoflow.llm import exact_dedup
from gastoflow.llm import near_duplicates as near
from gastoflow.llm import repeated_passages as passages
from gastoflow.llm.decontaminate import LEAST_MATCH, MASKS, STRETCH, benchmark_leaks, drop_leaks
from gastoflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gastoflow.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, group_size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("bit_rows", [exact_dedup.BIT_ROWS, 1])
def test_exact_duplicates(spark, monkeypatch, bit_rows):
    """Also when nearly every text shares a bit with a group of equal ones."""
    monkeypatch.setattr(exact_dedup, "BIT_ROWS", bit_rows)
    texts = ["Same", "same", "SAME", "É", "é", None, "", "x" * 100 + "a", "x" * 100 + "b", "x" * 100 + "A", "y"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(FOLD), []).append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exact_duplicates(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == want
    assert {r["doc_id"] for r in drop_exact_duplicates(docs).collect()} == {max(g) for g in groups.values()}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id(spark):
    """Of equal rows one stays; texts that share only their id both stay."""
    rows = [(1, "same"), (1, "same"), (1, "SAME"), (2, "one text"), (2, "another"), (3, "another"), (4, "lone")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"].lower()) for r in kept) == [(1, "same"), (2, "one text"), (3, "another"), (4, "lone")]


def components(docs, size, percent):
    sets = {}
    for doc, text in docs:
        words = WORD.findall((text or "").translate(FOLD))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    parent = {d: d for d in sets}

    def find(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


@pytest.mark.parametrize("size, percent, block", [(4, 85, 2000), (5, 80, 30)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near, "BLOCK_SETS", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "Über"]
    bases = [[rng.choice(words) for _ in range(rng.choice([1, 3, 4, 8, 30, 60, 150]))] for _ in range(20)]
    docs = []
    for i in range(400):
        text = list(rng.choice(bases[:4]))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 8])):
            text[rng.randrange(len(text))] = rng.choice(words)
        docs.append((3 * i - 50, rng.choice([None, "", " \n"]) if i % 40 == 0 else rng.choice([" ", "\n "]).join(text)))
    got = near.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components(docs, size, percent)


def test_texts_with_a_few_common_phrases_are_not_compared(spark, monkeypatch):
    """Nearly every phrase of these random texts is in some other text, but only two texts are alike."""
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(300))) for i in range(300)]
    docs.append((300, docs[8][1] + " end"))
    compared, links = [], near._links

    def watched(rows, clusters, *rest):
        compared.extend(r["id"] for r in clusters.collect())
        return links(rows, clusters, *rest)

    monkeypatch.setattr(near, "_links", watched)
    got = near.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 3, 80).collect()
    assert {r["doc_id"] for r in got if r["component_id"] != r["doc_id"]} == {300}
    assert sorted(compared) == [8, 300]


@pytest.mark.parametrize("anchor_runs, block", [(passages.ANCHOR_RUNS, passages.BLOCK_BYTES), (3, 110)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, anchor_runs, block):
    """Also when most anchors have more runs than one task may hold, and texts are cut into parts."""
    monkeypatch.setattr(passages, "ANCHOR_RUNS", anchor_runs)
    monkeypatch.setattr(passages, "BLOCK_BYTES", block)
    rng, length, docs = random.Random(3), 100, []
    bases = ["".join(rng.choice("ab cdé") for _ in range(rng.randrange(60, 500))) for _ in range(12)]
    for i in range(150):
        a, b = rng.choice(bases), rng.choice(bases)
        docs.append((i, rng.choice([a, a[rng.randrange(len(a)):] + b, "a" * rng.randrange(300), "xyz " * 80, None, "", "short"])))
    seen, want = set(), {}
    for doc, text in docs:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                covered[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        want[doc] = hashlib.sha256(bytes(x for x, c in zip(data, covered) if not c)).hexdigest()
    got = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {r["doc_id"]: hashlib.sha256(r["kept"]).hexdigest() for r in got} == want


def test_repeated_passages_without_any_repeats(spark):
    """An empty table, short texts only, and texts that have nothing in common."""
    rng = random.Random(9)
    different = [(i, "".join(rng.choice("abcdefgh ") for _ in range(400))) for i in range(50)]
    for rows in ([], [(1, "short"), (2, None)], different):
        got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r["doc_id"]: bytes(r["kept"]).decode() for r in got} == {i: t or "" for i, t in rows}


def test_previous_factors_equal_a_search_over_all_earlier_strings():
    rng, length = random.Random(4), 20
    texts = [bytes(rng.choices(b"aab", k=rng.randrange(20, 60))) for _ in range(12)] + [b"a" * 50]
    data = np.frombuffer(b"".join(texts), np.uint8)
    strings = [(doc, at, text[at:at + length]) for doc, text in enumerate(texts) for at in range(len(text) - length + 1)]
    bases = np.cumsum([0, *map(len, texts)])
    doc, at = (np.array(c) for c in list(zip(*strings))[:2])
    got = passages.previous_factors(data, bases[doc] + at, doc, at, length)
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), length)
    assert got.tolist() == [max((common(s, t) for *_, t in strings[:i]), default=0) for i, (*_, s) in enumerate(strings)]


def test_leaks_are_found_with_replaced_words_and_clean_texts_stay(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    make = lambda n: [rng.choice(words) for _ in range(n)]
    items = {i: make(rng.randrange(15, 50)) for i in range(10)}
    docs, want = [(100, None), (101, ""), (102, "two words")], {}
    for i, item in items.items():
        changed = list(item)
        for at in range(6, len(item), 9):
            changed[at] = "other"
        docs += [(i, " ".join(make(200) + item + make(100))), (i + 20, " ".join(changed).upper()), (i + 40, " ".join(make(300)))]
        want |= {i: i, i + 20: i}
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(90, None), (91, "too short")],
                                      "item_id long, text string")
    assert {r["doc_id"]: r["item_id"] for r in benchmark_leaks(docs, benchmark).collect()} == want
    assert drop_leaks(docs, benchmark).count() == docs.count() - len(want)


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    items = ["sole", "two words", "what is seven times eight", "北京是中华人民共和国的首都和政治中心", "กรุงเทพเป็นเมืองหลวง"]
    docs = [f"Before, {t.upper()}! After." for t in items[:3]] + [f"他说{items[3]}。", f"ว่า{items[4]}นะ"]
    docs += ["what is seven times nine", "two other words", "北京是一个城市"]
    got = benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, i) for i in range(5)} | {(5, 2)}


def test_short_items_reject_a_document_only_if_asked_to(spark):
    docs = spark.createDataFrame([(1, "so two words"), (2, "now here are five words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two words"), (2, "here are five words now"), (3, "now here are five words")], "item_id long, text string")
    assert [r["doc_id"] for r in drop_leaks(docs, items).collect()] == [1]
    assert drop_leaks(docs, items, min_words=1).count() == 0


def replaced_words(length):
    """Every choice of as many positions as a leak of this length may differ in."""
    most = max(k for k in range(length) if length - k >= LEAST_MATCH * length)
    return itertools.combinations(range(length), most)


def test_some_mask_fits_between_any_replaced_words():
    for length in range(1, STRETCH + 1):
        for replaced in replaced_words(length):
            assert any(not {at + p for p in mask} & set(replaced)
                       for mask in MASKS[length] for at in range(length - mask[-1])), (length, replaced)


def test_leaks_are_found_wherever_words_are_replaced(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(5, STRETCH + 1)}
    docs = [(n, " ".join("other" if i in replaced else w for i, w in enumerate(item)))
            for n, item in items.items() for replaced in replaced_words(n)]
    got = benchmark_leaks(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(docs)], "doc_id long, text string"),
                          spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string"))
    assert {r["doc_id"]: r["item_id"] for r in got.collect()} == {i: n for i, (n, _) in enumerate(docs)}
