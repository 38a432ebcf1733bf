"""Source divergence against a plain version over all terms, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gastoflow.llm import source_divergence as divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, top):
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [w.translate(FOLD) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        found_in[lang or ""].update(set(words))
    f, out = lambda p, q: (p - q) * (p - q) // q, set()
    for lang in found_in:
        kept = [t for t, n in found_in[lang].items() if n >= 3]

        def frequencies(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 1) // (total + len(kept)) for t in kept}

        groups = {s: n for (l, s), n in counts.items() if l == lang}
        p = {s: frequencies(n) for s, n in groups.items()}
        q = frequencies(sum(groups.values(), Counter()))
        for s, n in groups.items():
            pairs = sorted((-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s)
            own = sorted((-f(p[s][t], q[t]), t) for t in kept if n[t] and p[s][t] > q[t])[:top]
            out |= {(lang, s, part, item, -value, rank + 1)
                    for part, items in (("pair", pairs), ("term", own)) for rank, (value, item) in enumerate(items)}
    return out


def some_documents():
    rng = random.Random(4)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)] + ["É", "é", "Über", "漢字"]
    rows = [(1, None, None, None), (2, "", "en", None), (3, "12 34!", "en", "digits"), (4, "lonely words", "xx", "one"),
            (5, "lonely words", "xx", "two"), (6, "same Same SAME", "yy", "a"), (7, "same", "yy", "b"), (7, "same", "yy", "b")]
    for i in range(300):
        source = rng.choice("aaaabcdefg")
        chosen = rng.sample(words, 30) if source > "c" else words[:60]
        rows.append((i + 10, rng.choice([" ", ", ", "\n3"]).join(rng.choice(chosen) for _ in range(rng.randrange(60))),
                     rng.choice(["en", "de", None]), source))
    return [(*row, "clash", 7) for row in rows]


@pytest.mark.parametrize("small", [False, True])
def test_equals_the_sum_over_all_terms(spark, monkeypatch, small):
    """Also when texts are cut, counts are passed on early and the tree is summed in small parts."""
    if small:
        for name, value in (("COUNTED_TERMS", 50), ("TEXT_BYTES", 7), ("TREE_PAIRS", 10), ("BROADCAST_GROUPS", 1)):
            monkeypatch.setattr(divergence, name, value)
    rows = some_documents()
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), top_terms=9).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, 9)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_terms_of_a_text_do_not_depend_on_where_it_is_cut(monkeypatch):
    text = ("Über-Alles 漢字 a1b " * 20).encode()
    whole = [t for part in divergence.terms(text) for t in part]
    monkeypatch.setattr(divergence, "TEXT_BYTES", 5)
    assert [t for part in divergence.terms(text) for t in part] == whole
    assert whole[:5] == ["Über".encode(), b"alles", "漢字".encode(), b"a", b"b"]
