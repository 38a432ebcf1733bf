"""Toxic passages: maximum-scoring segments of token log-odds.

Labelled documents give each word the log-odds of standing in a toxic rather
than a clean text.  Counts of whole words are shrunk toward those of their
first letters (a Dirichlet prior for each longer form, centred on the shorter
one), so that inflected forms of a known stem count as well.  A linear scan
then finds every maximal segment of words whose summed log-odds rise, and an
extreme-value law, fitted on clean texts, says how unusual a segment is for a
text of that length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from gastoflow.llm.batches import append_columns, texts
from gastoflow.llm.labelled import LONGEST_EXAMPLE, fit_logistic, labelled_sample, probability
from gastoflow.llm.scripts import UNSPACED

WORDS = re.compile(r"\w+").findall
LONE = re.compile("[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in UNSPACED) + "]")
#: Lengths of the word beginnings that back up a word's own counts.
STEMS = (4, 5, 6)
#: Strength of each prior, in words seen.
PRIOR = 10.0
#: Log-odds of a word that tells nothing; ends a segment after some such words.
DRIFT = -0.15
#: Smallest log-odds that count as evidence.
LEAST = 1.5
REMEMBERED_WORDS = 300_000


def words_of(text: str) -> list[str]:
    """Lower-case words; in scripts written without spaces every character is one."""
    text = text.lower()
    return WORDS(text if text.isascii() else LONE.sub(r" \g<0> ", text))


def forms(word: str) -> list[str]:
    """The word's beginnings, shortest first, then the word itself (marked)."""
    return [word[:n] for n in STEMS if len(word) > n] + [word + "."]


@dataclass
class ToxicityModel:
    """Log-odds of word forms, the extreme-value rate and the score calibration."""

    odds: dict[str, float]
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0
    remembered: dict[str, float] = field(default_factory=dict, repr=False)

    def _odds(self, word: str) -> float:
        """The log-odds of the longest known form; 0 where it is no evidence."""
        value = next((self.odds[f] for f in reversed(forms(word)) if f in self.odds), 0.0)
        value = value if value >= LEAST else 0.0
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.remembered.clear()
        self.remembered[word] = value
        return value

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments ``(first word, end, score)`` of a text.

        Words that are no evidence cost ``DRIFT`` each, so only the others are
        visited.  Each open segment keeps the running total before and after
        it; a new one swallows earlier ones as long as that raises its score.
        """
        known, odds = self.remembered, self._odds
        found = [(i, v) for i, w in enumerate(words) if (v := known[w] if w in known else odds(w))]
        open_: list[tuple[float, float, int, int, int]] = []  # low, high, first, end, nearest with a lower low
        gained = 0.0
        for i, value in found:
            low = DRIFT * i + gained
            gained += value - DRIFT
            high, first = DRIFT * (i + 1) + gained, i
            back = len(open_) - 1
            while True:
                while back >= 0 and open_[back][0] >= low:
                    back = open_[back][4]
                if back < 0 or open_[back][1] >= high:
                    break
                low, first = open_[back][0], open_[back][2]
                del open_[back:]
                back -= 1
            open_.append((low, high, first, i + 1, back))
        return [(first, end, high - low) for low, high, first, end, _ in open_]

    def surprise(self, score: float, length: int) -> float:
        """``-ln`` of the chance that a clean text of ``length`` words holds such a segment."""
        expected = self.rate * length * math.exp(-score)
        return -math.log(-math.expm1(-expected)) if expected > 1e-12 else score - math.log(self.rate * length)

    def passages(self, text: str, level: float = 0.01) -> tuple[float, list[tuple[int, int, float]]]:
        """The summed surprise of the text's significant segments, and these segments."""
        words = words_of(text)
        found = [(first, end, s) for first, end, score in self.segments(words)
                 if (s := self.surprise(score, len(words))) >= -math.log(level)]
        return sum(s for _, _, s in found), found

    def score(self, evidence: float) -> float:
        return float(probability(math.log1p(evidence), self.slope, self.intercept))


def log_odds(toxic: Counter, clean: Counter) -> dict[str, float]:
    """Log-odds of every word form seen often enough to tell the two apart."""
    share = sum(toxic.values()) / max(1, sum(toxic.values()) + sum(clean.values()))
    seen: dict[str, list[int]] = {}
    parent: dict[str, str] = {}
    for side, counts in enumerate((clean, toxic)):
        for word, n in counts.items():
            above = ""
            for form in forms(word):
                parent[form] = above
                seen.setdefault(form, [0, 0])[side] += n
                above = form
    chance = {"": share}
    for form in sorted(seen, key=lambda f: (f.endswith("."), len(f))):
        c, t = seen[form]
        chance[form] = (t + PRIOR * chance[parent[form]]) / (t + c + PRIOR)
    base = math.log(share / (1 - share)) if 0 < share < 1 else 0.0
    odds = {f: math.log(p / (1 - p)) - base for f, p in chance.items() if f and 0 < p < 1}
    # a form that repeats its parent's value adds nothing
    return {f: v for f, v in odds.items() if v >= LEAST or odds.get(parent[f], 0) >= LEAST}


def fit_model(examples: Iterable[tuple[str, int]]) -> ToxicityModel:
    """Fit on ``(text, label)`` pairs; equal texts count once.

    One half gives the log-odds with which the other half is calibrated; the
    final log-odds use both.
    """
    unique = sorted(set(examples))
    counts = [[Counter(), Counter()], [Counter(), Counter()]]
    for k, (text, label) in enumerate(unique):
        counts[k % 2][label].update(words_of(text))
    evidence = []
    for half in (0, 1):
        model = ToxicityModel(log_odds(counts[half][1], counts[half][0]))
        rest = [(words_of(text), label) for text, label in unique[1 - half::2]]
        clean = [(len(words), max((s for *_, s in model.segments(words)), default=0.0))
                 for words, label in rest if not label and words]
        model.rate = len(clean) / sum(n * math.exp(-s) for n, s in clean) if clean else 1.0
        evidence += [(math.log1p(model.passages(" ".join(words))[0]), label, model.rate) for words, label in rest]
    values = np.array(evidence or np.zeros((0, 3)), float)
    slope, intercept = fit_logistic(values[:, 0], values[:, 1])
    rate = float(values[:, 2].mean()) if len(values) else 1.0
    return ToxicityModel(log_odds(counts[0][1] + counts[1][1], counts[0][0] + counts[1][0]), rate, slope, intercept)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, label: str = "toxic",
                   id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST_EXAMPLE) -> ToxicityModel:
    """Fit a model on up to ``per_class`` labelled documents of either kind, of at most ``longest`` characters.

    ``labels`` holds the id and a 0/1 column; pass only the rows to learn from.
    Without any example every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, label, per_class, id_col, text_col, longest)
    return fit_model((row["text"], row["label"]) for row in sample.collect())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Append ``toxicity`` (0 to 1) and ``toxic_passages`` to every row.

    A passage is ``(first, end, surprise)`` in words of the text.  Null and
    empty texts have no passage and score like any text without evidence.
    Input columns of these names are replaced.
    """
    passage = StructType().add("first", IntegerType()).add("end", IntegerType()).add("surprise", DoubleType())
    added = StructType().add("toxicity", DoubleType()).add("toxic_passages", ArrayType(passage))

    def start():
        def compute(batch):
            results = [model.passages(t) for t in texts(batch, text_col)]
            return [[model.score(evidence) for evidence, _ in results],
                    [[dict(zip(passage.names, p)) for p in found] for _, found in results]]
        return compute

    return append_columns(docs, added, start)
