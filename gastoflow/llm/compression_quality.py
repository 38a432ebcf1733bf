"""Text quality from compressed sizes.

Two zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad.  A text that the good dictionary compresses better than the
bad one resembles good text; the size difference per byte is calibrated to the
chance that the label is 1.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from gastoflow.llm.batches import append_columns, texts
from gastoflow.llm.labelled import LONGEST_EXAMPLE, fit_logistic, labelled_sample, probability

#: Texts are compressed in pieces of this many bytes, so that a long text is
#: measured against the dictionary throughout and not against its own beginning.
PIECE = 2048
DICTIONARY_BYTES = 32 * 1024
LEVEL = 3
#: Added to each text's size, so that a few bytes do not decide by themselves.
SMOOTHING = 50


def pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)]


def train_dictionary(parts: list[bytes]) -> bytes:
    """A dictionary for the pieces; their plain bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[:DICTIONARY_BYTES]


@dataclass
class QualityModel:
    """Both dictionaries and the calibration of their size difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    intercept: float = 0.0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                         dict_data=zstandard.ZstdCompressionDict(data) if data else None)
                for data in (self.good, self.bad)]

    def difference(self, text: str) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        good, bad = (c.compress for c in self.compressors)
        parts = pieces(text)
        return sum(len(bad(p)) - len(good(p)) for p in parts) / (sum(map(len, parts)) + SMOOTHING)

    def score(self, differences) -> np.ndarray:
        return probability(differences, self.slope, self.intercept)


def fit_model(examples: list[tuple[str, int]], seed: int = 0) -> QualityModel:
    """Fit on ``(text, label)`` pairs; equal texts count once.

    Two thirds train the dictionaries, the rest calibrates the difference.
    """
    unique = sorted(set(examples))
    random.Random(seed).shuffle(unique)
    cut = len(unique) * 2 // 3
    good, bad = ([p for text, label in unique[:cut] if label == value for p in pieces(text)] for value in (1, 0))
    model = QualityModel(train_dictionary(good), train_dictionary(bad))
    rest = unique[cut:]
    model.slope, model.intercept = fit_logistic(
        np.array([model.difference(text) for text, _ in rest]), np.array([float(label) for _, label in rest]))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, label: str = "quality",
                  id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST_EXAMPLE) -> QualityModel:
    """Fit a model on up to ``per_class`` labelled documents of either kind, of at most ``longest`` characters.

    ``labels`` holds the id and a 0/1 column; pass only the rows to learn from.
    The sample holds both labels equally often, so the score is the chance of
    label 1 where both are equally common.  Without examples every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, label, per_class, id_col, text_col, longest)
    return fit_model([(row["text"], row["label"]) for row in sample.collect()])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "quality_score") -> DataFrame:
    """Append the chance (0 to 1) that each whole text is good.

    Null and empty texts compress alike under both dictionaries and get the
    score of a text without evidence.  An input column of the same name is replaced.
    """
    def start():
        return lambda batch: [model.score([model.difference(t) for t in texts(batch, text_col)])]

    return append_columns(docs, StructType().add(score_col, DoubleType()), start)
