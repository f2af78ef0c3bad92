"""Text quality by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled text.  A text that looks
like good text compresses better with the good dictionary, and the other way
round; the difference of the two sizes, relative to their sum, and how far the
text compresses at all are turned into a probability by logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.llm.logistic import apply_logistic, fit_logistic


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text (None without samples) and the calibration."""

    good: bytes | None
    bad: bytes | None
    level: int
    logistic: np.ndarray


def _sizes(texts: list[bytes], dictionary: bytes | None, level: int) -> np.ndarray:
    trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packer = zstandard.ZstdCompressor(
        level=level, dict_data=trained, write_content_size=False, write_dict_id=False
    )
    return np.array([len(packer.compress(text)) for text in texts], float)


def features(texts: list[bytes], model: QualityModel) -> np.ndarray:
    """Relative difference of the compressed sizes, for short and for long texts, and the ratios."""
    length = np.array([len(text) for text in texts], float)
    good, bad, plain = (
        _sizes(texts, dictionary, model.level) for dictionary in (model.good, model.bad, None)
    )
    lean = (bad - good) / (bad + good)
    ratio = np.log((good + bad + 16) / (length + 16))
    return np.column_stack([lean * 10, lean * np.log1p(length), ratio, np.log((plain + 16) / (length + 16))])


def _dictionary(samples: list[bytes], size: int) -> bytes | None:
    """A dictionary trained on the samples; their plain text where they are too few to train on."""
    samples = [text for text in samples if text]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:] or None


def fit_quality(
    labelled: DataFrame, dictionary_bytes: int = 112 << 10, level: int = 3
) -> QualityModel:
    """Learn from labelled texts (columns text and label, 1 for good).

    All of ``labelled`` comes to the driver, so pass a sample of bounded size.
    Half of it builds the dictionaries and the other half the calibration, so
    that no text is judged by a dictionary that holds it.  Without labelled
    text every score is 0.5.
    """
    rows = labelled.select("text", "label").withColumn("half", F.pmod(F.hash("text"), F.lit(2))).collect()
    texts = [(row.text.encode(), row.label, row.half) for row in rows]
    good, bad = (
        _dictionary([text for text, label, half in texts if label == kind and half == 0], dictionary_bytes)
        for kind in (1, 0)
    )
    model = QualityModel(good, bad, level, np.zeros(5))
    rest = [(text, label) for text, label, half in texts if half == 1]
    if not rest:
        return model
    weights = fit_logistic(features([t for t, _ in rest], model), np.array([y for _, y in rest], float))
    return QualityModel(good, bad, level, weights)


def quality(text: Column, model: QualityModel) -> Column:
    """A column with each whole text's probability of being good; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw = [(text or "").encode() for text in texts.to_pylist()]
        return pa.array(apply_logistic(features(raw, model), model.logistic))

    return score(text)
