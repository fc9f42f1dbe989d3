"""Language of a text by kernel ridge regression on a string kernel.

The kernel is the blended spectrum of character 1- to 3-grams, presence only: the number of grams
two texts share, over the root of the product of their own numbers. Landmark texts of every language
(the Nystroem method) carry one regression per language against the rest. As the kernel is a product
of gram vectors, landmarks and coefficients fold into one weight per gram and language, and a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TABLE_BITS = 16
_BATCH = 64
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))
_WORDLIKE = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Whether a text has a letter; the pattern also takes signs such as ``²`` and ``½``, which are none."""
    return any(found[0].isalpha() for found in _WORDLIKE.finditer(text))


def grams(text: str) -> np.ndarray:
    """Distinct character 1- to 3-grams of a lower-case text, as places in a hash table."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    present = np.zeros(1 << _TABLE_BITS, dtype=bool)
    mixed = np.zeros(len(codes), dtype=np.uint32)
    for n, factor in enumerate(_FACTORS):
        if len(codes) <= n:
            break
        mixed = (mixed[: len(codes) - n] ^ codes[n:]) * factor
        mixed ^= mixed >> np.uint32(15)
        present[mixed >> np.uint32(32 - _TABLE_BITS)] = True
    return np.flatnonzero(present)


def gram_rows(texts: list[str]) -> np.ndarray:
    """One row per text, of unit length, that marks its grams."""
    rows = np.zeros((len(texts), 1 << _TABLE_BITS), dtype=np.float32)
    for row, text in zip(rows, texts):
        found = grams(text)
        row[found] = 1 / np.sqrt(max(1, len(found)))
    return rows


@dataclass
class LanguageModel:
    """Languages and the weight of every gram for each of them."""

    languages: list[str]
    weights: np.ndarray


def fit_language(labelled: list[tuple[str, str]], landmarks: int = 40, ridge: float = 1e-3) -> LanguageModel:
    """Fit on (text, language) pairs; the first ``landmarks`` texts of each language are landmarks."""
    labelled = [(t, lang) for t, lang in labelled if has_letter(t)]
    languages = sorted({lang for _, lang in labelled})
    if not languages:
        return LanguageModel([], np.zeros((1 << _TABLE_BITS, 0), dtype=np.float32))
    names = np.array([lang for _, lang in labelled])
    chosen = np.concatenate([np.flatnonzero(names == lang)[:landmarks] for lang in languages])
    marks = gram_rows([labelled[i][0] for i in chosen])
    kernel = np.vstack([gram_rows([t for t, _ in labelled[at : at + _BATCH]]) @ marks.T for at in range(0, len(labelled), _BATCH)])
    goal = np.where(names[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # Languages with few examples weigh as much as those with many.
    weight = np.array([1 / (names == lang).sum() for lang in names])[:, None]
    left = kernel.T @ (kernel * weight) + ridge * kernel[chosen] + 1e-6 * np.eye(len(chosen))
    solved = np.linalg.solve(left, kernel.T @ (goal * weight))
    return LanguageModel(languages, (marks.T @ solved).astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Column of (language, score): the best language of a whole text and its score, 0 to 1.

    NULL and texts without a letter have the language ``und`` and score 0.
    """
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        known = np.array([bool(t and model.languages and has_letter(t)) for t in texts], dtype=bool)
        rows = np.flatnonzero(known)
        for at in range(0, len(rows), _BATCH):
            part = rows[at : at + _BATCH]
            values = gram_rows(texts.iloc[part].tolist()) @ model.weights
            odds = np.exp(2 * (values - values.max(axis=1, keepdims=True)))
            best[part], score[part] = values.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
        return pd.DataFrame({"language": languages[best], "score": score})

    return predict(text)


def train_language(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 200, max_chars: int = 20_000
) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, of at most ``max_chars`` characters, chosen by a hash of their id."""
    by_hash = Window.partitionBy(lang).orderBy(F.xxhash64(doc_id), doc_id)
    chosen = (
        docs.where(F.col(lang).isNotNull() & F.length(text).between(1, max_chars))
        .select(doc_id, lang)
        .withColumn("_n", F.row_number().over(by_hash))
        .where(F.col("_n") <= per_language)
        .select(F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"))
    )
    sample = (
        docs.select(doc_id, text, lang)
        .join(F.broadcast(chosen), (F.col(doc_id) == F.col("_id")) & (F.col(lang) == F.col("_lang")))
        .where(F.length(text).between(1, max_chars))
        .select("_id", text, "_lang")
        .toArrow()
        .sort_by([("_id", "ascending"), (text, "ascending")])
    )
    return fit_language(list(zip(sample[text].to_pylist(), sample["_lang"].to_pylist())))
