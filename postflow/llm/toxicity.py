"""Toxic texts, recognised by a string-kernel support vector machine.

The kernel compares words by their common character subsequences, gaps allowed, so an insult is
still close to itself with characters inserted, swapped for digits or set apart. Landmarks (the
Nystroem method) are the words and word beginnings that set labelled toxic sentences apart from clean
ones, which also covers an insult's inflected and compound forms. A text scores as its worst word does.

The model is fitted on a bounded sample of labelled texts; scoring runs over whole texts, in
batches, and remembers the words that a worker has seen.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.string_kernels import char_codes, fit_logistic, fit_svm, nystrom_map, subsequence_kernel
from postflow.llm.workers import worker_store

#: Characters that often stand in for letters.
_LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})
_NO_LETTER = re.compile(r"[\W\d_]+")
_SET_APART = re.compile(r"(?<!\S)(?:[^\W_][\W_]+){2,}[^\W_](?!\w)")
_SENTENCE = re.compile(r"[.!?\n]+\s*")
_WIDTH = 24
_EDGE = "^"
_DECAY = 0.7
_POWER = 3
_REMEMBERED = 400_000


def plain_word(chunk: str) -> str:
    """Letters of a lower-case chunk; look-alikes count as letters if it has letters at all."""
    if chunk.isalpha():
        return chunk
    return _NO_LETTER.sub("", chunk.translate(_LOOKALIKES)) if _NO_LETTER.sub("", chunk) else ""


def chunks(text: str) -> set[str]:
    """Distinct chunks between white space, and runs of single letters set apart, as one chunk each."""
    low = text.lower()
    found = set(low.split())
    found.update("".join(run.split()) for run in _SET_APART.findall(low))
    return found


def pieces(word: str) -> list[str]:
    """A word between boundary marks, or overlapping parts of one that is longer than the kernel's width."""
    marked = f"{_EDGE}{word}{_EDGE}"
    return [marked] if len(marked) <= _WIDTH else [marked[i : i + _WIDTH] for i in range(0, len(marked) - _WIDTH // 2, _WIDTH // 2)]


def fragments(piece: str) -> list[str]:
    """What can become a landmark: a whole word, and its first three to six letters."""
    return [piece, *(piece[:n] for n in range(4, min(8, len(piece) - 1)))] if piece[0] == _EDGE else [piece]


def _letters(codes: np.ndarray) -> np.ndarray:
    """The letters of each row as a bit set (letters 32 apart share a bit)."""
    return np.bitwise_or.reduce(np.where(codes > 0, np.uint32(1) << (codes & np.uint32(31)), np.uint32(0)), axis=1)


@dataclass
class ToxicityModel:
    """Landmark strings and the coefficients of the support vector machine."""

    landmarks: list[str]
    coefficients: np.ndarray
    offset: float
    slope: float
    shift: float

    def margins(self, words: list[str]) -> np.ndarray:
        """Decision value of each word."""
        return kernel_row(words, self.landmarks) @ self.coefficients + self.offset

    def probability(self, margin):
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def kernel_row(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel of each word with each landmark, over the landmark's kernel with itself, at most 1.

    A word that holds the landmark, whatever else it holds, scores 1. The third power of the kernel,
    a kernel as well, keeps words that share only a few letters apart. Insertions and gaps
    leave all letters in place, so words that lack one of the landmark's letters stay at zero.
    """
    out = np.zeros((len(words), len(landmarks)))
    if not words or not landmarks:
        return out
    left, right = char_codes(words, _WIDTH), char_codes(landmarks, _WIDTH)
    right = right[:, : max(map(len, landmarks))]
    sizes, lengths = np.array([len(w) for w in words]), np.array([len(z) for z in landmarks])
    want = _letters(right)
    shared = np.bitwise_count(_letters(left)[:, None] & want[None, :])
    near = (shared == np.bitwise_count(want)) & (sizes[:, None] >= lengths)
    rows, columns = np.nonzero(near)
    order = np.argsort(sizes[rows], kind="stable")
    for at in range(0, len(order), 4096):
        i, j = rows[order[at : at + 4096]], columns[order[at : at + 4096]]
        out[i, j] = subsequence_kernel(left[i, : sizes[i[-1]]], right[j, : lengths[j].max()], decay=_DECAY)
    own = subsequence_kernel(right, right, decay=_DECAY)
    return np.minimum(out / np.maximum(own, 1e-12), 1.0) ** _POWER


def choose_landmarks(toxic: list[set[str]], clean: Counter, rate: float, least_share: float = 0.01) -> list[str]:
    """Fragments that occur in toxic texts far more often than ``rate`` explains.

    Of two in the same toxic texts, the second only counts if fewer clean texts have it.

    ``toxic`` has the fragments of each toxic text, ``clean`` the number of clean texts with each.
    Fragments in under ``least_share`` of the toxic texts, or in a single one, are left out.
    """
    counts = Counter(z for found in toxic for z in found)
    excess = {
        z: (n - (n + clean[z]) * rate) / np.sqrt((n + clean[z]) * rate)
        for z, n in counts.items()
        if n > max(1, least_share * len(toxic), clean[z])
    }
    where = {z: {i for i, found in enumerate(toxic) if z in found} for z in sorted(excess, key=lambda z: (-excess[z], -len(z), z))}
    chosen: list[str] = []
    for z, own in where.items():
        if all(len(own & where[c]) <= 0.7 * len(own) or clean[c] > clean[z] for c in chosen):
            chosen.append(z)
    return chosen


def fit_toxicity(labelled: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on (text, label) pairs; label 1 is toxic.

    Texts are cut into sentences, which carry their text's label; a sentence seen before teaches
    nothing new, so copies count once. Without labelled texts of both kinds, all texts score alike.
    """
    n_toxic = sum(label for _, label in labelled)
    if n_toxic in (0, len(labelled)):
        return ToxicityModel([], np.zeros(0), 0.0, 0.0, 3.0 if n_toxic else -3.0)
    seen: set[str] = set()
    split: dict[str, list[str]] = {}
    words, fragment_counts, toxic, texts = {0: Counter(), 1: Counter()}, Counter(), [], []
    # Toxic texts come first: of the clean ones, only fragments that toxic texts have are counted.
    labelled = sorted(labelled, key=lambda pair: -pair[1])
    candidates: set[str] = set()
    for text, label in labelled:
        sentences = _SENTENCE.split(text)
        found = {s: chunks(s) for s in sentences}
        for chunk in set().union(*found.values()).difference(split):
            split[chunk] = pieces(plain_word(chunk))
        texts.append({p for own in found.values() for c in own for p in split[c]})
        fresh = {p for s, own in found.items() if s not in seen for c in own for p in split[c] if len(p) > 4}
        seen.update(sentences)
        words[label].update(fresh)
        parts = {z for p in fresh for z in fragments(p)}
        if label:
            toxic.append(parts)
            candidates |= parts
        else:
            fragment_counts.update(parts & candidates)
    chosen = choose_landmarks(toxic, fragment_counts, n_toxic / len(labelled))
    every = sorted({*words[0], *words[1]})
    if not chosen:
        return ToxicityModel([], np.zeros(0), 0.0, 0.0, -3.0)
    between = kernel_row(chosen, chosen)
    features_map = nystrom_map((between + between.T) / 2)
    kernel = kernel_row(every, chosen)
    weights = np.array([[words[1][w], words[0][w]] for w in every], dtype=float)
    # Words far from every landmark all look the same: one example stands for them.
    far = ~kernel.any(axis=1)
    rest = weights[far].sum(axis=0, keepdims=True) + 1e-9
    weights = np.vstack([weights[~far], rest / max(1.0, rest.sum() / max(1.0, weights[~far].sum()))])
    features = np.vstack([kernel[~far], np.zeros((1, len(chosen)))]) @ features_map
    signs = np.repeat([1.0, -1.0], len(features))
    solved = fit_svm(np.vstack([features, features]), signs, weights.T.ravel())
    model = ToxicityModel(chosen, features_map @ solved[:-1], float(solved[-1]), 1.0, 0.0)
    known = dict(zip(every, (kernel @ model.coefficients + model.offset).tolist()))
    worst = np.array([max((known.get(p, model.offset) for p in own), default=model.offset) for own in texts])
    model.slope, model.shift = fit_logistic(np.maximum(worst, model.offset), np.array([label for _, label in labelled], dtype=float))
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic, 0 to 1; NULL and empty texts score as harmless words do."""
    identity = f"toxicity_{hash((tuple(model.landmarks), model.coefficients.tobytes()))}"

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = worker_store(identity).setdefault("words", {})
        out = np.empty(len(texts))
        for at in range(0, len(texts), 500):
            if len(known) > _REMEMBERED:
                known.clear()
            found = [chunks(t) for t in texts.iloc[at : at + 500]]
            fresh = list(set().union(*found).difference(known))
            parts = [pieces(plain_word(c)) for c in fresh]
            margins = model.margins([p for ps in parts for p in ps])
            ends = np.cumsum([len(ps) for ps in parts])
            known.update(zip(fresh, (np.maximum.reduceat(margins, ends - [len(ps) for ps in parts]) if fresh else margins).tolist()))
            for i, own in enumerate(found):
                out[at + i] = max(map(known.__getitem__, own), default=model.offset)
        return pd.Series(model.probability(np.maximum(out, model.offset)))

    return score(F.coalesce(text, F.lit("")))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 4000, max_chars: int = 20_000
) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents of at most ``max_chars`` characters, chosen by a hash of their id."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
        .groupBy(F.col(doc_id).alias("_id"))
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    sample = (
        docs.select(doc_id, text)
        .join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))
        .where(F.length(text) <= max_chars)
        .select("_id", text, "_label")
        .dropDuplicates(["_id"])
        .toArrow()
        .sort_by("_id")
    )
    return fit_toxicity(list(zip(sample[text].to_pylist(), sample["_label"].to_pylist())))
