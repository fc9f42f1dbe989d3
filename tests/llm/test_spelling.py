"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import collections
import random

import pytest

from postflow.llm.spelling import count_words, near_words, spelling_forms


def edited(word: str, letters: str) -> set[str]:
    """All texts one inserted, deleted or replaced letter away."""
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    swapped = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return (cut | put | swapped) - {word}


def made_up_words(letters: str, longest: int, number: int, seed: int) -> dict[str, int]:
    """Random words, each with a few misspelled copies."""
    draw = random.Random(seed)
    words = {}
    while len(words) < number:
        word = "".join(draw.choice(letters) for _ in range(draw.randint(1, longest)))
        words[word] = draw.randint(5, 400)
        for near in draw.sample(sorted(edited(word, letters)), 2):
            if near:
                words[near] = draw.randint(5, 30)
    return words


@pytest.mark.parametrize("letters, longest, number", [("ab", 9, 400), ("abcéß", 40, 1500), ("aé", 300, 150)])
def test_all_near_words_are_found(spark, letters, longest, number):
    words = made_up_words(letters, longest, number, seed=longest)
    want = {(w, v) for w in words for v in edited(w, letters) if v in words}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    got = [(r.word, r.near) for r in near_words(df).collect()]
    assert set(got) == want and len(got) == len(want)


def test_forms_and_roots(spark):
    words = {"colour": 1000, "color": 200, "colr": 30, "coler": 40, "coxlr": 6, "alone": 9, "beta": 10, "betb": 10, "betas": 50, "betat": 50}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in spelling_forms(df).collect()}
    assert got["coxlr"] == ("colr", "colour", 1, 30)
    assert got["colr"] == ("color", "colour", 3, 200)
    assert got["colour"] == (None, "colour", 1, None)
    assert got["alone"] == (None, "alone", 0, None)
    assert got["beta"] == ("betas", "betas", 3, 50)
    assert spelling_forms(df.limit(0)).count() == 0
    # Equal counts never point at each other.
    same = spark.createDataFrame([("same", 5), ("sane", 5)], "word string, n long")
    assert {r.root for r in spelling_forms(same, times=1).collect()} == {"same", "sane"}


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straße STRASSE Éclair éclair", "banana BANANA_Banana1banana,banana " * 3000, "x" * 50_000]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in count_words(df, least_letters=6, least_count=1).collect()}
    assert got == collections.Counter({"banana": 15_000, "straße": 1, "strasse": 1, "Éclair": 1, "éclair": 1, "x" * 50_000: 1})
