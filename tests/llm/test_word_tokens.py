"""Token ids found by way of single words are those of the whole text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from postflow.llm import packing, queries

# Made-up pieces that are hard to cut into words.
PIECES = ["it's", "'tis", "ÉTÉ,", "straße...", "ﬁn", "İstanbul", "K2", "áb", "x÷y", " ", " ", "\x85", "naïve-ish", "漢字", "😀!", "''s", "don't't", "1,234.5", "\n", "\t\t", "\x0b", "<|endoftext|>x", "Ångström", "Å"]


def test_ids_match_the_tokenizer_even_when_words_are_forgotten():
    source = queries.tokenizer_json()
    tokenizer, words = Tokenizer.from_str(source), packing.WordTokens(source, remembered=40)
    draw = random.Random(5)
    texts = ["", " ", "word", *PIECES]
    for _ in range(400):
        own = ["".join(draw.choice("abcéÉß.,'") for _ in range(draw.randint(1, 6))) for _ in range(3)]
        texts.append(draw.choice(["", " "]) + "".join(piece + draw.choice([" ", "  ", "\n", ""]) for piece in draw.choices(PIECES + own, k=8)))
    array = pa.array([t.encode() for t in texts], pa.binary())
    got = [ids for low, count in packing.slices(array, size=300) for ids in words.encode(array.slice(low, count))]
    assert len(got) == len(texts) and len(words.numbers) <= len(words.uses)
    for text, ids in zip(texts, got):
        assert np.array_equal(ids, tokenizer.encode(text, add_special_tokens=False).ids), text
