"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised whole; ids beyond a sequence's length go on in further pieces. Pieces are
dealt at random into groups of bounded size, and each group is packed by first-fit decreasing: the
largest piece first, into the first sequence that has room. A tournament tree over the room left in
the sequences finds that sequence in logarithmic time.
"""

from __future__ import annotations

import itertools
import json
import math
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm.workers import without_collection, worker_store

_REMEMBERED = 500_000
_ID = np.dtype("<u4")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; bins are numbered from 0 and hold at most ``capacity``."""
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(sizes)))))
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for item in np.argsort(-sizes, kind="stable"):
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


class WordTokens:
    """Token ids of texts, by way of the distinct strings between their white space.

    Right for tokenizers that drop white space and treat what lies between on its own. For one that
    lower-cases, Latin letters go straight to its merge table, and the marks behind them, which such
    tokenizers keep apart from letters, are looked up.

    Every word seen has a number, and its ids lie in one array with those of all others. Texts are split
    and numbered by Arrow and their ids gathered by numpy, so only new words cost Python work.
    """

    def __init__(self, source: str, remembered: int = _REMEMBERED):
        self.tokenizer, self.remembered = Tokenizer.from_str(source), remembered
        steps = json.loads(source)
        normalizers = (steps.get("normalizer") or {}).get("normalizers", [])
        self.plain = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)") if any(n["type"] == "Lowercase" for n in normalizers) else None
        # The merge table may spell letters beyond ASCII in a way of its own.
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda letter: [(letter, None)]
        self.spelling = {code: "".join(part for part, _ in spell(chr(code))) for code in range(0xDF, 0x100)}
        self.marks: dict[str, list[int]] = {}
        self.numbers: dict[bytes, int] = {}
        self.ids, self.starts, self.uses = np.zeros(0, dtype=_ID), np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _word_ids(self, words: list[bytes]) -> list[list[int]]:
        texts = [word.decode("utf-8", "replace") for word in words]
        # Many new words are known letters with other marks or capitals.
        plain = [self.plain.fullmatch(text.lower()) for text in texts] if self.plain else [None] * len(texts)
        split = [match.groups() if match else None for match in plain]
        letters = {parts[0] for parts in split if parts}
        spelled = {word: [token.id for token in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelling))] for word in letters}
        for marks in {parts[1] for parts in split if parts}.difference(self.marks):
            self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
        rest = iter(self.tokenizer.encode_batch_fast([text for text, parts in zip(texts, split) if not parts], add_special_tokens=False))
        return [spelled[parts[0]] + self.marks[parts[1]] if parts else next(rest).ids for parts in split]

    def _keep_frequent(self) -> None:
        """Forget the less used half of the words."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.remembered // 2])
        place = np.full(len(self.uses), -1)
        place[kept] = np.arange(len(kept))
        self.numbers = {word: int(place[n]) for word, n in self.numbers.items() if place[n] >= 0}
        self.ids, self.starts = self._gathered(kept)
        self.uses = self.uses[kept]

    def _gathered(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words, one after the other, and where each word's ids start, and the last ones end."""
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.starts[numbers] - starts[:-1], sizes) + np.arange(starts[-1])], starts

    def _numbered(self, words: list[bytes]) -> np.ndarray:
        fresh = [word for word in words if word not in self.numbers]
        if fresh and len(self.numbers) + len(fresh) > self.remembered:
            self._keep_frequent()
            fresh = [word for word in words if word not in self.numbers]
        if fresh:
            found = self._word_ids(fresh)
            self.numbers.update(zip(fresh, range(len(self.uses), len(self.uses) + len(fresh))))
            ends = self.starts[-1] + np.cumsum([len(ids) for ids in found])
            self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), dtype=_ID)])
            self.starts, self.uses = np.concatenate([self.starts, ends]), np.concatenate([self.uses, np.zeros(len(fresh), dtype=np.int64)])
        return np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Little-endian 32-bit ids of each UTF-8 text of a binary array without NULLs."""
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = split.flatten().dictionary_encode()
        places = words.indices.to_numpy()
        with without_collection():
            numbers = self._numbered(words.dictionary.view(pa.binary()).to_pylist())
        self.uses[numbers] += np.bincount(places, minlength=len(numbers))
        ids, starts = self._gathered(numbers[places])
        ends = starts[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[low:high] for low, high in zip(ends, ends[1:])]


def slices(texts: pa.Array, size: int = 8 << 20) -> list[tuple[int, int]]:
    """Runs of rows (first, number) of about ``size`` bytes; a longer text is a run of its own."""
    groups = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:]) if high > low]


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
    ids_as: str = "<u4",
) -> DataFrame:
    """Token ids of every document, with ``end_id`` behind, in pieces of at most ``length``.

    ``tokenizer`` is the tokenizer's JSON. Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, and on request ``ids``, the tokens as little-endian numbers of 32 bits, or of the type ``ids_as``.
    """
    end = np.array([end_id], dtype=_ID).tobytes()
    step = length * _ID.itemsize
    identity = f"tokens_{zlib.crc32(tokenizer.encode())}"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]

    def cut(batches):
        store = worker_store(identity)
        if "words" not in store:
            store["words"] = WordTokens(tokenizer)
        for batch in batches:
            for at, count in slices(batch.column(1)):
                part = batch.slice(at, count)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), store["words"].encode(part.column(1))):
                    ids = ids.tobytes() + end
                    rows += [
                        (doc, i // 4, min(step, len(ids) - i) // 4, zlib.crc32(ids[i : i + step]), len(ids) // 4, *([np.frombuffer(ids[i : i + step], _ID).astype(ids_as).tobytes()] if with_ids else []))
                        for i in range(0, len(ids), step)
                    ]
                kinds = [part.schema.field(0).type, *[pa.int64()] * 4, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    body = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return body.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + (", ids binary" if with_ids else ""))


def widened(ids: str) -> Column:
    """Little-endian 16-bit numbers as 32-bit ones."""

    @F.pandas_udf("binary")
    def wide(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: np.frombuffer(row, "<u2").astype("<u4").tobytes())

    return wide(ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    length: int = 4096,
    group_rows: int = 16_384,
    doc_id: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece: the columns of ``token_pieces``, ``sequence_id`` and ``offset``, the
    piece's place in its sequence. The tokens themselves only travel if ``with_ids`` asks for them. NULL and empty texts are a single ``end_id``; rows that repeat are
    packed as often. An empty table gives an empty result.
    """
    # Most vocabularies fit 16 bits, which halves what is stored and shuffled on the way.
    short = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16
    cut = token_pieces(docs, tokenizer, end_id, length, doc_id, text, with_ids, "<u2" if short else "<u4").checkpoint()
    groups = max(1, math.ceil(cut.count() / group_rows))
    placed = cut.withColumn("_place", F.monotonically_increasing_id())
    dealt = placed.drop("ids").withColumn("_group", F.pmod(F.xxhash64("_place", "ids_crc32"), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_place")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        return rows.assign(sequence_id=rows["_group"] * (1 << 32) + bins, offset=offsets).drop(columns=["_group"])

    packed = dealt.groupBy("_group").applyInPandas(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, _place long, sequence_id long, offset long"
    )
    if not with_ids:
        return packed.drop("_place")
    joined = packed.join(placed.select("_place", "ids"), "_place").drop("_place")
    return joined.withColumn("ids", widened("ids")) if short else joined
