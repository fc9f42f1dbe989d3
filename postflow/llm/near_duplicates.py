"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most ``max_bits``.
The fingerprint is cut into ``max_bits // 2 + 1`` segments, so that linked fingerprints agree up to
one bit in at least one segment. Every fingerprint is stored once per segment, and looks up the
values of the Hamming ball of radius one around each of its own segments; a match is verified on
all 64 bits. Because links are symmetric, only flips from 0 to 1 are looked up.

Documents with equal fingerprints are one row in that search, so a group of any number of copies
costs no more than one document. Groups are the connected components of the links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.components import link_components

SEED = 42
_BLOCK = 1 << 16


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text``: each bit is set if most shingle hashes set it.

    A-Z are lower-cased; words are separated by ASCII white space; fewer words than ``shingle``
    form one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), dtype=np.uint64).astype(">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        ones += np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text, shingle: int = 3):
    """Column of SimHash fingerprints of the text column ``text`` (NULL counts as empty)."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, shingle)).astype("int64")

    return of_batch(F.coalesce(text, F.lit("")).cast("binary"))


def hamming_links(prints: DataFrame, column: str = "fingerprint", max_bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits``, each once."""
    segments = max_bits // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    parts = [(low, high - low) for low, high in zip(cuts, cuts[1:])]

    def part(value, i: int):
        low, width = parts[i]
        return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))

    def flips(i: int):
        bits = [1 << b if b < 63 else -(1 << 63) for b in range(parts[i][1])]
        return F.array(*[F.lit(b).cast("long") for b in [0, *bits]])

    value = F.col(column)
    table = [prints.select(value.alias("kept"), F.lit(i).alias("segment"), part(value, i).alias("code")) for i in range(segments)]
    asked = [
        prints.select(value.alias("asked"), F.lit(i).alias("segment"), F.explode(flips(i)).alias("flip"))
        .where(part(F.col("asked"), i).bitwiseAND(F.col("flip")) == 0)
        .select("asked", "segment", part(F.col("asked"), i).bitwiseOR(F.col("flip")).alias("code"), (F.col("flip") == 0).alias("same"))
        for i in range(segments)
    ]
    for i in range(1, segments):
        table[0], asked[0] = table[0].unionAll(table[i]), asked[0].unionAll(asked[i])
    differ = F.col("asked").bitwiseXOR(F.col("kept"))
    # A pair that an earlier segment finds as well is left to that segment.
    first = F.lit(True)
    for i in range(segments - 1):
        first = first & ((F.col("segment") <= i) | (F.bit_count(part(differ, i)) > 1))
    return (
        asked[0]
        .join(table[0], ["segment", "code"])
        .where((F.bit_count(differ) <= max_bits) & (differ != 0) & (~F.col("same") | (F.col("asked") < F.col("kept"))) & first)
        .select(F.least("asked", "kept").alias("a"), F.greatest("asked", "kept").alias("b"))
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id`` (under its own name), ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id in the group. NULL texts count as empty, and all
    texts without words share one group; a NULL id takes part but never names a group of others;
    rows that repeat an id each get a row. An empty table gives an empty result.
    """
    marked = docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    groups = link_components(hamming_links(prints, "fingerprint", max_bits)).join(
        prints.withColumnRenamed("fingerprint", "node"), "node"
    )
    names = groups.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = groups.join(names, "component").select(F.col("node").alias("fingerprint"), "group_id")
    labels = prints.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(labels, "fingerprint").select(
        F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of every near-duplicate group, with all its columns.

    Rows are told apart by their place in the input, so NULL and repeated ids need no care. They are
    stored with it first: another scan of the same files can split them differently.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    groups = near_duplicate_groups(placed, "_place", text, shingle, max_bits)
    kept = groups.where(F.col("_place") == F.col("component_id")).select("_place")
    return placed.join(kept, "_place", "left_semi").drop("_place")
