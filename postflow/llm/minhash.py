"""Document fingerprints by one-permutation MinHash.

All shingles of a text are hashed once; the top bits of a hash choose its bin, and every bin keeps
its smallest hash. An empty bin borrows from a filled one, chosen by a hash of the two bins that is
the same for all texts (optimal densification). Of every bin, the low ``BITS`` bits are stored. The
share of equal bins then estimates the Jaccard similarity of the shingle sets, after taking out the
share that agrees by chance.

Everything is a Spark expression over arrays; nothing is exploded or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8
WORDS = 5

_LOW = (1 << BITS) - 1


def _bin(value: Column) -> Column:
    """Bins 0 to BINS - 1, in the order of the signed hashes."""
    return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2


def with_minhash(df: DataFrame, text: str, alias: str) -> DataFrame:
    """Add ``alias``: the stored bits of each bin (array of BINS integers) of column ``text``.

    Shingles are five words in lower case; fewer words form one shingle. Texts without words, and
    NULL, have an empty array. Equal texts have equal fingerprints.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+", -1), "")
    staged = df.withColumn("_codes", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_codes") - WORDS, F.lit(0))
    shingles = F.when(
        F.size("_codes") > 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_codes", i + j) for j in range(WORDS)])),
    ).otherwise(F.array().cast("array<bigint>"))
    staged = staged.withColumn("_sorted", F.sort_array(shingles))
    # The smallest hash of a bin is the first of its run.
    first = lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_sorted", i - 1)))
    staged = staged.withColumn("_least", F.filter("_sorted", first))
    own = F.map_from_arrays(F.transform("_least", _bin), F.col("_least"))
    staged = staged.withColumn("_own", own)

    def borrowed(b: Column) -> Column:
        """The low bits of the filled bin that ranks first for bin ``b``, carried in the rank's own low bits."""
        ranks = F.transform("_least", lambda h: F.xxhash64(b, _bin(h)).bitwiseAND(F.lit(~_LOW)).bitwiseOR(h.bitwiseAND(F.lit(_LOW))))
        return F.array_min(ranks)

    packed = F.when(
        (F.size("_own") > 0) & (F.size("_least") > 0),
        F.transform(
            F.sequence(F.lit(0), F.lit(BINS - 1)),
            lambda b: F.coalesce(F.try_element_at("_own", b), borrowed(b)).bitwiseAND(F.lit(_LOW)).cast("int"),
        ),
    ).otherwise(F.array().cast("array<int>"))
    return staged.withColumn(alias, packed).drop("_codes", "_sorted", "_least", "_own")


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprints, 0 to 1; two texts without words are alike."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + x)
    chance = 1 / (1 << BITS)
    estimate = F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0).otherwise(estimate)


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal text, two digits a bin."""
    return F.array_join(F.transform(packed, lambda x: F.lower(F.lpad(F.hex(x), BITS // 4, "0"))), "")
