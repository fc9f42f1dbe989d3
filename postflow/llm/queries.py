"""The corpus operators applied to the tables of a folder, each a function of (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import (
    centroids,
    language,
    license_scan,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    secret_scan,
    source_mix,
    toxicity,
    url_rules,
)
from postflow.sources.tables import read_table

#: Host, path, verdict.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
TOKENIZER = "word_bpe_49k.json"


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def tokenizer_json(name: str = TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in at most 3 bits."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables, "documents"), shingle=3, max_bits=3)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.joined(F.col("base")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.joined(F.col("spans")).alias("spans"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, tables, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The site rule that decides on each page's address, and its verdict."""
    rules = spark.createDataFrame(list(SITE_RULES), "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.find_templates(read_table(spark, tables, "documents"))
    base = F.filter("places", lambda p: p["exact"])
    starts = F.transform(base, lambda p: p["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: good documents weigh 1, poor ones a quarter."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") == 1, 1.0).otherwise(0.25).alias("weight"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of 1.5 times the corpus, with sources weighed 5, 2, 1 in turn, takes of each document."""
    return source_mix.mix_plan(
        read_table(spark, tables, "documents"), (5, 2, 1), total_share=1.5, most=2, quality=quality_weights(read_table(spark, tables, "labels"))
    ).drop("place")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = language.train_language(docs.where(~held_out()))
    best = docs.select("doc_id", held_out().alias("held_out"), language.predict_language(F.col("text"), model).alias("best"))
    return best.select("doc_id", "held_out", F.col("best.language").alias("lang_pred"), F.col("best.score").alias("score"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_json(), end_id=2, length=4096)


def secret_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of those of fixed shape, and all spans."""
    found = read_table(spark, tables, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != secret_scan.NAMED)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS]
    digest = F.sha2(personal_data.joined(base).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.joined(F.col("spans")).alias("spans"))


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Forty clusters of the vectors with 64 components, with their inertia and a digest of each centroid."""
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = centroids.cluster_vectors(read_table(spark, tables, "embeddings"), "embedding", order, clusters=40, rounds=5, size=64)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids)]
    rows = found.rows.checkpoint()
    spread = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per cluster.
    named = spread.crossJoin(F.broadcast(total)).join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return rows.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
