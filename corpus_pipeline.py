"""Prepares a document corpus for training: filter, deduplicate, mask, mix and pack.

``STAGES`` lists the steps; each takes (spark, docs, tables_dir) and returns a DataFrame. ``run``
applies them in turn, writing each result as Parquet and reading it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import near_duplicates, packing, personal_data, queries, source_mix, toxicity
from postflow.sinks.files import run_folder
from postflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_length(personal_data.mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sample the sources to their target weights; documents can repeat, and are taken whole."""
    quality = queries.quality_weights(read_table(spark, tables, "labels"))
    return with_length(source_mix.mixed(docs, weights=(5, 2, 1), total_share=1.5, most=2, quality=quality))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens; ``ids`` holds the tokens of every piece."""
    return packing.pack_documents(docs, queries.tokenizer_json(), end_id=2, length=4096, with_ids=True)


def with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; intermediate tables stay in the shared folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
