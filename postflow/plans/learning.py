"""Learned models: a category classifier, a profile recommender, tag suggestions and a volume forecast.

The classifier is a Spark ML pipeline (tokenise, hash term counts, inverse document frequency,
multinomial naive Bayes); fitting it is a distributed aggregation of term counts per category, so
it trains on the whole table. The recommender scores poster profiles by the categories and tags
their pins share, learned as weighted feature profiles per poster.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.tags import tag_array
from postflow.functions.timeparts import utc_date
from postflow.operators.rows import with_position
from postflow.plans.common import base_pins, valid
from postflow.schema import NO_POSTER

TEXT_FEATURES = 1 << 18


def pin_text(title: str = "title", description: str = "description", tags: str = "tag_list") -> Column:
    """The text a pin's category is predicted from: title, description and tags only."""
    words = F.concat_ws(" ", F.col(title), F.col(description), F.array_join(tag_array(F.col(tags)), " "))
    return F.coalesce(words, F.lit(""))


def category_pipeline(smoothing: float = 0.1) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def training_rows(base: DataFrame) -> DataFrame:
    return base.select("unique_id", "category", pin_text().alias("text"))


def fit_category_model(rows: DataFrame) -> PipelineModel:
    """Fit the category pipeline on rows of (category, text)."""
    return category_pipeline().fit(rows)


def label_pins(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted category (one of those seen in training) and its probability for every row."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    return named.select(
        "unique_id",
        "predicted_category",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def category_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train on every base pin and label every base pin with a predicted category."""
    rows = training_rows(base_pins(spark, tables, ["category", "title", "description", "tag_list"])).checkpoint()
    return label_pins(fit_category_model(rows), rows)


def poster_features(base: DataFrame) -> DataFrame:
    """Weighted profile features per poster: ``c:<category>`` and ``t:<tag>`` with pin counts."""
    named = base.where((F.col("poster_name") != F.lit(NO_POSTER)) & F.col("poster_name").isNotNull())
    tags = F.transform(F.array_distinct(tag_array(F.col("tag_list"))), lambda t: F.concat(F.lit("t:"), t))
    features = F.array_union(F.array(F.concat(F.lit("c:"), F.col("category"))), tags)
    exploded = named.select("poster_name", F.explode(features).alias("feature"))
    return exploded.groupBy("poster_name", "feature").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def profile_groups(features: DataFrame) -> DataFrame:
    """Per poster: ``profile``, a digest that equal profiles share, the ``norm``, and a ``signature``.

    Bit ``j`` of the signature says on which side of random hyperplane ``j`` the profile lies; the less
    two signatures differ, the smaller the angle between the profiles.
    """
    signs = F.xxhash64("feature")
    side = lambda j: F.sum(F.when(F.getbit(signs, F.lit(j)) == 1, F.col("weight")).otherwise(-F.col("weight"))) > 0
    bits = [F.when(side(j), F.shiftleft(F.lit(1).cast("long"), j)).otherwise(F.lit(0).cast("long")) for j in range(64)]
    return features.groupBy("poster_name").agg(
        F.hex(F.bit_xor(F.xxhash64("feature", "weight"))).alias("profile"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
        reduce(lambda a, b: a.bitwiseOR(b), bits).alias("signature"),
    )


def neighbourhoods(profiles: DataFrame, orders: int, near: int, span: int = 4) -> DataFrame:
    """Deal profiles to groups (``group``, ``profile``, ``block``) in which those with close signatures meet.

    Signatures are sorted in several orders, each of which starts at another bit. Sorted, profiles with a
    long common start stand side by side, however dense their surroundings. Each is to be compared with
    those in its own and the adjoining blocks of ``near`` places. A group holds ``span`` such blocks and the
    one on either side of them, so every block has all it needs in the group ``floor(block / span)``.
    """
    turned = [
        F.struct(
            F.lit(k).alias("turn"),
            F.shiftleft("signature", 64 * k // orders)
            .bitwiseOR(F.shiftrightunsigned("signature", 64 - 64 * k // orders) if k else F.lit(0).cast("long"))
            .alias("bits"),
            F.col("profile"),
        )
        for k in range(orders)
    ]
    placed = with_position(profiles.select("profile", F.explode(F.array(*turned)).alias("_key")), "_key", "_place")
    blocks = placed.select("profile", F.floor(F.col("_place") / near).alias("block"))
    groups = F.array_distinct(F.array(*[F.floor((F.col("block") + i) / span) for i in (-1, 0, 1)]))
    return blocks.select("profile", "block", F.explode(groups).alias("group"))


def _products(features: np.ndarray, weights: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of different sparse rows, and how many features they share. The diagonals mean nothing.

    ``features`` and ``weights`` hold the entries of all rows, one row after the other, and ``sizes`` their lengths.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(features, kind="stable")
    rows, weights = rows[order], weights[order]
    starts = np.flatnonzero(np.r_[True, np.diff(features[order]) != 0]) if len(order) else np.zeros(0, dtype=int)
    counts = np.diff(np.r_[starts, len(order)])
    product, shared = np.zeros((len(sizes), len(sizes))), np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    # Frequent features are multiplied as full columns, a limited number at a time.
    often = np.flatnonzero(counts > max(16, len(sizes) // 32))
    for at in range(0, len(often), 512):
        chosen = often[at : at + 512]
        full = np.zeros((len(sizes), len(chosen)))
        for column, f in enumerate(chosen):
            full[rows[starts[f] : starts[f] + counts[f]], column] = weights[starts[f] : starts[f] + counts[f]]
        product += full @ full.T
        there = (full != 0).astype(np.float32)
        shared += there @ there.T
    # Of the others, all with the same number of rows go together.
    for count in np.unique(counts[(counts > 1) & (counts <= max(16, len(sizes) // 32))]):
        entries = starts[counts == count][:, None] + np.arange(count)
        for i in range(count):
            for j in range(count):
                cells = rows[entries[:, i]] * len(sizes) + rows[entries[:, j]]
                np.add.at(product.reshape(-1), cells, weights[entries[:, i]] * weights[entries[:, j]])
                np.add.at(shared.reshape(-1), cells, np.float32(1))
    return product, shared


def nearest_in_groups(dealt: DataFrame, top: int, span: int = 4) -> DataFrame:
    """The ``top`` most similar profiles in the same or an adjoining block, for every profile of every group.

    ``dealt`` has ``group``, ``block``, ``profile``, ``name`` for ties, and the ``features`` and ``weights``
    of the profile. Returns ``profile``, ``other``, ``score``, ``shared_features``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["name", "block"], ignore_index=True)
        scores, shared = _products(np.concatenate(rows["features"]), np.concatenate(rows["weights"]), rows["features"].map(len).to_numpy())
        block, (profile, codes) = rows["block"].to_numpy(), (rows["profile"].to_numpy(), pd.factorize(rows["profile"])[0])
        own = np.flatnonzero(block // span == rows["group"].iloc[0])
        apart = (np.abs(block[own][:, None] - block) > 1) | (codes[own][:, None] == codes) | (shared[own] == 0)
        ranked = np.where(apart, np.inf, -np.round(scores[own], 12))
        best = np.argsort(ranked, axis=1, kind="stable")[:, : top]
        one, other = np.repeat(own, best.shape[1]), best.reshape(-1)
        found = np.isfinite(np.take_along_axis(ranked, best, axis=1)).reshape(-1)
        one, other = one[found], other[found]
        return pd.DataFrame(
            {"profile": profile[one], "other": profile[other], "score": scores[one, other], "shared_features": shared[one, other].astype(np.int64)}
        )

    return dealt.groupBy("group").applyInPandas(nearest, "profile string, other string, score double, shared_features long")


def recommend_posters(features: DataFrame, top: int = 10, orders: int = 16, reach: float = 6) -> DataFrame:
    """Recommend to every poster the ``top`` profiles most similar to theirs, ties by name.

    Similarity is the exact cosine of the weighted profiles, among candidates found by
    ``neighbourhoods``. Posters with equal profiles are compared as one. The more profiles there are, the
    denser they lie, so the places looked at grow with the cube root of their number, times ``reach``.
    More ``orders`` and a larger ``reach`` find more of the true nearest, at a cost in proportion.
    """
    groups = profile_groups(features).checkpoint()
    by_name = Window.partitionBy("profile").orderBy("poster_name")
    # One more than needed, since nobody is recommended to themselves.
    members = groups.withColumn("_n", F.row_number().over(by_name)).where(F.col("_n") <= top + 1)
    firsts = members.where(F.col("_n") == 1)
    vectors = (
        features.join(firsts, "poster_name")
        .groupBy("profile", F.col("poster_name").alias("name"))
        .agg(F.collect_list(F.struct(F.xxhash64("feature").alias("f"), (F.col("weight") / F.col("norm")).alias("w"))).alias("_v"))
        .select("profile", "name", F.col("_v.f").alias("features"), F.col("_v.w").alias("weights"))
        .checkpoint()
    )
    near = math.ceil(reach * vectors.count() ** (1 / 3))
    dealt = neighbourhoods(firsts, orders, max(near, 1)).join(vectors, "profile")
    # Two profiles can meet in several orders.
    scored = nearest_in_groups(dealt, top + 1).groupBy("profile", "other").agg(F.max("score").alias("score"), F.max("shared_features").alias("shared_features"))
    same = vectors.select("profile", F.size("features").cast("long").alias("shared_features"))
    scored = scored.unionByName(same.select("profile", F.col("profile").alias("other"), F.lit(1.0).alias("score"), "shared_features"))
    named = scored.join(members.select(F.col("profile").alias("other"), F.col("poster_name").alias("name")), "other")
    named = named.withColumn("score", F.round("score", 12))
    best = Window.partitionBy("profile").orderBy(F.desc("score"), F.asc("name"))
    lists = (
        named.withColumn("_n", F.row_number().over(best))
        .where(F.col("_n") <= top + 1)
        .groupBy("profile")
        .agg(F.array_sort(F.collect_list(F.struct("_n", "name", "score", "shared_features"))).alias("_best"))
    )
    for_poster = F.slice(F.filter("_best", lambda r: r["name"] != F.col("poster_name")), 1, top)
    return (
        groups.join(lists, "profile")
        .select("poster_name", F.posexplode(for_poster).alias("_at", "r"))
        .select(
            "poster_name",
            (F.col("_at") + 1).alias("recommendation_rank"),
            F.col("r.name").alias("recommended_poster"),
            "r.score",
            "r.shared_features",
        )
    )


def profile_recommender(spark: SparkSession, tables: str) -> DataFrame:
    """Ten recommended profiles per poster from the categories and tags of their base pins."""
    base = base_pins(spark, tables, ["poster_name", "category", "tag_list"])
    return recommend_posters(poster_features(base).checkpoint())


def learn_tags(tagged: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` tags for pins of every category: ``category`` and ``tags``, best first.

    ``tagged`` has ``category`` and ``tags``. Tags that most pins of the category have come first; a
    category with too few is filled up with the most frequent tags of all. The row with a NULL category
    holds these, for categories never seen.
    """
    uses = tagged.select("category", F.explode(F.array_distinct("tags")).alias("tag"))
    counts = uses.groupBy("category", "tag").agg(F.count(F.lit(1)).alias("pins")).checkpoint()
    best = Window.partitionBy("category").orderBy(F.desc("pins"), F.asc("tag"))
    ranked = counts.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= top)
    own = ranked.groupBy("category").agg(F.array_sort(F.collect_list(F.struct("_n", "tag")))["tag"].alias("own"))
    overall = counts.groupBy("tag").agg(F.sum("pins").alias("pins")).orderBy(F.desc("pins"), F.asc("tag")).limit(top)
    common = overall.agg(F.array_sort(F.collect_list(F.struct((-F.col("pins")).alias("_n"), "tag")))["tag"].alias("own"))
    filled = own.select("category", F.slice(F.array_union("own", common.scalar()), 1, top).alias("tags"))
    return filled.unionByName(common.select(F.lit(None).cast("string").alias("category"), F.col("own").alias("tags")))


def suggest_tags(model: DataFrame, pins: DataFrame) -> DataFrame:
    """The learned tags for each of ``pins`` (unique_id, category), one row per suggestion."""
    common = model.where(F.col("category").isNull()).select("tags").scalar()
    joined = pins.select("unique_id", "category").join(model.where(F.col("category").isNotNull()), "category", "left")
    listed = joined.select("unique_id", F.posexplode(F.coalesce("tags", common)).alias("_at", "tag"))
    return listed.select("unique_id", (F.col("_at") + 1).alias("suggestion_rank"), "tag")


def suggest_missing_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Five suggested tags for every latest pin that has none, learned from the pins that have some."""
    base = base_pins(spark, tables, ["category", "tag_list"])
    pins = base.select("unique_id", "category", tag_array(F.col("tag_list")).alias("tags")).checkpoint()
    return suggest_tags(learn_tags(pins.where(F.size("tags") > 0)).checkpoint(), pins.where(F.size("tags") == 0))


def forecast_volume(daily: DataFrame, ahead: int = 28, window: int = 56) -> DataFrame:
    """Expected posts per category on each of the ``ahead`` days after the last day of ``daily``.

    ``daily`` has ``category``, ``day`` and ``posts``; absent days count as 0. The forecast lies half-way
    between the mean of the last ``window`` days (or of all, if fewer) and that of the same weekday in them.
    """
    last, first = daily.agg(F.max("day")).scalar(), daily.agg(F.min("day")).scalar()
    dated = daily.select("category", "posts", F.date_diff(last, "day").alias("age"))
    recent = F.when(F.col("age") < window, F.col("posts")).otherwise(0)
    # Weekdays are told apart by their distance from the last day, modulo 7.
    weekdays = [F.sum(F.when(F.col("age") % 7 == k, recent).otherwise(0)) for k in range(7)]
    totals = dated.groupBy("category").agg(F.sum(recent).alias("total"), F.array(*weekdays).alias("weekdays"))
    future = totals.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
    days = F.least(F.lit(window), F.date_diff(last, first) + 1)
    same = F.pmod(-F.col("_step"), F.lit(7))
    staged = future.select(
        "category",
        F.date_add(last, F.col("_step")).alias("day"),
        (F.col("total") / days).alias("_mean"),
        F.get("weekdays", same).alias("_posts"),
        F.floor((days - 1 - same + 7) / 7).alias("_times"),
    )
    expected = F.when(F.col("_times") > 0, (F.col("_mean") + F.col("_posts") / F.col("_times")) / 2)
    return staged.select("category", "day", F.coalesce(expected, "_mean").alias("expected_posts"))


def daily_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid messages per category and UTC day, resends included."""
    day = utc_date(F.col("timestamp")).alias("day")
    return valid(spark, tables).groupBy("category", day).agg(F.count(F.lit(1)).alias("posts"))


def forecast_category_volume(spark: SparkSession, tables: str) -> DataFrame:
    """How many pins each category will receive on each of the next 28 days."""
    return forecast_volume(daily_posts(spark, tables).checkpoint())
