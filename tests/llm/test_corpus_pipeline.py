"""The pipeline's stages and the corpus operators on small, odd and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postflow.llm import language, license_scan, minhash, near_duplicates, nearest, packing, personal_data, queries, source_mix, toxicity, url_rules

#: Names that the operators use for columns of their own.
EXTRA = ("id", "place", "row", "size", "spans", "base", "words", "label", "score", "key", "rate", "target", "component_id", "code")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up documents: clean, toxic, repeated, NULL, empty and very long ones, and their labels."""
    clean = ["the quiet river runs past the old mill near town number " + " ".join(f"w{i * j}" for j in range(40)) for i in range(40)]
    toxic = [f"you are such an idiot and everybody knows it says writer {' '.join(f'v{i * j}' for j in range(40))}" for i in range(12)]
    texts = [*clean, *toxic, clean[0], clean[0], None, "", " \n", "x" * 50_000, "mail me: someone@example.org or call +1 (017) 555-7713 now"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], (None, None, None, None, None)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 2), int(40 <= i < 52)) for i in range(52)] + [(3, None, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_takes_effect(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    texts = {name: [r.text for r in rows] for name, rows in seen.items() if name != "packing"}
    assert not any("idiot" in (t or "") for t in texts["toxicity"]) and sum("river" in (t or "") for t in texts["toxicity"]) == 43
    assert len([t for t in texts["near duplicates"] if t and "river" in t]) == 40
    assert sum(not (t or "").strip() for t in texts["near duplicates"]) == 1
    assert "mail me: <email> or call <phone> now" in texts["personal data"]
    assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["source mix"]}


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_operators_take_extra_columns_and_empty_tables(spark, folder, tmp_path, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.lit("extra") for c in EXTRA})
    docs.where(F.lit(rows == "odd")).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    n = docs.count()
    assert near_duplicates.near_duplicate_groups(docs).count() == n
    assert near_duplicates.drop_near_duplicates(docs).count() <= n
    assert personal_data.find_personal_data(docs).count() == n
    assert personal_data.mask_personal_data(docs).columns == docs.columns
    assert license_scan.find_templates(docs).count() == n
    assert source_mix.mix_plan(docs, quality=queries.quality_weights(labels)).count() == n
    assert source_mix.mixed(docs).columns == docs.columns
    assert minhash.with_minhash(docs, "text", "print").select("print").count() == n
    assert (packing.pack_documents(docs, queries.tokenizer_json()).count() >= n) and n >= 0
    toxic = toxicity.train_toxicity(docs, labels)
    assert docs.select(toxicity.toxicity_score(F.col("text"), toxic).alias("p")).where("p between 0 and 1").count() == n
    assert docs.select(language.predict_language(F.col("text"), language.train_language(docs)).alias("p")).count() == n


def test_vectors_and_addresses_without_use(spark):
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [1.0]), (8, [1e30, 1e30])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = [(r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in nearest.nearest_neighbours(df, df.where("vec_id in (0, 3, 7)")).collect()]
    assert sorted(got) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 8, 0.707106781)]
    assert nearest.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    rules = spark.createDataFrame([("a.b", "/", "block"), ("x.a.b", "/p", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = [None, "", "no scheme", "http://a.b/", "http://X.A.b/p?q", "http://x.a.b/q", "http://xa.b/", "http://a.b"]
    pages = spark.createDataFrame([(u, "extra") for u in urls], "url string, rule string")
    assert {r.url: r.rule for r in url_rules.judge_urls(pages, rules).collect()} == dict(zip(urls, [None, None, None, "a.b/", "x.a.b/p", "a.b/", None, None]))
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_rows_keep_their_identity_when_files_are_split_anew(spark, tmp_path):
    # Made-up documents: every other one is a copy of the one before, and each has an address of its own.
    texts = [" ".join(f"w{i // 2 * 1000 + j}" for j in range(30)) + f" u{i // 2}@example.org" for i in range(400)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    path = f"{tmp_path}/documents.parquet"
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(16).write.parquet(path)
    docs = spark.read.parquet(path)
    results = {
        "kept": near_duplicates.drop_near_duplicates(docs),
        "masked": personal_data.mask_personal_data(docs),
        "mixed": source_mix.mixed(docs, total_share=1.0, weights=(1,), most=1),
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = {name: df.collect() for name, df in results.items()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.text for r in got["kept"]) == sorted(set(texts))
    assert {r.doc_id: r.text for r in got["masked"]} == {i: t.rsplit(" ", 1)[0] + " <email>" for i, t in enumerate(texts)}
    assert sorted((r.doc_id, r.text) for r in got["mixed"]) == list(enumerate(texts))


def test_mix_takes_documents_whole(spark):
    # Made-up documents of 100 words; the target is two and a half of them.
    texts = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(5)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = [r.text for r in source_mix.mixed(docs, weights=(1,), total_share=0.5, most=1).collect()]
    assert len(got) in (2, 3) and set(got) <= set(texts)


def test_tokens_travel_in_16_bits(spark):
    docs = spark.createDataFrame([(0, "one two three")], "doc_id long, text string")
    narrow, wide = (packing.token_pieces(docs, queries.tokenizer_json(), 2, 4096, with_ids=True, ids_as=kind) for kind in ("<u2", "<u4"))
    assert len(narrow.first().ids) == 2 * narrow.first().length and len(wide.first().ids) == 4 * wide.first().length
    assert narrow.select(packing.widened("ids")).first()[0] == wide.first().ids


def test_packed_pieces_hold_their_tokens(spark):
    import zlib

    import numpy as np
    from tokenizers import Tokenizer

    texts = ["one two three " * 3000, "short", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, queries.tokenizer_json(), with_ids=True).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_str(queries.tokenizer_json())
    for doc, text in enumerate(texts):
        own = [np.frombuffer(r.ids, dtype="<u4") for r in rows if r.doc_id == doc]
        assert np.concatenate(own).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
