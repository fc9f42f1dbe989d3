"""The corpus queries against plain Python versions of what they compute, on small and odd tables."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from postflow.llm import queries
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="module")
def documents(spark, folder) -> list:
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(row) for row in df.collect())


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, folder, documents):
    prints = [simhash(d.text) for d in documents]
    parent = list(range(len(documents)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                parent[root(i)] = root(j)
    smallest = {}
    for i, d in enumerate(documents):
        smallest[root(i)] = min(smallest.get(root(i), math.inf), math.inf if d.doc_id is None else d.doc_id)
    want = collections.Counter((d.doc_id, f"{p:016x}", smallest[root(i)]) for i, (d, p) in enumerate(zip(documents, prints)))
    assert rows_of(queries.near_duplicate_documents(spark, folder).select("doc_id", "fingerprint", "component_id")) == want


def test_nearest_vectors_have_exact_scores_and_high_recall(spark, folder):
    vectors = {}
    for row in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        v = None if row.embedding is None or None in row.embedding else np.array(row.embedding, dtype=float)
        if v is not None and len(v) and np.isfinite(v).all() and v.any():
            vectors[row.vec_id] = v
    got = collections.defaultdict(list)
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    asked = [i for i in vectors if i % 50 == 0]
    assert set(got) == set(asked)
    hits = total = 0
    for q in asked:
        scores = {
            i: float(v @ vectors[q] / np.linalg.norm(v) / np.linalg.norm(vectors[q]))
            for i, v in vectors.items()
            if i != q and len(v) == len(vectors[q])
        }
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert [rank for rank, _, _ in got[q]] == list(range(1, len(best) + 1))
        assert all(abs(scores[i] - s) < 1e-12 for _, i, s in got[q])
        hits += len(set(best) & {i for _, i, _ in got[q]})
        total += len(best)
    assert hits >= 0.9 * total


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal_data(text: str) -> dict[str, list[tuple[int, int]]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if good(m)] for kind, (pattern, good) in checks.items()}


#: Made up for the test: texts that are hard to cut into spans.
ODD_TEXTS = [
    "a@b.c_x@d.e f@g..h i@j.k. l@m.n-o.p.",
    "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.4 9.9.9",
    "4111 1111 1111 1111 4111-1111-1111-1111  4111111111111111x 1  2 41111111111111111111111",
    "+1 (017) 555-7713 +44.20.7946.0958. ++12345678901 +1 2",
    "é@ü.de naïve.user@exämple.com 😀 who@where.org 1.1.1.1",
    "a." * 3000 + "b@" + "c." * 3000 + "d" + " 1" * 5000 + " " + "7" * 20000,
]


def test_personal_data_spans(spark, folder, documents):
    texts = [(d.doc_id, d.text) for d in documents]
    got = {}
    for r in queries.personal_data_spans(spark, folder).collect():
        got.setdefault(r.doc_id, []).append(r)
    for doc_id, text in texts:
        found = personal_data(text or "")
        spans = [f"{kind}:{a}:{b}" for kind, own in found.items() for a, b in own]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        row = next(r for r in got[doc_id] if r.base_sha256 == digest)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(len, found.values()))
        assert row.spans.split(",")[: len(spans)] == spans or not spans


def test_odd_texts_give_the_spans_of_the_plain_patterns(spark):
    from postflow.llm.personal_data import base_spans

    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "id int, text string")
    for row in df.select("id", *[v.alias(k) for k, v in base_spans(df.text).items()]).collect():
        want = personal_data(ODD_TEXTS[row.id])
        assert {k: [(s.start, s.end) for s in row[k]] for k in want} == want


def test_spaced_phones_teach_the_wording_before_them(spark):
    # Made-up numbers: most are international and written with spaces, one is not.
    texts = [f"call tel +49 30 12345{i:02}" for i in range(20)] + ["call tel 0301234567", "page 0301234567"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in queries.personal_data.mask_personal_data(df).collect()}
    assert masked[0] == "call tel <phone>" and masked[20] == "call tel <identifier>"


def test_page_rules(spark, folder):
    def judge(url):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [
            (len(h + p), h + p, v) for h, p, v in queries.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        return host, path, rule, verdict

    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    want = collections.Counter((p.page_id, *judge(p.url)) for p in pages)
    assert rows_of(queries.judged_pages(spark, folder)) == want


def test_licence_phrases(spark, folder, documents):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    want = collections.Counter()
    for d in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        places = [
            (i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        want[d.doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places}))] += 1
    got = queries.licensed_documents(spark, folder)
    assert rows_of(got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got.collect())


def test_mix_meets_its_targets(spark, folder, documents):
    sizes = collections.Counter()
    for d in documents:
        sizes[d.source] += len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_sources, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if share * weight[s] >= 2 * sizes[s]}
        target.update({s: 2.0 * sizes[s] for s in full} or {s: share * weight[s] for s in open_sources})
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    source = {d.doc_id: d.source for d in documents}
    taken = collections.Counter()
    rows = queries.mixed_sources(spark, folder).collect()
    assert len(rows) == len(documents)
    for r in rows:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and math.isclose(r.target, target[name], rel_tol=1e-9, abs_tol=1e-6)
        assert 0 <= r.taken <= 2 * r["size"]
        taken[name] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert rows_of(queries.mixed_sources(spark, folder)) == collections.Counter(map(tuple, rows))


def test_packing_holds_every_token_once(spark, folder, documents):
    tokenizer = Tokenizer.from_str(queries.tokenizer_json())
    want = collections.Counter()
    for d in documents:
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.update((d.doc_id, i, zlib.crc32(ids[i : i + 4096].tobytes()), len(ids)) for i in range(0, len(ids), 4096))
    rows = queries.packed_documents(spark, folder).collect()
    assert collections.Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in rows) == want
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    filled = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
        filled.append(at)
    assert len(filled) <= math.ceil(sum(filled) / 4096) * 1.02 + 1


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.toxic_documents(spark, folder).collect() if r.held_out and r.doc_id in truth]
    toxic = [r.predicted for r in rows if truth[r.doc_id] == 1]
    clean = [r.predicted for r in rows if truth[r.doc_id] == 0]
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.02
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in queries.document_languages(spark, folder).collect() if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) > 0.95


def test_classifiers_run_on_odd_tables(spark, folder, documents):
    assert queries.toxic_documents(spark, folder).where("score between 0 and 1").count() == len(documents)
    for r in queries.document_languages(spark, folder).collect():
        assert 0 <= r.score <= 1 and r.lang_pred
