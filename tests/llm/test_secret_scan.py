"""Secrets in texts: fixed shapes against a plain scan, and literals found by the names they reach."""

from __future__ import annotations

import hashlib
import os
import re
import time

import pytest

from postflow.llm import queries, secret_scan
from tests.conftest import data_dir

# All credentials here are made up for the test.
KEY, OTHER = "Zx81-qwerty-77", "m0re-Than-0ne"


def plain_scan(text: str) -> dict[str, list[tuple[int, int]]]:
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?:[Pp][Aa][Ss][Ss][Ww][Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])|(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        "assign": [m.span() for m in re.finditer(assign, text) if len(m[2]) >= 8],
        "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }


ODD_TEXTS = [
    "",
    "PASSWORD = 'short' password:token:abcdefgh12 Token=\"abcdefgh\" api_key  :  x.y-z=/+_1",
    "AKIAAKIAAKIAAKIA1 AKIA123 xAKIA0123456789ABz",
    "😀é token = " + "0123456789abcdef" * 3 + "ſecret=abcdefghij Key toKen=abcdefghij",
    "password" * 2000 + " " * 5000 + "= " + "a" * 50_000,
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fixed_shapes_match_a_plain_scan(spark, folder):
    tables = os.path.join(data_dir(), folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    for row in queries.secret_documents(spark, tables).collect():
        base = plain_scan(texts[row.doc_id])
        assert [row.n_assign, row.n_access, row.n_hex] == [len(base[k]) for k in secret_scan.KINDS]
        spans = sorted((start, i, end, kind) for i, (kind, found) in enumerate(base.items()) for start, end in found)
        text = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("named")] == [s for s in text.split(",") if s]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_fixed_shapes_in_odd_texts(text):
    want = sorted((start, end, kind) for kind, found in plain_scan(text).items() for start, end in found)
    assert sorted(secret_scan.shaped_spans(text)) == want


@pytest.mark.parametrize(
    "text",
    [
        f'db_pass = "{KEY}"',
        f"export DB_PWD={KEY}",
        f'{{"user": "ada", "dbPassphrase": "{KEY}"}}',
        f"config['signing_key'] = '{KEY}'",
        f"smtp.credential: {KEY}\n",
        f"<passphrase>{KEY}</passphrase>",
        f"client --db-pwd {KEY} --verbose",
        f'db_pwd: str = "{KEY}"',
        f'k = "{KEY}"\nlater = k\nconnect(user="ada", db_pwd=later)',
        f'K="{KEY}"\nlogin --pwd "${{K}}"',
        f'class Settings:\n    START = "{KEY}"\n\nopen_box(passphrase=Settings.START + "-x")',
        f'part = "ab"\npart += "{KEY}"\nbox.pwd = part',
    ],
)
def test_literals_that_reach_a_telling_name(text):
    assert [text[s:e] for s, e, _, _ in secret_scan.named_literals(text)] == [KEY]


@pytest.mark.parametrize(
    "text",
    [
        f'title = "{KEY}"',
        'pwd_length = "12345678a"',
        'db_pwd = "<your password>"',
        'db_pwd = os.getenv("DB_PWD_1")',
        "Passphrase: please choose a long one.",
        "db_pwd == 'abc12345'",
        'k = "abc12345"\nk = read()\nlogin(db_pwd=k)',
        "see http://pwd.example.org/a1b2c3d4",
    ],
)
def test_other_literals_are_left_alone(text):
    assert secret_scan.named_literals(text) == []


def test_spans_keep_clear_of_fixed_shapes_and_null_has_none(spark):
    text = f'😀 token = "{KEY}"; k = "{OTHER}"; open(db_pwd=k)'
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string")
    found = {r.id: r.s for r in rows.select("id", secret_scan.find_secrets(rows.text).alias("s")).collect()}
    assert found[2] == found[3] == []
    assert [(s.kind, text[s.start : s.end], s.name) for s in found[1]] == [("assign", f'token = "{KEY}', None), ("named", OTHER, "db_pwd")]


def test_long_texts_take_time_in_proportion():
    def seconds(lines: int) -> float:
        text = 'a = "abcd1234"\n' + "a = a + 'efgh5678'\nsend(pwd=a)\n" * lines + "word " * lines
        start = time.perf_counter()
        assert len(secret_scan.secret_spans(text)) == lines + 1
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 20 * max(seconds(4_000), 0.01)
