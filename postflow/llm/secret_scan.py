"""Secrets in texts: fixed shapes, and literals that a program or configuration assigns to a telling name.

Access keys, long hexadecimal strings and ``password = ...`` have a shape that can be stated. Other
secrets look like any string; what gives them away is the name they end up under. So assignments are
read from the text, in the ways in which source code, shells, JSON, YAML, INI and XML write them, as pairs of a name and
what is assigned. Constants are followed: in ``k = "..."`` and later ``connect(secret=k)``
the literal is the secret, however far apart the two are. A literal scores by the names it reaches and
by its own look.

Reading is linear in the length of a text. Texts are read in batches by Python workers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of fixed shape, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")
NAMED = "named"
SPANS = "array<struct<kind:string,start:int,end:int,name:string,score:double>>"

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Words at the end of a name that say that its value is a secret.
_SECRET_WORDS = frozenset("password passwd passphrase passcode pass pwd pw secret token credential credentials apikey".split())
#: What makes a key a secret one, as in ``signing_key``.
_KEY_WORDS = frozenset("api access private secret signing encryption master auth session".split())
#: Last words of names that only speak of a secret, as in ``password_length``.
_ABOUT = frozenset("length len count size name id url uri file path type ttl expiry expires limit limits hint policy field label prompt error".split())
#: Texts that stand where a secret will be filled in.
_FILLER = re.compile(r"[x*.\-_#?]+|<.*>|\$.*|%.*|\{.*\}|(?:your|my|the|some)\b.*|change.?me|example|none|null|nil|true|false|undefined|todo", re.IGNORECASE)

_NAME = r"[A-Za-z_$][\w$-]*+(?:\.[\w$-]++)*+"
_HEAD = re.compile(
    rf"""(?<![\w$.-])(?P<name>{_NAME})["'`]?\]?[ \t]*+        # name, "name", table["name"]
         (?::[ \t]*+[A-Za-z_][\w.]*+(?:\[[^\]\n]*+\])?[ \t]*+(?==))?  # : type
         (?P<sign>:=|=>|\+=|=(?![=~])|:(?![:/]))[ \t]*+
       | --(?P<flag>[A-Za-z][\w-]*+)[ \t]++(?!-)                # --name value
       | <(?P<tag>[A-Za-z_][\w:.-]*+)>(?=[^<>\n]++</)           # <name>value</name>
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""[A-Za-z]{0,2}+(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`)
      | (?P<bare>\$\{[\w.]++\}|[^\s"'`,;(){}\[\]<>]++)(?P<call>\()?""",
    re.VERBOSE,
)
_AND = re.compile(r"[ \t]*+(?:[+&][ \t]*+|(?=[\"'`]))")
_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def shaped_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of fixed shape; an assigned text needs eight characters."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@lru_cache(maxsize=100_000)
def name_weight(name: str) -> float:
    """How surely a name holds a secret, from 0 to 1."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if not words or words[-1] in _ABOUT:
        return 0.0
    if words[-1] in _SECRET_WORDS or (words[-1] == "key" and not _KEY_WORDS.isdisjoint(words[:-1])):
        return 1.0
    return 0.0 if _SECRET_WORDS.isdisjoint(words) else 0.7


def literal_weight(literal: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1; unquoted words need a digit among their letters."""
    if len(literal) < 6 or _FILLER.fullmatch(literal):
        return 0.0
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    if " " in literal:
        return 0.75 if quoted else 0.0
    return 1.0 if mixed else 0.8 if quoted else 0.3


class _Value:
    """What a name holds: literals as (start, end, weight), and other values it was made from."""

    __slots__ = ("literals", "parts", "reached")

    def __init__(self):
        self.literals, self.parts, self.reached = [], [], 0.0


def named_literals(text: str, least: float = 0.5) -> list[tuple[int, int, str, float]]:
    """Literals that reach a telling name: (start, end, name, score), in order, scores of at least ``least``."""
    held: dict[str, _Value] = {}
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for head in _HEAD.finditer(text):
        name, value, at = head[head.lastgroup if head.lastgroup != "sign" else "name"], _Value(), head.end()
        key = name.rpartition(".")[2]
        if head["sign"] == "+=" and key in held:
            value.parts.append(held[key])
        while term := _TERM.match(text, at):
            kind = "bare" if term["bare"] is not None else term.lastgroup
            known = held.get(term[kind].strip("${}").rpartition(".")[2]) if kind == "bare" or term[kind].startswith("$") else None
            if known:
                value.parts.append(known)
            elif not term["call"] and (weight := literal_weight(term[kind], kind != "bare")):
                value.literals.append((*term.span(kind), weight))
            more = _AND.match(text, term.end()) if not term["call"] else None
            if not more:
                break
            at = more.end()
        held[key] = value
        weight, open_values = name_weight(name), [value]
        while weight and open_values:
            value = open_values.pop()
            if value.reached < weight:
                value.reached = weight
                open_values += value.parts
                for start, end, own in value.literals:
                    best[start, end] = max(best.get((start, end), (0.0, "")), (weight * own, name))
    return [(*span, name, score) for span, (score, name) in sorted(best.items()) if score >= least]


def secret_spans(text: str) -> list[dict]:
    """All secrets of a text: fixed shapes, and named literals that touch none of them."""
    shaped = shaped_spans(text)
    # Joined into stretches that do not overlap, so that one look tells whether a literal is free.
    stretches: list[list[int]] = []
    for start, end, _ in shaped:
        if stretches and start < stretches[-1][1]:
            stretches[-1][1] = max(stretches[-1][1], end)
        else:
            stretches.append([start, end])
    ends = [end for _, end in stretches]
    spans = [(start, KINDS.index(kind), end, kind, None, 1.0) for start, end, kind in shaped]
    for start, end, name, score in named_literals(text):
        after = bisect_left(ends, start + 1)
        if after == len(ends) or end <= stretches[after][0]:
            spans.append((start, len(KINDS), end, NAMED, name, score))
    return [{"kind": kind, "start": start, "end": end, "name": name, "score": score} for start, _, end, kind, name, score in sorted(spans, key=lambda s: s[:3])]


def find_secrets(text: Column) -> Column:
    """Secrets of a text column: an array of (kind, start, end, name, score) by start, then kind.

    Positions count characters, ``end`` is exclusive. ``name`` is what a literal of kind ``named`` was
    assigned to. NULL and empty texts have none.
    """

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(secret_spans)

    return scan(F.coalesce(text, F.lit("")))
