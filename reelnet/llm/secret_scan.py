"""Secrets in texts: values assigned to sensitive names, and tokens of known shape.

Three plain patterns give the base findings.  Beyond them a small lexer reads the text as source code
or configuration: it pairs names with the literals assigned to them, follows names that are assigned
other names, and scores each literal by the most sensitive name that receives it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelnet.llm.storage import keep_batches_small
from reelnet.session import read_table

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Names and literals may have any length.  Possessive repeats never go back, so the scan stays linear.
#: One assignment: a name (bare, quoted or dotted), = or : and the start of a value.
_PAIR = re.compile(r"""(?a)(?<![\w.$-])["']?([A-Za-z_$][\w.$-]*+)["']?[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*""")
#: What may stand in a value: a quoted literal, a name, or an unquoted literal up to white space.
_QUOTED = re.compile(r""""((?:[^"\\\n]++|\\.)*+)"|'((?:[^'\\\n]++|\\.)*+)'""")
_NAME = re.compile(r"(?a)\$?\{?([A-Za-z_][\w.]*+)\}?(?=[\s;,)}]|$)")
_BARE = re.compile(r"""[^\s"'`;,(){}\[\]<>]+""")

#: Parts of names that receive secrets, and how surely they do.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "privatekey": 1.0,
    "token": 0.9, "accesskey": 0.9, "credential": 0.9, "credentials": 0.9, "signingkey": 0.9, "encryptionkey": 0.9,
    "auth": 0.7, "bearer": 0.7, "pass": 0.7, "pin": 0.4, "key": 0.4, "salt": 0.4,
}
#: Values that stand for a missing secret.
PLACEHOLDERS = {"changeme", "password", "placeholder", "redacted", "required", "undefined", "your_password", "example"}
LEAST_SCORE = 0.5


def name_score(name: str) -> float:
    """How surely the name receives a secret: by its parts and by neighbouring parts together."""
    parts = [p.lower() for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+", name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0.0)


def literal_score(value: str) -> float:
    """How much the value looks like a secret: length, variety of characters and their kinds."""
    if len(value) < 8 or value.lower() in PLACEHOLDERS or re.search(r"\s|^[$%<{]|^https?://|^(.)\1*$", value):
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, 0.2 * kinds + entropy / 6)


def assigned_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """(start, end, score) of each literal that a sensitive name receives, directly or through others.

    A name keeps the last literal assigned to it before the place where it is read.
    """
    known: dict[str, tuple[int, int]] = {}
    best: dict[tuple[int, int], float] = {}
    for pair in _PAIR.finditer(text):
        name, at = pair[1], pair.end()
        if quoted := _QUOTED.match(text, at):
            span = quoted.span(1 if quoted[1] is not None else 2)
        elif (read := _NAME.match(text, at)) and read[1] in known:
            span = known[read[1]]
        elif bare := _BARE.match(text, at):
            span = bare.span()
        else:
            continue
        known[name] = span
        if sure := name_score(name):
            best[span] = max(best.get(span, 0.0), sure)
    # Each literal is scored once, however many names receive it.
    scored = ((*span, sure * literal_score(text[slice(*span)])) for span, sure in best.items())
    return (found for found in scored if found[2] >= LEAST_SCORE)


def scan(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind as a number, end) of all findings in order; a null text has none."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        base = [(s, e) for s, _, e in found]
        found += [(s, 3, e) for s, e, _ in assigned_literals(text) if not any(a <= s and e <= b for a, b in base)]
    return sorted(found)


def find_secrets(text: Column) -> Column:
    """All findings of a text as an array of kind, start and end, in characters, end exclusive.

    Kinds are ``assign``, ``access`` and ``hex`` for the plain patterns, and ``literal`` for literals
    that the lexer finds and no pattern covers.  Null and empty texts have none.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in scan(t)] for t in texts], dtype=object)

    return spans(text)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every document: counts by pattern, a digest of the plain ones, and all spans."""
    keep_batches_small(spark)
    found = read_table(spark, root, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    join = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("found", lambda x: x["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(join(base), 256).alias("base_sha256"), join("found").alias("spans"))
