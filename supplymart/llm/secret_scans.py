"""Secret scans: strong patterns, and weak candidates confirmed by their other parts.

A credential often has several parts: an access identifier, a secret and an
endpoint.  Strong patterns are reported wherever they stand.  Weak candidates
(short assigned values, bare 40-character keys, user names, service addresses)
are joined by position within a scope, a block of text without blank lines,
and reported only when the complementary parts lie near them.

Spans count code points and their end is exclusive.  Defined results: a null
or empty text has no spans; repeated rows are scanned alike; no other column
is read.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Span = tuple[int, int, str]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # a run of hexadecimal digits is taken whole, so shorter runs just fail
STRONG_KINDS = ("assign", "access", "hex")

USER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.IGNORECASE | re.ASCII)
TEMPORARY_ID = re.compile(r"\b(?:ASIA|AROA|AIDA)[A-Z0-9]{12,}\b", re.ASCII)
BARE_KEY = re.compile(r"(?<![\w+/-])(?=[\w+/]*[a-z])(?=[\w+/]*[A-Z])(?=[\w+/]*[0-9])[A-Za-z0-9+/]{40}(?![\w+/=-])", re.ASCII)
ENDPOINT = re.compile(r"\b(?:https?|jdbc:\w+|s3|ftp|amqp|redis|postgres(?:ql)?)://[^\s\"'<>]+", re.ASCII)
BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
WEAK_KINDS = ("user", "short_secret", "bare_key", "endpoint")
REACH = 300  # code points between parts of one credential
KIND_ORDER = {kind: i for i, kind in enumerate(STRONG_KINDS + WEAK_KINDS)}


def strong_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the strong patterns, and assigned values too short to count alone."""
    found, short = [], []
    for m in ASSIGN.finditer(text):
        long_enough = len(m[2]) >= 12
        (found if long_enough else short).append((m.start(), m.end(), "assign" if long_enough else "short_secret"))
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found, short


def near(span: Span, starts: list[int], scope_of) -> bool:
    """Whether a part in the same scope starts within reach; ``starts`` is sorted."""
    scope = scope_of(span[0])
    at = bisect_left(starts, span[0])
    return any(0 <= i < len(starts) and abs(starts[i] - span[0]) <= REACH and scope_of(starts[i]) == scope for i in (at - 1, at))


def linked_spans(text: str, strong: list[Span], short: list[Span]) -> list[Span]:
    """Weak candidates whose complementary parts lie near them."""
    users = [(m.start(), m.end(), "user") for p in (USER, TEMPORARY_ID) for m in p.finditer(text)]
    ids = sorted(s for s, _, kind in [*users, *strong] if kind in ("user", "access"))
    if not ids:
        return []
    bare = [(m.start(), m.end(), "bare_key") for m in BARE_KEY.finditer(text)]
    secrets = sorted(s for s, _, kind in [*short, *bare, *strong] if kind != "access")
    if not secrets:
        return []
    breaks = [m.end() for m in BLANK_LINE.finditer(text)]
    scope_of = lambda position: bisect_left(breaks, position + 1)
    endpoints = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    weak = [s for s in users if near(s, secrets, scope_of)]
    weak += [s for s in [*short, *bare] if near(s, ids, scope_of)]
    weak += [s for s in endpoints if near(s, ids, scope_of) and near(s, secrets, scope_of)]
    taken, last, free = sorted((a, b) for a, b, _ in strong), 0, []
    for span in sorted(weak):
        while last < len(taken) and taken[last][1] <= span[0]:
            last += 1
        if last == len(taken) or taken[last][0] >= span[1]:
            free.append(span)
    return free


def secret_spans(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind; kinds may overlap each other."""
    if not text:
        return []
    strong, short = strong_spans(text)
    return sorted([*strong, *linked_spans(text, strong, short)], key=lambda s: (s[0], KIND_ORDER[s[2]], s[1]))


def spans_column(text: str | Column) -> Column:
    """The spans of a text as an array of ``(kind, start, end)``."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(t)] for t in texts], index=texts.index, dtype=object)

    return scan(text)


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in secret_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def redacted(text: str | Column) -> Column:
    """A text column without its secrets; texts that hold none stay as they are."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return clean(text)


def digest_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def run_secret_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in map(secret_spans, texts):
            strong = [s for s in spans if s[2] in STRONG_KINDS]
            counts = [sum(s[2] == kind for s in strong) for kind in STRONG_KINDS]
            rows.append((*counts, hashlib.sha256(digest_spans(strong).encode()).hexdigest(), digest_spans(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", report("text").alias("found")).select("doc_id", "found.*")
