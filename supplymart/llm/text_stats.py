"""Counts over one text, shared by the quality rules and the quality classifier.

A word is a run of characters other than space and the control characters
tab to carriage return.  A null text has no words, lines or characters.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_shouts", "n_stops",
)
FEATURES = (
    "log_words", "word_length", "symbol_rate", "dup_line_share", "repeat_share",
    "distinct_share", "capital_share", "digit_share", "shout_rate", "stop_rate", "line_words",
)


def repeated_window_words(word_ids: np.ndarray, n_distinct: int, width: int = 3) -> int:
    """Words that lie in some ``width``-word window found at least twice."""
    n = len(word_ids) - width + 1
    if n < 2:
        return 0
    codes, span = word_ids[:n], n_distinct
    for shift in range(1, width):
        if span > 2**31:  # the next product could leave 64 bits: number the codes anew
            codes = np.unique(codes, return_inverse=True)[1]
            span = n
        codes = codes * n_distinct + word_ids[shift : shift + n]
        span *= n_distinct
    _, group, counts = np.unique(codes, return_inverse=True, return_counts=True)
    repeated = counts[group] > 1
    covered = np.zeros(len(word_ids), dtype=bool)
    for shift in range(width):
        covered[shift : shift + n] |= repeated
    return int(covered.sum())


def text_statistics(texts: Iterable[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    rows = []
    for text in texts:
        if text is None:
            text = ""
        data = text.encode("utf-8", "surrogatepass")
        by_byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
        count = lambda chars: int(by_byte[[ord(c) for c in chars]].sum())
        words = data.split()
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        rows.append((
            len(words),
            len(text) - count(BLANKS),
            count(SYMBOLS),
            len(lines) - len(set(lines)),
            repeated_window_words(ids, len(numbers)),
            len(lines),
            len(numbers),
            int(by_byte[ord("A") : ord("Z") + 1].sum()),
            int(by_byte[ord("0") : ord("9") + 1].sum()),
            count("!"),
            count(".?"),
        ))
    return np.array(rows, dtype=np.float64).reshape(len(rows), len(STATISTICS))


def quality_features(stats: np.ndarray) -> np.ndarray:
    """``FEATURES`` of each row of ``text_statistics``: sizes on a log scale, the rest as rates."""
    words, chars, symbols, dup_lines, repeats, lines, distinct, capitals, digits, shouts, stops = stats.T
    per_word, per_char, per_line = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack((
        np.log1p(words), chars / per_word, symbols / per_word, dup_lines / per_line, repeats / per_word,
        distinct / per_word, capitals / per_char, digits / per_char, shouts / per_word, stops / per_word,
        np.log1p(words / per_line),
    ))


def statistics_column(text: str | Column) -> Column:
    """The statistics of a text as an array of doubles, in the order of ``STATISTICS``."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_statistics(texts)), index=texts.index, dtype=object)

    return measure(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` labelled documents.

    The rows with the smallest hashed ids are taken, so reruns agree.  Only
    ids, labels and counts reach the driver, never texts.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    )
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id")
        .select("_id", "_label", statistics_column("_text").alias("_stats"))
        .collect()
    )
    rows.sort(key=lambda r: (r["_id"], r["_label"], r["_stats"]))
    stats = np.array([r["_stats"] for r in rows], dtype=np.float64).reshape(len(rows), len(STATISTICS))
    return quality_features(stats), np.array([r["_label"] for r in rows])
