"""Quality rules: fixed limits on a text's counts, then boosted trees over them.

The trees learn from labelled documents which mixes of counts mark poor text.
They may only lower a score as symbols, repeated lines, repeated passages or
shouting grow, so no document gains from more of them.

Defined results: a null or empty text has no words and fails the base limits.
Ties and repeated rows are judged alike, row by row.  Without labels of both
classes only the base limits decide.  Other columns are never touched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from supplymart.llm.text_stats import FEATURES, labelled_sample, quality_features, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000
NEVER_BETTER = {"symbol_rate", "dup_line_share", "repeat_share", "shout_rate"}

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Trees fitted on at most ``max_rows`` labelled documents."""
    x, y = labelled_sample(docs, labels, "quality", max_rows)
    return fit_boosted_trees(x, y, np.array([-1 if name in NEVER_BETTER else 0 for name in FEATURES]))


def judge(texts: pd.Series, trees: BoostedTrees, min_quality: float = 0.5) -> pd.DataFrame:
    """``VERDICT_SCHEMA`` of each text."""
    stats = text_statistics(texts)
    counts = stats[:, :5].astype(np.int64)
    quality = 1 / (1 + np.exp(-trees.log_odds(quality_features(stats))))
    n_words, n_repeat_words = counts[:, 0], counts[:, 4]
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
    out = pd.DataFrame(counts, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
    return out.assign(base_failed=failed, kept=~failed & (quality >= min_quality), quality=quality)


def quality_verdict(text: str | Column, trees: BoostedTrees, min_quality: float = 0.5) -> Column:
    """The counts, limits and verdict of a text as a struct (``VERDICT_SCHEMA``)."""

    @F.pandas_udf(VERDICT_SCHEMA)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        return judge(texts, trees, min_quality)

    return verdict(text)


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    trees = fit_quality_rules(docs, labels)
    return docs.select("doc_id", quality_verdict("text", trees).alias("verdict")).select("doc_id", "verdict.*")
