import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from supplymart.llm.boosted_trees import fit_boosted_trees
from supplymart.llm.quality_classifier import fit_discriminant, quality_score, run_quality_classifier
from supplymart.llm.quality_rules import fit_quality_rules, judge, quality_verdict, run_quality_rules
from supplymart.llm.text_stats import labelled_sample, quality_features, text_statistics

# Texts made up for the test: nulls, blanks, repeats, accents and odd white space.
ODD_TEXTS = [
    None, "", " \t\n ", "one", "a b c a b c a b", "x\x0by\x0cz\r\nx", "é à b\n\né à b\n \n", "# <b> $5 & %*|",
    "la la la la la", "line one\nline two\nline one\nline one", "퟿ \U0001f600 word", "w " * 4000,
]


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    dup = sum(line in lines[:i] for i, line in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)]


def test_counts_match_their_definition():
    assert text_statistics(ODD_TEXTS)[:, :5].astype(int).tolist() == [brute_counts(t) for t in ODD_TEXTS]


def test_trees_follow_the_constraints_and_learn():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(12 * x[:, 1]) + 0.1 * rng.normal(size=4000) > 0.5).astype(float)
    trees = fit_boosted_trees(x, y, np.array([1, 0, -1]))
    assert ((trees.log_odds(x) > 0) == y).mean() > 0.9
    grid = np.linspace(0, 1, 50)
    for row in x[:40]:
        line = np.repeat(row[None], 50, axis=0)
        line[:, 0] = grid
        assert (np.diff(trees.log_odds(line)) >= -1e-12).all()
        line = np.repeat(row[None], 50, axis=0)
        line[:, 2] = grid
        assert (np.diff(trees.log_odds(line)) <= 1e-12).all()


def test_rules_without_labels_apply_the_limits_only(spark):
    docs = spark.createDataFrame([(1, "w " * 60), (2, None), (3, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    trees = fit_quality_rules(docs, labels)
    kept = {r.doc_id: r.v.kept for r in docs.select("doc_id", quality_verdict("text", trees).alias("v")).collect()}
    assert kept == {1: False, 2: False, 3: True}
    assert len(judge(pd.Series([], dtype=object), trees)) == 0


def test_discriminant_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (2, None)], "doc_id long, text string")
    for labels, expected in (([], 0.5), ([(1, 1), (2, 1)], 0.99)):
        frame = spark.createDataFrame(labels, "doc_id long, quality int")
        model = fit_discriminant(*labelled_sample(docs, frame, "quality", 10))
        scores = [r[0] for r in docs.select(quality_score("text", model)).collect()]
        assert scores == pytest.approx([expected] * 3, abs=0.01)


def test_discriminant_density_is_the_normal_one():
    rng = np.random.default_rng(2)
    features = quality_features(text_statistics([" ".join(rng.choice(["a", "bb", "C.", "d!"], rng.integers(5, 90))) for _ in range(300)]))
    labels = (features[:, 0] > np.median(features[:, 0])).astype(float)
    model = fit_discriminant(features, labels)
    x = (np.sqrt(np.maximum(features, 0)) - model.centre) / model.scale
    expected = []
    for k in (0, 1):
        cov = np.linalg.inv(model.inverse_factors[k].T @ model.inverse_factors[k])
        d = x - model.means[k]
        expected.append(np.log((labels == k).mean()) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d))
    assert np.allclose(model.log_odds(features), expected[1] - expected[0], rtol=1e-6, atol=1e-6)


def test_held_out_accuracy(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet").where("quality in (0, 1)")
    rows = run_quality_classifier(spark, sf_medium).join(labels, "doc_id").where("held_out").select("quality", "predicted").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.93
    rules = run_quality_rules(spark, sf_medium).join(labels, "doc_id").where("not base_failed").select(labels.quality.alias("label"), "kept").collect()
    assert np.mean([r.label == r.kept for r in rules]) > 0.95
