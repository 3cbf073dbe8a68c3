import pytest

import corpus_pipeline as corpus


def test_stages_keep_clean_documents_and_their_columns(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    before = docs.count()
    for name, stage in corpus.STAGES:
        kept = stage(spark, docs, sf_medium)
        if name != "source mixing":
            assert kept.schema == docs.schema or kept.dtypes == docs.dtypes
            assert kept.count() > 0.7 * docs.count(), name
        docs = corpus.stored(kept, "stage_test")
    rows = docs.select("doc_id", "mix_copies").collect()
    assert 0 < len(rows) <= before and {r.mix_copies for r in rows} <= {1, 2}


def test_decisions_take_effect_on_odd_rows(spark, sf_small):
    # Made-up documents: a copy, a null text, a null id and a made-up secret.
    prose = " ".join(f"Word{i} goes on." if i % 9 == 0 else f"word{i}" for i in range(90))
    rows = [(5, prose), (2, prose), (None, prose + " and more"), (7, None), (8, prose[::-1] + " token=abcdefabcdefabcdef")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus.keep_one_of_near_copies(spark, docs, sf_small).collect()} >= {None, 2, 7, 8}
    assert 5 not in {r.doc_id for r in corpus.keep_one_of_near_copies(spark, docs, sf_small).collect()}
    clean = {r.doc_id: r for r in corpus.redact_secrets(spark, docs, sf_small).collect()}
    assert clean[8].text.endswith("[assign]") and clean[8].n_chars == len(clean[8].text) and clean[2].text == prose and clean[7].text is None
    assert corpus.mix_to_weights(spark, docs, sf_small).count() > 0
    for _, stage in corpus.STAGES:
        assert stage(spark, docs.limit(0), sf_small).count() == 0


@pytest.mark.parametrize("column", ["epochs", "mix_copies"])
def test_extra_columns_with_the_names_used_inside(spark, sf_small, column):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("*", f"'mine' AS {column}")
    assert corpus.mix_to_weights(spark, docs, sf_small).count() > 0
