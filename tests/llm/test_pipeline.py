"""The stages from documents to sequences on odd rows. All texts, labels and addresses are made up for the tests."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row_id string, toxic string, `a.b` string"


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory) -> str:
    """A folder whose labels mark every third document as toxic."""
    folder = str(tmp_path_factory.mktemp("labelled"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def documents(spark):
    """Every third of 300 documents says "bogus"; then come a very long text, a null, an empty one and a repeated row."""
    plain = [(i, f"number {i} " + " ".join(f"w{i * k % 97}" for k in range(12)) + (" bogus" if i % 3 == 0 else "")) for i in range(300)]
    odd = [(300, "long " * 200_000), (301, None), (302, ""), (303, "write to jo@example.org"), (303, "write to jo@example.org"), (None, "no id")]
    return spark.createDataFrame([(i, text, None, "s", len(text or ""), "r", "t", "dot") for i, text in plain + odd], SCHEMA)


def test_stages_keep_clean_documents_and_their_columns(spark, labelled):
    docs = documents(spark)
    clean = corpus_pipeline.drop_toxic(spark, docs, labelled)
    assert clean.columns == docs.columns
    assert clean.filter("text LIKE '%bogus'").count() == 0 and clean.count() == docs.count() - 100
    redacted = corpus_pipeline.redact_personal_data(spark, clean, labelled)
    assert redacted.columns == docs.columns and redacted.count() == clean.count()
    assert [(r.text, r.n_chars) for r in redacted.filter("doc_id = 303").collect()] == [("write to [EMAIL]", 16)] * 2
    packed = corpus_pipeline.pack(spark, redacted, labelled)
    assert packed.filter("piece = 0").count() == clean.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, labelled, stage):
    assert stage(spark, documents(spark).limit(0), labelled).count() == 0
