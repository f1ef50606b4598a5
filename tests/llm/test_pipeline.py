import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_stage_keeps_what_it_should(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, tables)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert found.dtypes == docs.dtypes
        found.write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        counts.append(docs.count())
    before, languages, unlike, clean, masked, _ = counts
    assert before >= languages > 0.9 * before
    assert languages > unlike > 0.7 * languages
    assert unlike > clean > 0.8 * unlike
    assert masked == clean == docs.select("doc_id").distinct().count()


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "some text", None), (2, "12 345 !!", None), (3, None, None), (4, "12\n\u00e9", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_masking_keeps_columns_of_any_name(spark):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "password = hunter2222", "x", "y", 3)], "doc_id long, text string, secrets string, row string, n_chars long")
    assert tuple(corpus_pipeline.mask_secrets(spark, docs, "").first()) == (1, "[secret]", "x", "y", 8)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables_pass(spark, sf01, stage):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, sf01).isEmpty()
