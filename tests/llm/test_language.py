from pyspark.sql import functions as F

from wardlink.llm.language import identify_documents, letter_trigrams, predict, train

WORDS = {"en": "the house and this weather with which they", "de": "das haus und dieses wetter mit welchem sie", "fr": "la maison et ce temps avec lequel ils", "eo": "la domo kaj tiu vetero kun kiu ili"}


def test_held_out_documents_are_identified(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "n_chars")
    found = identify_documents(spark, sf01).join(truth, "doc_id").where("held_out and n_chars > 200").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_odd_texts_and_languages(spark):
    rows = [(i, " ".join(w.split()[i % 5 :] * 3), lang, "x") for i in range(40) for lang, w in WORDS.items()]
    rows += [(900, None, "en", "x"), (901, "", "de", "x"), (902, "12 345 !!", "de", "x"), (903, "the weather", None, "x"), (None, "the house", "en", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = train(table)
    found = {(r.doc_id, r.lang): r.p for r in table.select("doc_id", "lang", predict(model, F.col("text")).alias("p")).collect()}
    assert [found[k].lang_pred for k in ((900, "en"), (901, "de"), (902, "de"))] == ["und"] * 3
    assert found[903, None].lang_pred == "en"
    assert all(found[3, lang].lang_pred == lang for lang in WORDS)


def test_without_labelled_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert train(none).predict("some text") == ("und", 0.0)
    one = train(spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string"))
    assert one.predict("other text") == ("en", 1.0)


def test_marks_of_any_script_are_no_letters():
    assert letter_trigrams("\U0001f600\U0001f389 \u3001\u3002\uff01", 2048) is None
    assert letter_trigrams("\u6f22\u5b57\u3002", 2048) is not None
