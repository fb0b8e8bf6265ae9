import os

from pyspark.sql import functions as F

from ledgerline.llm.language_id import UNDETERMINED, learn, predict_language, with_language

from .texts import ODD_TEXTS, documents

LABELLED = [
    ("the house stands by the river and the window is open", "en"),
    ("das Haus steht am Fluss und das Fenster ist offen", "de"),
    ("la maison est au bord de la rivière et la fenêtre est ouverte", "fr"),
]


def test_held_out_documents_are_recognised(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).filter("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict_language(docs.filter(held_out), learn(docs.filter(~held_out)))
    judged = found.filter(F.col("lang_pred") != UNDETERMINED).join(docs.select("doc_id", "lang"), "doc_id")
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_are_undetermined(spark):
    code = learn(spark.createDataFrame(LABELLED, "text string, lang string"))
    texts = [*ODD_TEXTS, "12 34 --", "und das Haus", "et la maison"]
    rows = {r["doc_id"]: r for r in predict_language(documents(spark, texts), code).collect()}
    for k, text in enumerate(texts):
        assert (rows[k]["lang_pred"] == UNDETERMINED) == (not any(c.isalpha() for c in text or ""))
        assert 0 <= rows[k]["score"] <= 1
    assert (rows[len(texts) - 2]["lang_pred"], rows[len(texts) - 1]["lang_pred"]) == ("de", "fr")


def test_nothing_to_learn_from_and_one_language(spark):
    assert learn(spark.createDataFrame([(None, "en"), ("text", None)], "text string, lang string")) is None
    docs = documents(spark, ["some text", None])
    assert {r["lang_pred"] for r in predict_language(docs, None).collect()} == {UNDETERMINED}
    one = learn(spark.createDataFrame(LABELLED[:1], "text string, lang string"))
    assert {r["lang_pred"] for r in predict_language(docs, one).collect()} == {"en", UNDETERMINED}
    assert with_language(docs, one).columns == [*docs.columns, "language"]
    assert predict_language(documents(spark, []), one).count() == 0
