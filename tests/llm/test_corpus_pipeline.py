"""Every stage of the pipeline and a whole run over documents that are made up for the tests, the password too."""

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, language string, component_id string"
WORDS = {
    "en": "the house stands by river and window is open while people walk through green fields with their dogs every morning".split(),
    "de": "das haus steht am fluss und fenster ist offen während leute durch grüne felder mit ihren hunden jeden morgen gehen".split(),
}
QUESTION = "which of these seven ancient rivers flows past nine walled cities before it finally reaches the shallow northern sea"


def prose(seed, lang="en", n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", None if t is None else len(t), "x", "y") for i, t, lang in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="ledgerline-corpus-")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts(df):
    return sorted(r["text"] or "" for r in df.collect())


def test_language_stage_drops_texts_in_no_learned_language(spark, folder):
    known = [(k, prose(k, lang), lang) for k, lang in enumerate(["en", "de"] * 40)]
    clean = [(100, prose(500), None), (None, prose(501, "de"), None), (None, prose(501, "de"), None)]
    foreign = "Ulkona sataa vettä eikä kukaan jaksa lähteä kävelylle järven ympäri vaikka koirat kyllä haluaisivat päästä juoksemaan " * 4
    bad = [(101, foreign, None), (102, None, "en"), (103, "", None), (104, "12 -- 34", None)]
    kept = pipeline.identify_language(spark, table(spark, known + clean + bad), folder)
    assert texts(kept) == sorted(t for _, t, _ in known + clean)
    assert kept.columns == table(spark, []).columns


def test_language_stage_without_labels_keeps_every_text_with_letters(spark, folder):
    rows = [(1, "some text", None), (2, "12 -- 34", None), (3, None, None), (4, None, "en")]
    assert texts(pipeline.identify_language(spark, table(spark, rows), folder)) == ["some text"]


def test_one_of_each_group_of_copies_stays_whatever_its_id(spark, folder):
    groups = [prose(1), prose(2), prose(3), ""]
    ids = [5, 5, None, None, 7]
    rows = [(i, text, "en") for text in groups for i in ids] + [(8, None, None), (5, prose(4), "en")]
    assert texts(pipeline.drop_near_duplicates(spark, table(spark, rows), folder)) == sorted([*groups, prose(4)])


def test_leaks_go_and_rows_that_share_their_id_stay(spark, folder):
    rows = [(1, f"{prose(1)} {QUESTION} {prose(2)}", "en"), (1, prose(3), "en"), (None, QUESTION, "en"), (None, prose(4), None), (2, None, None), (3, "", None)]
    assert texts(pipeline.drop_benchmark_leaks(spark, table(spark, rows), folder)) == sorted(["", "", prose(3), prose(4)])


def test_secrets_are_masked_and_all_rows_stay(spark, folder):
    rows = [(1, "password = hunter2hunter2 end", "en"), (1, None, None), (None, "", None)]
    kept = pipeline.redact_secrets(spark, table(spark, rows), folder).collect()
    assert len(kept) == 3 and not any("hunter2" in (r["text"] or "") for r in kept)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in kept)


def test_whole_run(spark, folder):
    known = [(k, prose(k, lang), lang) for k, lang in enumerate(["en", "de"] * 20)]
    odd = [(1, None, None), (1, "", None), (None, "12 34", None), (None, known[3][1], None), (7, f"{prose(70)} {QUESTION}", "en")]
    table(spark, known + odd).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder).collect()
    assert sorted({r["doc_id"] for r in packed} - {None}) == list(range(40))
    assert len(packed) == 40


def test_empty_table(spark, folder):
    empty = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
