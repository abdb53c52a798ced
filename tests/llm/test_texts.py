"""Language and toxicity: held-out accuracy on the sample tables, and defined results for odd rows."""

import random
from string import ascii_lowercase

import pytest
from helpers import documents
from pyspark.sql import functions as F

from tickloom.llm import language, toxicity


def made_up_words(seed):
    """Three words of random letters, made up for the test."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(ascii_lowercase, k=8)) for _ in range(3))


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return {name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels")}


def test_languages_of_unseen_texts(tables):
    docs = tables["documents"].withColumn("unseen", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.filter("not unseen"))
    found = language.predict_languages(docs.filter("unseen"), model).join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_a_mixed_text_gets_the_language_with_the_larger_share(spark):
    rows = [(i, "der die das und nicht ist " * 5, "de") for i in range(6)]
    rows += [(i, "the that with and this from " * 5, "en") for i in range(6)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = [(1, "the that with and this from " * 30 + "der die das und nicht ist " * 10),
             (2, "the that with and this from " * 10 + "der die das und nicht ist " * 30)]
    found = {r["doc_id"]: r for r in language.predict_languages(
        spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()}
    assert (found[1]["lang_pred"], found[2]["lang_pred"]) == ("en", "de")
    assert 0.6 < found[1]["score"] < 0.9


def test_languages_of_odd_rows(spark, tables):
    model = language.train(tables["documents"])
    docs = documents(spark)
    found = language.predict_languages(docs, model).collect()
    assert len(found) == docs.count()
    unknown = sorted(r["doc_id"] or 0 for r in found if r["lang_pred"] == "und")
    assert unknown == [0, 2, 3, 4, 12]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language.keep_identified(docs, model).count() == len(found) - 5
    untaught = language.train(docs)
    assert {r["lang_pred"] for r in language.predict_languages(docs, untaught).collect()} == {"und"}
    assert language.predict_languages(docs.limit(0), model).count() == 0


def test_languages_with_few_labelled_texts_are_learned(spark):
    rows = [(i, "the that with and this from " * 5, "en") for i in range(9)]
    rows += [(9, "der die das und nicht ist " * 5, "de")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "nicht das und die"), (2, "this and that")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(asked, model).collect()}
    assert found == {1: "de", 2: "en"}


def test_more_than_256_languages_are_learned(spark):
    # Made-up languages, each with three words of its own.
    words = [made_up_words(i) for i in range(300)]
    docs = spark.createDataFrame([(i, f"{text} " * 4, f"l{i}") for i, text in enumerate(words)],
                                 "doc_id long, text string, lang string")
    found = language.predict_languages(docs, language.train(docs)).collect()
    assert [r["lang_pred"] for r in found if r["lang_pred"] != f"l{r['doc_id']}"] == []


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = documents(spark)
    kept = language.keep_identified(docs, language.train(docs))
    assert kept.count() == docs.filter(r"text rlike '\\p{L}'").count() > 0


def test_texts_of_unknown_languages_are_dropped(spark, tables):
    docs = tables["documents"]
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~unseen))
    clean = docs.filter(unseen)
    assert language.keep_identified(clean, model).count() == clean.count()
    noise = [(i, " ".join(made_up_words(50 * i + j) for j in range(20))) for i in range(40)]
    assert language.keep_identified(spark.createDataFrame(noise, "doc_id long, text string"), model).count() == 0
    without_german = language.train(docs.filter("lang != 'de'"))
    german = docs.filter("lang = 'de' and n_chars > 500")
    assert language.keep_identified(german, without_german).count() < 0.1 * german.count()


def test_toxicity_of_unseen_texts(spark, data_dir):
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(docs.filter(~unseen), labels.filter(~unseen))
    found = toxicity.score_toxicity(docs.filter(unseen), model).join(labels, "doc_id").toPandas()
    toxic, clean = (found[found["toxic"] == x]["score"].to_numpy() for x in (1, 0))
    assert (toxic >= 0.5).mean() > 0.85
    assert (clean >= 0.5).mean() < 0.02


def test_toxicity_of_odd_rows(spark, tables):
    model = toxicity.train(tables["documents"], tables["labels"])
    docs = documents(spark)
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] < 0.5 for r in scores)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    unlabelled = toxicity.train(docs, tables["labels"].limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {0.0}
