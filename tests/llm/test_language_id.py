"""Languages with few or only long documents. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from postline.llm.language_id import language, train_languages


def test_rare_language_of_long_documents_is_learned(spark):
    draw = random.Random(7)

    def text(letters, words):
        return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))

    rows = [(k, text("abcdefghij", 20), "aa") for k in range(1500)]
    rows += [(k, "12 " + text("pqrstuvwxy", 2000), "zz") for k in range(2000, 2004)]
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = given.select("lang", language(F.col("text"), train_languages(given)).alias("found"))
    assert found.where("found.lang != lang").count() == 0


def test_no_known_language(spark):
    given = spark.createDataFrame([(1, "some words", None), (2, None, "aa")], "doc_id long, text string, lang string")
    found = given.select(language(F.col("text"), train_languages(given)).alias("found")).select("found.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0)] * 2
