"""Guessing the language of posts stored without one, learned from posts that have one.

Features are the post's words and its character trigrams, hashed into a fixed-width count vector;
a multinomial naive Bayes model is fitted with Spark ML (one distributed aggregation per label),
so training and scoring scale with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.functions.text import UNKNOWN, WHITE_SPACE, word_count

FEATURE_BITS = 16
TOKENS = "concat(_words, _trigrams)"
SMOOTHING = 0.1


def _sql_text(chars: str) -> str:
    # A SQL string literal body holding exactly these characters.
    return "".join(f"\\u{ord(c):04x}" for c in chars)


def is_unknown_language(language: str = "language") -> Column:
    c = F.col(language)
    return c.isNull() | (c == "") | (c == UNKNOWN)


def _featurizer() -> Pipeline:
    spaces = " " * len(WHITE_SPACE)
    tokens = SQLTransformer(
        statement=(
            f"SELECT *, filter(split(translate(text, '{_sql_text(WHITE_SPACE)}', '{spaces}'), ' '), w -> w != '') AS _words, "
            "split(text, '') AS _chars FROM __THIS__"
        )
    )
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    merged = SQLTransformer(statement=f"SELECT *, {TOKENS} AS _tokens FROM __THIS__")
    hashed = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=1 << FEATURE_BITS)
    return Pipeline(stages=[tokens, trigrams, merged, hashed])


@dataclass
class LanguageGuess:
    features: PipelineModel
    labels: StringIndexerModel
    model: NaiveBayesModel
    holdout_accuracy: float

    def score(self, posts: DataFrame) -> DataFrame:
        """Posts with `guess` (a label seen in training) and `confidence` (its probability)."""
        return self.predict(self.features.transform(posts))

    def predict(self, featurized: DataFrame) -> DataFrame:
        scored = self.model.transform(featurized)
        named = IndexToString(inputCol="prediction", outputCol="guess", labels=self.labels.labels).transform(scored)
        return named.withColumn("confidence", F.array_max(vector_to_array("probability")).cast("double"))

    def guess(self, posts: DataFrame) -> DataFrame:
        return self.score(posts).select("id", "guess", "confidence")


def known_posts(tweets: DataFrame) -> DataFrame:
    """Posts with at least one word and a stored language."""
    return tweets.where(F.col("text").isNotNull() & (word_count("text") >= 1) & ~is_unknown_language())


def train_language_guess(tweets: DataFrame, holdout_modulus: int = 10) -> LanguageGuess:
    """Fit on known posts whose id is not a multiple of `holdout_modulus`; measure accuracy on the
    held-out rest. The known posts are featurized once and kept (memory, then disk) while the
    label index, the model and the held-out score are computed from them."""
    features = _featurizer().fit(tweets.limit(0))
    known = known_posts(tweets).select("id", "text", "language")
    held = F.pmod(F.col("id"), F.lit(holdout_modulus)) == 0
    featurized = features.transform(known.withColumn("_held", held)).select("id", "language", "_held", "_features")
    featurized = featurized.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = featurized.where(~F.col("_held"))
        labels = StringIndexer(inputCol="language", outputCol="_label").fit(train)
        model = NaiveBayes(
            featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=SMOOTHING
        ).fit(labels.transform(train))
        fitted = LanguageGuess(features, labels, model, 0.0)
        scored = fitted.predict(featurized.where(F.col("_held")))
        row = scored.agg(F.avg((F.col("guess") == F.col("language")).cast("double")).alias("acc")).first()
        fitted.holdout_accuracy = float(row["acc"] or 0.0)
    finally:
        featurized.unpersist()
    return fitted


def language_guess(tweets: DataFrame) -> tuple[DataFrame, float]:
    """Guesses for posts with text whose language is null, empty or 'Unknown', and the held-out
    accuracy of the model that made them."""
    fitted = train_language_guess(tweets)
    unknown = tweets.where(F.col("text").isNotNull() & is_unknown_language()).select("id", "text", "language")
    return fitted.guess(unknown), fitted.holdout_accuracy


def holdout_report(tweets: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Per stored language: held-out known posts, how many the model labels correctly, and the
    accuracy; shows which languages the guesser confuses."""
    fitted = train_language_guess(tweets, holdout_modulus)
    known = known_posts(tweets).select("id", "text", "language")
    held = known.where(F.pmod(F.col("id"), F.lit(holdout_modulus)) == 0)
    scored = fitted.score(held)
    correct = (F.col("guess") == F.col("language")).cast("long")
    report = scored.groupBy("language").agg(F.count(F.lit(1)).alias("held_out"), F.sum(correct).alias("correct"))
    return report.withColumn("accuracy", (F.col("correct") / F.col("held_out")).cast("double"))
