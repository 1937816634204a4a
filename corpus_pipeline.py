"""From raw documents to packed training sequences, in stages that each write their result.

1. toxicity: documents that the sentence model finds toxic go.
2. near duplicates: of every group of near copies the document with the smallest doc_id stays.
3. repeated passages: passages of 50 words or more that an earlier document has are cut out; documents of
   which nothing is left go.
4. source mix: documents are sampled so that sources, languages and kinds of text move towards equal shares.
5. packing: what is left is tokenized and packed into sequences of 2048 tokens.

Null and empty texts pass all stages (packing gives them their end token), and an empty table gives an empty result.
Rows that repeat a doc_id share one decision in stages 2 and 3; the other stages judge each row by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.common import small_batches, stored, table
from postline.llm.mixing import mixed, text_form
from postline.llm.ngram_join import near_duplicates
from postline.llm.queries import packed
from postline.llm.substring_dedup import remove_repeated_passages
from postline.llm.toxicity import toxicity_score, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    model = train_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    done = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    margins = {"source": F.col("source"), "lang": F.col("lang"), "form": text_form(F.col("text"))}
    return mixed(docs, margins).where("sampled").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in `sf_dir`: doc_id, piece, start, length, sequence_id, offset."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
