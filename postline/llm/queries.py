"""Ready-made corpus jobs: each takes (spark, folder of tables) and returns one row per document,
piece or vector of the whole table.

Held-out folds come from a checksum of the document id, so fitting and evaluation never share a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.common import fold, small_batches, table
from postline.llm.digests import digests_of_ids
from postline.llm.embedding_dedup import linked_vectors
from postline.llm.language_id import language, train_languages
from postline.llm.line_dedup import remove_repeated_lines
from postline.llm.line_quality import quality_score, train_quality
from postline.llm.mixing import mixed, text_form
from postline.llm.ngram_join import near_duplicates
from postline.llm.order_minhash import likeness, order_minhash, with_next_text
from postline.llm.packing import pack, tokenized_pieces
from postline.llm.prefix_trie import prefix_trie
from postline.llm.resharding import reshard, rewrite_shards, row_size
from postline.llm.spelling import MIN_COUNT, spelling_variants, word_counts
from postline.llm.substring_dedup import remove_repeated_passages
from postline.llm.toxicity import toxicity_score, train_toxicity

SEQUENCE_TOKENS = 2048
SHARDS = 40


def _graded(documents: DataFrame, folds: int, kept_out: int, score) -> DataFrame:
    return documents.select(
        "doc_id", (fold(F.col("doc_id"), folds) == kept_out).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document (doc_id, held_out, score, predicted), to filter or inspect a corpus.

    The model is fitted on labelled documents outside the held-out fifth.
    """
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return _graded(documents, 5, 0, toxicity_score(F.col("text"), train_toxicity(documents, labels)))


def quality_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document (doc_id, held_out, score, predicted) from its lines.

    The model is fitted on labelled documents outside the held-out third.
    """
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    return _graded(documents, 3, 1, quality_score(F.col("text"), train_quality(documents, labels)))


def language_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document (doc_id, held_out, lang_pred, score) from its words.

    The model is fitted on documents of known language outside the held-out quarter.
    """
    documents = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words that earlier documents have are cut out.

    kept_sha256 is the digest of the words that stay, joined by single spaces.
    """
    done = remove_repeated_passages(table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document (doc_id, n_shingles, component_id)."""
    return near_duplicates(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training mix samples (doc_id, source, lang, topic, tokens, probability, sampled).

    Sources, languages and kinds of text are moved a little towards equal shares of the tokens.
    """
    documents = table(spark, folder, "documents").withColumn("topic", text_form(F.col("text")))
    done = mixed(documents, {name: F.col(name) for name in ("source", "lang", "topic")})
    return done.select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def packed(documents: DataFrame) -> DataFrame:
    """Places of all pieces, with a checksum of their token ids, in sequences of 2048 tokens.

    The vocabulary is the word-end one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(documents, vocabulary, SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the packed training sequences."""
    return packed(table(spark, folder, "documents"))


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents stored by source, moved into 40 shards of equally many rows, as read from the new files."""
    documents = table(spark, folder, "documents")
    names = [r.source for r in documents.where("source is not null").select("source").distinct().collect()]
    old = F.array_position(F.array(*map(F.lit, sorted(names))), F.col("source")) - 1 if names else F.lit(None)
    moved, _ = reshard(documents.select("doc_id", "text", "source"), old, SHARDS)
    # Files by source become files by shard, so every shard is written.
    done = rewrite_shards(moved, set(range(SHARDS)))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return done.select(
        "doc_id",
        row_size(F.col("text")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9; the first vector of a group is kept."""
    done = linked_vectors(table(spark, folder, "embeddings"))
    return done.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how like they are.

    The edit replaces the last half of the text by the start of the next document.
    """
    documents = with_next_text(table(spark, folder, "documents"))
    text, after = (F.coalesce(c, F.lit("")) for c in ("text", "next_text"))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(after, F.lit(1), half))
    prints = documents.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        order_minhash(text).alias("fingerprint"),
        order_minhash(edited).alias("edited_fingerprint"),
        order_minhash(after).alias("_next"),
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )


def trie_with_digests(sequences: DataFrame) -> DataFrame:
    """All nodes of the trie of `sequences` (see `prefix_trie`) with ends_sha256, the digest of the conversations
    that end in the node: their ids, ascending and joined by commas."""
    nodes, members = prefix_trie(sequences)
    ends = digests_of_ids(members, ["node_conv_id", "depth"], "conv_id").withColumnRenamed("node_conv_id", "conv_id")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(ends, ["conv_id", "depth"], "left").select(
        *nodes.columns, F.coalesce("digest", nothing).alias("ends_sha256")
    )


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines that three or more documents have are dropped but for the last.

    kept_sha256 is the digest of the text that stays.
    """
    small_batches(spark)
    done = remove_repeated_lines(table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


REPEATED_LINES_REMOVED_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(line) AS line, unnest(range(len(line))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS line FROM documents)
), keyed AS (
    SELECT doc_id, place, line,
           translate(regexp_replace(regexp_replace(line, '^[\x20\x09-\x0D]+', ''), '[\x20\x09-\x0D]+$', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT keyed.*, coalesce(doc_id <> last, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def spelling_of_words(documents: DataFrame) -> DataFrame:
    """The spelling variants among all words that occur three times or more in `documents`."""
    small_batches(documents.sparkSession)
    return spelling_variants(word_counts(documents).where(F.col("n") >= MIN_COUNT))
