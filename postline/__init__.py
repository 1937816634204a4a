"""postline: batch and streaming analytics over short text posts, built on Spark.

The library ingests posts from landed CSV records and live-feed messages, captures new table rows
incrementally to a topic as Avro, keeps running counts by language, counts the words of each post,
exchanges keyed JSON-envelope and Avro records, maintains latest-value tables through idempotent
upserts, and answers leaderboard and dashboard queries. The same DataFrame transforms serve batch
jobs and Structured Streaming queries.

Layout:
  functions/  column expressions (normalization, word counts, time text, Avro, JSON envelopes)
  sources/    table, topic-log and landing readers, and the versioned keyed-table sink
  operators/  DataFrame -> DataFrame transforms (aggregates, ranks, upserts, capture, ingest)
  streaming/  Structured Streaming jobs built from the same operators
  plans/      ready-made jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"
