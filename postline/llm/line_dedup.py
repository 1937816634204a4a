"""Removal of lines that many documents repeat, such as menus, licences and footers.

Lines are compared by a 64-bit hash of their key: the line without white space at both ends, A-Z lower-cased.
An index of keys is kept as sorted runs in levels. Each batch of documents is reduced to one row for every key
and anti-joined with the runs, as keys that are known to be repeated need no more counting; what is left
becomes a run of its own. Once a level holds `FANOUT` runs they are compacted into one run of the next level, so
the runs stay few. Runs are stored in sorted hash buckets: only the batch is shuffled, never the index.

A repeated line stays in one document of the first batch that had it, the one with the largest doc_id.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from postline.llm import hashing
from postline.llm.common import stored
from postline.session import default_parallelism, fresh_dir
from postline.sources.versioned import AppendLog

MIN_DOCUMENTS = 3
MIN_LENGTH = 20
FANOUT = 3
BATCHES = 4
# Keys that more than one in so many lines has are joined by broadcast; there cannot be more of them than this.
HOT_KEYS = 50_000
_RUN = "line BIGINT, n BIGINT, last BIGINT, batch BIGINT"
_RUNS = StructType(
    [
        StructField("run", StringType()),
        StructField("level", IntegerType()),
        StructField("buckets", IntegerType()),
        StructField("replaces", ArrayType(StringType())),
    ]
)


class LineIndex:
    """The index of line keys in one folder, which later jobs can open again and add to.

    Each run has a row for every key: line, n (documents), last (the document it stays in) and batch (the first
    that had it). One job at a time may add to an index.
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.path, self.min_documents = spark, path, min_documents
        self.log = AppendLog(spark, f"{path}/_runs", _RUNS)
        rows = self.log.read().collect()
        replaced = {name for row in rows for name in row.replaces}
        self.runs = {row.run: row.level for row in rows if row.run not in replaced}
        self.batches = sum(row.level == 0 for row in rows)
        self.buckets = rows[0].buckets if rows else default_parallelism(spark)
        for run in self.runs:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {run} ({_RUN}) USING parquet "
                f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS LOCATION '{path}/{run}'"
            )

    def _store(self, rows: DataFrame, level: int, replaces: list[str]) -> None:
        run = f"line_run_{uuid.uuid4().hex}"
        rows = rows.select("line", "n", "last", "batch").repartition(self.buckets, "line")
        rows.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.path}/{run}").saveAsTable(run)
        self.log.append_row(run, level, self.buckets, replaces)
        self.runs = {name: at for name, at in self.runs.items() if name not in replaces} | {run: level}

    def _merged(self, runs: list[str]) -> DataFrame:
        # Read as plain files: Spark takes a union of bucketed tables to be partitioned by key, which it is not.
        both = self.spark.read.schema(_RUN).parquet(*(f"{self.path}/{run}" for run in runs))
        return both.groupBy("line").agg(
            F.sum("n").alias("n"), F.min_by("last", "batch").alias("last"), F.min("batch").alias("batch")
        )

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (line, doc_id), one row for each document with the line."""
        own = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
        for run in self.runs:
            known = self.spark.table(run).where(F.col("n") >= self.min_documents)
            own = own.join(known.select("line"), "line", "left_anti")
        self._store(own.withColumn("batch", F.lit(self.batches).cast("long")), 0, [])
        self.batches += 1
        level = 0
        while len(full := [run for run, at in self.runs.items() if at == level]) >= FANOUT:
            self._store(self._merged(full), level + 1, full)
            level += 1

    def repeated(self) -> DataFrame:
        """(line, n, last) of the keys that at least `min_documents` documents have."""
        return self._merged(list(self.runs)).where(F.col("n") >= self.min_documents)


def _keys(data: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begins, ends, hashes) of all lines of a block of texts; lines with a shorter key have hash 0."""
    ends = np.flatnonzero(data == 10)
    begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    words, word_ends = hashing.word_bounds(data)
    first, after = np.searchsorted(words, begins), np.searchsorted(words, ends)
    points = np.zeros(len(data) + 1, dtype=np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    filled = np.flatnonzero(after > first)
    left, right = words[first[filled]], word_ends[after[filled] - 1]
    long = points[right] - points[left] >= min_length
    hashes = np.zeros(len(ends), dtype=np.uint64)
    hashes[filled[long]] = hashing.span_hashes(data, left[long], right[long])
    return begins, ends, hashes


def document_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(line, doc_id): the distinct keys of every document's lines, of at least `min_length` characters."""

    def lines(batches):
        for batch in batches:
            rows = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
            for ids, data, bounds in hashing.text_blocks(*rows, hashing.LOWER_ASCII):
                begins, _, keys = _keys(data, min_length)
                document = np.searchsorted(bounds, begins, side="right") - 1
                document, keys = document[keys != 0], keys[keys != 0]
                order = np.lexsort((keys, document))
                document, keys = document[order], keys[order]
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (keys[1:] != keys[:-1]) | (document[1:] != document[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new].view(np.int64)), pa.array(np.array(ids, dtype=np.int64)[document[new]])],
                    names=["line", "doc_id"],
                )

    texts = documents.where("doc_id is not null and text is not null")
    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(lines, "line long, doc_id long")


def _surplus(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """(doc_id, lines): the keys whose lines a document loses."""
    rows = lines.count()
    hot = repeated.where(F.col("n") * HOT_KEYS > rows).select("line", F.col("last").alias("_hot"))
    marked = lines.join(F.broadcast(hot), "line", "left")
    others = marked.where("_hot is null").join(repeated.select("line", "last"), "line").where("doc_id != last")
    lost = marked.where("doc_id != _hot").select("doc_id", "line").union(others.select("doc_id", "line"))
    return lost.groupBy("doc_id").agg(F.collect_list("line").alias("_lines"))


def remove_repeated_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH, batches: int = BATCHES
) -> DataFrame:
    """`documents` without their repeated lines, plus n_lines (before) and n_dropped.

    A key of at least `min_length` characters that at least `min_documents` documents have loses all its lines but
    those of the largest doc_id. The documents go through the index in `batches` ranges of doc_id, the largest
    first. A text without lines left becomes empty; an empty text has one empty line; a null text stays null and
    counts the same. Rows with a null doc_id are kept whole; rows that repeat a doc_id count as documents of their
    own, which keep or lose a line together. Columns named n_lines or n_dropped are replaced.
    """
    spark = documents.sparkSession
    lines = stored(document_lines(documents, min_length), "document-lines")
    shares = [k / batches for k in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 1000)).first()[0] or []
    index = LineIndex(spark, fresh_dir(spark, "line-index"), min_documents)
    above = None
    for bound in [*sorted(set(bounds), reverse=True), None]:
        batch = lines if bound is None else lines.where(F.col("doc_id") > bound)
        index.add(batch if above is None else batch.where(F.col("doc_id") <= above))
        above = bound
    surplus = _surplus(lines, stored(index.repeated(), "repeated-lines"))

    @F.arrow_udf("text binary, n_lines long, n_dropped long")
    def without(texts: pa.Array, lost: pa.Array) -> pa.Array:
        out = []
        for text, keys in zip(texts, lost):
            text = text.as_py()
            if not keys.is_valid:
                out.append((text, (text or b"").count(b"\n") + 1, 0))
                continue
            data = np.frombuffer(text.translate(hashing.LOWER_ASCII) + b"\n", dtype=np.uint8)
            begins, ends, found = _keys(data, min_length)
            kept = ~np.isin(found, keys.values.to_numpy().view(np.uint64))
            parts = [text[a:b] for a, b in zip(begins[kept].tolist(), ends[kept].tolist())]
            out.append((b"\n".join(parts), len(kept), int((~kept).sum())))
        columns = list(zip(*out)) or [(), (), ()]
        kinds = (pa.binary(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["text", "n_lines", "n_dropped"]
        )

    others = [F.col(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    done = documents.join(surplus, "doc_id", "left").withColumn("_left", without(F.col("text").cast("binary"), F.col("_lines")))
    return done.withColumn("text", F.col("_left.text").cast("string")).select(*others, "_left.n_lines", "_left.n_dropped")
