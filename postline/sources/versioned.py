"""Tables written by jobs that may be stopped, restarted and replayed.

Every write goes to a folder of its own (`write=<name>`) and belongs to the table only once the table's
`_commits` log names it. A write that was cut short is therefore never read, and is simply done again.
A write is known by its writer (a job, or the id of a streaming query) and its batch (a run or trigger
number), so jobs can share a table. A batch that is already committed is run again on replay, because a
stateful stream must compute its state, but its rows are not stored twice. Nothing is ever deleted.

Writers to one table take turns: two writes to a keyed table at the same time would both start from the
same rows.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

JOB = "job"
COMMITS = StructType(
    [
        StructField("writer", StringType()),
        StructField("batch", LongType()),
        StructField("write", StringType()),
        StructField("version", LongType()),
        StructField("noted", LongType()),
    ]
)
# Which folder of a keyed table holds each of its buckets.
HELD = StructType([StructField("bucket", IntegerType()), StructField("folder", StringType())])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A DataFrame with `schema` and no rows, planned entirely in the JVM."""
    return spark.range(0, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def literal_row(spark: SparkSession, schema: StructType, values: tuple) -> DataFrame:
    """A one-row DataFrame with `schema`, planned entirely in the JVM."""
    return spark.range(1, numPartitions=1).select(
        *[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(schema.fields, values)]
    )


class AppendLog:
    """A log of few, small rows. Each append is one file, which readers see whole or not at all."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).coalesce(1).write.mode("append").parquet(self.path)

    def append_row(self, *values) -> None:
        self.append(literal_row(self.spark, self.schema, values))

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return empty_frame(self.spark, self.schema)


class _SmallFiles:
    """Parquet files of a few rows, listed and written through the storage's own interface, without a Spark job."""

    def __init__(self, spark: SparkSession, path: str):
        # Kept, as finding a class by its name costs a call for each part of the name.
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._shown = self._filter("[^._]*")
        self._storage = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._moved = None, None

    def entries(self, folder: str, pattern: str | None = None):
        """What `folder` holds under names like `pattern` (by default what isn't hidden). The storage filters, as
        each look at an entry from here costs a call."""
        path = self._path(folder)
        if not self._storage.exists(path):
            return []
        return self._storage.listStatus(path, self._filter(pattern) if pattern else self._shown)

    def put(self, folder: str, schema: StructType, rows: list[tuple]) -> tuple[str, pa.Table]:
        """Add a file with `rows` to `folder`. It is written under a hidden name first, so readers see all or nothing.
        Returns its name and what it holds."""
        data = io.BytesIO()
        named = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(named, to_arrow_schema(schema))
        pq.write_table(table, data)
        name = f"{uuid.uuid4().hex}.parquet"
        hidden = self._path(f"{folder}/_{name}")
        stream = self._storage.create(hidden)
        try:
            stream.write(data.getvalue())
        finally:
            stream.close()
        if not self._storage.rename(hidden, self._path(f"{folder}/{name}")):
            raise OSError(f"could not add {name} to {folder}")
        return name, table

    def get(self, file: str, schema: StructType) -> pa.Table:
        stream = self._storage.open(self._path(file))
        try:
            data = stream.readAllBytes()
        finally:
            stream.close()
        return pq.read_table(io.BytesIO(data)).select(schema.fieldNames()).cast(to_arrow_schema(schema))

    def make(self, folder: str) -> None:
        if not self._storage.mkdirs(self._path(folder)):
            raise OSError(f"could not make {folder}")

    def move(self, old: str, new: str) -> None:
        """Rename a folder. One that is moved again and again is looked up once, as each call takes its time."""
        name, path = self._moved
        target = self._path(new)
        if not self._storage.rename(path if name == old else self._path(old), target):
            raise OSError(f"could not move {old} to {new}")
        self._moved = new, target


class CommitLog:
    """A log of small rows. Reading it and adding to it cost the same however long it has grown.

    Its files lie in numbered parts. Once a part holds `PART_FILES` files, the next one is opened with a file that
    repeats everything before it. Readers take the last two parts, so they also see what a slower writer still adds
    to the older one; a row may therefore come more than once. Files are seen whole or not at all.

    Rows known beforehand can be staged together and then added one after the other, each by renaming an empty folder
    whose name counts them. No storage has a cheaper change that lasts, so many thousands of steps can be logged, each
    as soon as it is taken.
    """

    PART_FILES = 50

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = _SmallFiles(spark, path)
        # What is known of the last two parts: the rows of each file.
        self._fetched: dict[str, dict[str, pa.Table]] = {}

    def _part(self, number: int) -> str:
        return f"{self.path}/{number:012d}"

    def _parts(self, wanted: int) -> list[tuple[int, int]]:
        """(number, files) of the last `wanted` parts that hold files, the last one first."""
        found = []
        for number in range(len(self._files.entries(self.path)) - 1, -1, -1):
            files = len(self._files.entries(self._part(number)))
            if files:
                found.append((number, files))
            if len(found) == wanted:
                break
        return found

    def _open_part(self) -> str:
        parts = self._parts(1)
        last, files = parts[0] if parts else (0, 0)
        if files < self.PART_FILES:
            return self._part(last)
        self.read().distinct().coalesce(1).write.mode("append").parquet(self._part(last + 1))
        return self._part(last + 1)

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).coalesce(1).write.mode("append").parquet(self._open_part())

    def append_row(self, *values) -> None:
        """Add one row without a Spark job."""
        part = self._open_part()
        name, row = self._files.put(part, self.schema, [values])
        if part in self._fetched:
            self._fetched[part][name] = row

    def stage(self, rows: DataFrame, step: Column) -> str:
        """Keep `rows` ready to be added by `add_step`. `step` numbers them from 0 without gaps. Returns the folder
        they wait in."""
        staged = f"{self._open_part()}/steps-{uuid.uuid4().hex}"
        self._files.make(f"{staged}/added/0")
        rows.select(*self.schema.fieldNames(), step.cast("long").alias("_step")).write.parquet(f"{staged}/rows")
        return staged

    def add_step(self, staged: str, step: int) -> None:
        """Add the staged row of `step`, which follows the one added last."""
        self._files.move(f"{staged}/added/{step}", f"{staged}/added/{step + 1}")

    def _steps(self, staged: str) -> int:
        """How many staged rows are added."""
        for _ in range(100):
            # A listing taken while the folder is renamed can miss it, so an empty one is taken again.
            if added := self._files.entries(f"{staged}/added"):
                return max(int(entry.getPath().getName()) for entry in added)
        return 0

    def fetch(self) -> pa.Table:
        """All rows, as a rule without a Spark job. Files never change, so only those that others have added since the
        last call are read: a stream that looks here in every trigger keeps its log open."""
        parts = {self._part(number): files for number, files in self._parts(2)}
        self._fetched = {part: self._fetched.get(part, {}) for part in parts}
        for part, files in parts.items():
            known = self._fetched[part]
            if len(known) == files:
                continue
            for entry in self._files.entries(part):
                name = entry.getPath().getName()
                if name.startswith("steps-"):
                    return self.read().toArrow()
                if name not in known:
                    known[name] = self._files.get(f"{part}/{name}", self.schema)
        return pa.concat_tables(
            [to_arrow_schema(self.schema).empty_table(), *(rows for known in self._fetched.values() for rows in known.values())]
        )

    def read(self) -> DataFrame:
        parts = [self._part(number) for number, _ in self._parts(2)]
        if not parts:
            return empty_frame(self.spark, self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*parts)
        for part in parts:
            for entry in self._files.entries(part, "steps-*"):
                staged = f"{part}/{entry.getPath().getName()}"
                if steps := self._steps(staged):
                    waiting = self.spark.read.schema(StructType([*self.schema.fields, StructField("_step", LongType())]))
                    rows = rows.unionByName(waiting.parquet(f"{staged}/rows").where(F.col("_step") < steps).drop("_step"))
        return rows


class _CommittedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.commits = CommitLog(spark, f"{path}/_commits", COMMITS)

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path)
            return True
        except AnalysisException:
            return False

    def last_batch(self, writer: str = JOB) -> int | None:
        return self.commits.read().where(F.col("writer") == writer).agg(F.max("batch")).first()[0]

    def committed(self, batch: int, writer: str = JOB) -> bool:
        commits = self.commits.fetch()
        return commits.filter((pc.field("writer") == writer) & (pc.field("batch") == batch)).num_rows > 0

    def _latest(self, writer: str | None = None):
        """The commit of the latest version (by `writer`, when given)."""
        commits = self.commits.read()
        if writer is not None:
            commits = commits.where(F.col("writer") == writer)
        return commits.orderBy(F.desc("version"), "write").first()

    def _next_batch(self, writer: str) -> int:
        last = self.last_batch(writer)
        return 0 if last is None else last + 1

    def _write(self, df: DataFrame, batch: int | None, writer: str, version: int | None, note: Column | None) -> None:
        if batch is None:
            batch = self._next_batch(writer)
        elif self.committed(batch, writer):
            df.write.format("noop").mode("overwrite").save()
            return
        name = f"w{uuid.uuid4().hex}"
        folder = f"{self.path}/write={name}"
        if note is None:
            df.write.parquet(folder)
            noted = None
        else:
            stored = Observation()
            df.observe(stored, note.alias("noted")).write.parquet(folder)
            noted = stored.get["noted"]
        self.commits.append_row(writer, batch, name, version, noted)


class VersionedTable(_CommittedTable):
    """A small keyed table: each write replaces all rows, and every earlier version is kept.

    This suits tables with one row per language, source or connector.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def latest_version(self) -> int | None:
        latest = self._latest()
        return None if latest is None else latest["version"]

    def read(self, writer: str | None = None) -> DataFrame:
        """Rows of the latest version (of the latest by `writer`, when given); empty when there is none."""
        latest = self._latest(writer)
        if latest is None:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/write={latest['write']}")

    def write(self, df: DataFrame, batch: int | None = None, writer: str = JOB) -> None:
        """Store `df` as the next version, unless `writer` has committed `batch`. Without a batch number
        every call is a new batch."""
        version = self.latest_version()
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).coalesce(1)
        self._write(rows, batch, writer, 0 if version is None else version + 1, None)


class KeyedTable(_CommittedTable):
    """A keyed table of any size, of which an upsert rewrites only the parts that hold its keys.

    Rows lie in hash buckets of their key. Each version lists the folder that holds each bucket, so buckets without
    a changed key stay where they are. A table keeps the number of `buckets` it was made with; choose it so that
    one bucket is a comfortable file (about 100 MB), as each is rewritten by one task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], buckets: int = 256):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = keys
        self.buckets = buckets

    def _held(self, latest) -> dict[int, str]:
        """The folder of each bucket that has rows: at most one entry for each bucket."""
        if latest is None:
            return {}
        rows = self.spark.read.schema(HELD).parquet(f"{self.path}/write={latest['write']}/_held")
        return {row["bucket"]: row["folder"] for row in rows.collect()}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """Rows of the latest version; empty when there is none."""
        return self._rows(list(self._held(self._latest()).values()))

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | None = None,
        writer: str = JOB,
    ) -> list[int]:
        """Store `merge(stored, changes)` as the next version, unless `writer` has committed `batch`. `stored` are
        the rows of the buckets that `changes` fall into; a key that `merge` leaves out is deleted. `changes` are
        read twice and must be the same both times. Returns the rewritten buckets."""
        if batch is None:
            batch = self._next_batch(writer)
        elif self.committed(batch, writer):
            return []
        latest = self._latest()
        buckets = self.buckets if latest is None else latest["noted"]
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        touched = sorted(row[0] for row in changes.select(bucket).distinct().collect())
        held = self._held(latest)
        stored = self._rows([held[b] for b in touched if b in held])
        merged = merge(stored, changes).select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        name = f"w{uuid.uuid4().hex}"
        folder = f"{self.path}/write={name}"
        merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
        files = _SmallFiles(self.spark, self.path)
        kept = {b: f for b, f in held.items() if b not in touched}
        for entry in files.entries(folder, "_bucket=*"):
            b = entry.getPath().getName()
            kept[int(b.split("=")[1])] = f"write={name}/{b}"
        files.put(f"{folder}/_held", HELD, sorted(kept.items()))
        self.commits.append_row(writer, batch, name, 0 if latest is None else latest["version"] + 1, buckets)
        return touched


class BatchAppendTable(_CommittedTable):
    """An append-only table of any size, written one batch at a time."""

    def write(self, df: DataFrame, batch: int | None = None, writer: str = JOB, note: Column | None = None) -> None:
        """Append `df` as `batch` of `writer`, unless that batch is committed. Without a batch number every
        call is a new batch. `note` is an aggregate of the stored rows (a long) to keep with the commit."""
        self._write(df, batch, writer, None, note)

    def prepare(self, df: DataFrame, batches: DataFrame, writer: str = JOB) -> str:
        """Store the rows of many batches in one pass; `commit_step` then adds them to the table batch by batch.
        Each row has the number of its batch as `batch`.
        `batches` has the number of each as `batch` and its place in the order, from 0, as `step`. Returns the name
        to commit them by."""
        name = f"w{uuid.uuid4().hex}"
        df.withColumnRenamed("batch", "_batch").write.parquet(f"{self.path}/write={name}")
        commits = batches.select(
            F.lit(writer).alias("writer"),
            "batch",
            F.concat_ws("-", F.lit(name), "batch").alias("write"),
            F.lit(None).cast("long").alias("version"),
            F.lit(None).cast("long").alias("noted"),
            "step",
        )
        return self.commits.stage(commits, F.col("step"))

    def commit_step(self, prepared: str, step: int) -> None:
        self.commits.add_step(prepared, step)

    def noted(self) -> int | None:
        """The greatest value noted with any commit."""
        return pc.max(self.commits.fetch()["noted"]).as_py()

    def read(
        self, schema: StructType | None = None, batch: int | None = None, writer: str | None = None, numbered: bool = False
    ) -> DataFrame:
        """Rows of all committed batches, or of one writer or batch; empty with `schema` when there are none.
        With `numbered`, rows carry the number of their batch as `batch`."""
        commits = self.commits.read()
        if writer is not None:
            commits = commits.where(F.col("writer") == writer)
        if batch is not None:
            commits = commits.where(F.col("batch") == batch)
        commits = commits.groupBy("writer", "batch").agg(F.min("write").alias("_commit"))
        try:
            if schema is None:
                found = self.spark.read.parquet(self.path).schema
                schema = StructType([f for f in found.fields if f.name not in ("write", "_batch")])
            # Only batches that were prepared together carry their number.
            rows = self.spark.read.schema(StructType([*schema.fields, StructField("_batch", LongType())])).parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            rows = empty_frame(self.spark, StructType([*schema.fields, StructField("_batch", LongType())]))
            rows = rows.withColumn("write", F.lit(""))
        # The folder is compared by itself too, so that Spark reads none but those of the commits.
        commits = commits.select("batch", "_commit", F.substring_index("_commit", "-", 1).alias("write"))
        rows = rows.withColumn("_commit", F.concat_ws("-", "write", "_batch")).drop("_batch")
        if numbered:
            return rows.join(commits, ["write", "_commit"]).drop("write", "_commit")
        return rows.join(commits, ["write", "_commit"], "left_semi").drop("write", "_commit")

    def batches(self) -> list[int]:
        """Numbers of the committed batches."""
        return sorted(r[0] for r in self.commits.read().select("batch").distinct().collect())
