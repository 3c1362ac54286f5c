"""Micro-batch sinks for ``foreachBatch``: console, JSON Lines log, document collection.

Every sink skips a micro-batch with no rows: it writes no file and opens no
connection. Writes are keyed by the batch id, so a batch that Spark replays
after a failure rewrites the same files or the same document ids instead of
adding copies; together with the query checkpoint this makes the delivered
result exactly-once even though ``foreachBatch`` itself is at-least-once.
Rows are written by the executors; nothing but the console sink brings rows
to the driver, some at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.schemas import JSON_WRITE_OPTIONS


def batch_folder(path: str, batch_id: int) -> str:
    """The folder of one micro-batch under a sink's output path."""
    return f"{path.rstrip('/')}/batch-{batch_id:012d}"


def paths_exist(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the glob ``pattern`` (on any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


class _PersistedBatch:
    """Context manager that caches a micro-batch and tells whether it has rows."""

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> bool:
        self.df.persist()
        return not self.df.isEmpty()

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


class ConsoleSink:
    """Prints each micro-batch in full, cells untruncated, after a batch header.

    ``num_rows`` caps the rows printed (default: the whole batch). Tables of
    ``ROWS_PER_TABLE`` rows are printed one after the other, and only that many
    rows and one partition come to the driver at a time. With ``tee_path`` every
    batch, empty ones included, is first kept as Parquet under that folder.
    """

    ROWS_PER_TABLE = 5_000

    def __init__(self, num_rows: int | None = None, truncate: bool = False, tee_path: str | None = None):
        self.num_rows = num_rows
        self.truncate = truncate
        self.tee_path = tee_path

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(df) as has_rows:
            if self.tee_path:
                df.write.mode("overwrite").parquet(batch_folder(self.tee_path, batch_id))
            print("-------------------------------------------")
            print(f"Batch: {batch_id}")
            print("-------------------------------------------")
            if not has_rows or self.num_rows is not None:
                df.show(self.num_rows or 1, truncate=self.truncate)
                return
            for rows in batched(df.toLocalIterator(), self.ROWS_PER_TABLE):
                df.sparkSession.createDataFrame(rows, df.schema).show(len(rows), truncate=self.truncate)


class JsonLinesSink:
    """Appends each non-empty micro-batch to a JSON Lines log, one folder per batch.

    Rows carry ``batch_id``; NULL fields are left out; struct columns such as
    ``window`` stay nested. A replayed batch overwrites its own folder.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the rows of batch ``batch_id`` (also usable on a batch DataFrame)."""
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .json(batch_folder(self.path, batch_id))
        )

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(df) as has_rows:
            if has_rows:
                self.write(df, batch_id)


def read_json_log(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of a JSON Lines log written by :class:`JsonLinesSink` (none if nothing was logged)."""
    pattern = f"{path.rstrip('/')}/batch-*"
    if not paths_exist(spark, pattern):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(pattern)


def _write_documents(
    rows: Iterable, factory: Callable, mode: str, chunk: int
) -> None:
    collection = None
    buffer: list[dict] = []

    def flush():
        if mode == "upsert":
            collection.upsert_many(buffer)
        else:
            collection.insert_many(buffer)
        buffer.clear()

    for row in rows:
        if collection is None:
            collection = factory()
        doc = json.loads(row["doc"])
        doc["_id"] = row["_id"]
        buffer.append(doc)
        if len(buffer) >= chunk:
            flush()
    if collection is not None:
        if buffer:
            flush()
        collection.close()


class DocumentSink:
    """Writes each non-empty micro-batch as documents: to a JSON dataset, or to a document database.

    ``target`` is a folder on any file system that Spark can write, or a
    picklable function that opens a collection (see
    :mod:`dockflow.sources.documents`) on an executor. ``mode="insert"`` adds one
    document per row with id ``query|batch_id|key...``; ``mode="upsert"`` keeps one
    document per key with id ``query|key...``, replaced by every batch that
    changes it. NULL values are stored as nulls.

    A folder has one dataset per micro-batch, which a replay overwrites. An
    upsert writes only the documents that its batch changed;
    :func:`read_documents` takes the newest of each id. In a database, an id that
    is already present is ignored or replaced. A partition without rows opens no
    connection.
    """

    def __init__(
        self, target: str | Callable, query_name: str, key: Sequence[str], mode: str = "insert", chunk: int = 500
    ):
        if mode not in ("insert", "upsert"):
            raise ValueError("mode must be insert or upsert")
        self.target = target
        self.query_name = query_name
        self.key = list(key)
        self.mode = mode
        self.chunk = chunk

    def documents(self, df: DataFrame, batch_id: int) -> DataFrame:
        """``df`` with batch_id and the document's ``_id``."""
        key_text = [F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in self.key]
        prefix = [F.lit(self.query_name)] + ([] if self.mode == "upsert" else [F.lit(str(batch_id))])
        return df.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "_id": F.concat_ws("|", *prefix, *key_text)}
        )

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(df) as has_rows:
            if not has_rows:
                return
            docs = self.documents(df, batch_id)
            if isinstance(self.target, str):
                docs.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(batch_folder(self.target, batch_id))
                return
            from dockflow.session import ship_to_executors

            ship_to_executors(df.sparkSession)
            factory, mode, chunk = self.target, self.mode, self.chunk
            texts = docs.select("_id", F.to_json(F.struct(*docs.columns), JSON_WRITE_OPTIONS).alias("doc"))
            texts.foreachPartition(lambda rows: _write_documents(rows, factory, mode, chunk))


def read_documents(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The documents that a :class:`DocumentSink` keeps in folder ``path``, as rows (none if nothing was written).

    ``schema`` names the fields wanted, batch_id among them. Of documents with
    one id, which only upserts leave, the newest counts.
    """
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = read_json_log(spark, path, T.StructType([*wanted.fields, T.StructField("_id", T.StringType())]))
    newest = F.max_by(F.struct(*wanted.names), "batch_id").alias("newest")
    return rows.groupBy("_id").agg(newest).select("newest.*")


class ParquetBatchSink:
    """Keeps each non-empty micro-batch as Parquet in its own folder; a replay overwrites it."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        with _PersistedBatch(df) as has_rows:
            if has_rows:
                df.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))


def with_batch_id(df: DataFrame) -> DataFrame:
    """Rows of a per-batch folder layout with the batch id taken from the folder name."""
    return df.withColumn(
        "_batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch-(\d+)", 1).cast("long")
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every batch folder written by :class:`ParquetBatchSink` or a console tee, with ``_batch``.

    When no batch was written, the result is empty with ``schema`` (required then).
    """
    pattern = f"{path.rstrip('/')}/batch-*"
    if not paths_exist(spark, pattern):
        if schema is None:
            raise FileNotFoundError(f"no batch under {path}")
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("long"))
    return with_batch_id(spark.read.parquet(pattern))


def last_batch(rows: DataFrame, batch_column: str = "_batch") -> DataFrame:
    """Rows of the highest batch only; the one-row maximum is broadcast to the rows."""
    top = rows.agg(F.max(batch_column).alias(batch_column))
    return rows.join(F.broadcast(top), batch_column)
