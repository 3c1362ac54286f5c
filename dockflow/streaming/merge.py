"""A current-state table maintained by merging each micro-batch.

The table keeps one row per station: its newest reading. It is stored as
versions, one folder per micro-batch (``v-<batch id>``). Each batch reads the
newest version written by an earlier batch, merges its own newest reading per
station into it (a reading replaces the stored one only when its update time
is newer; ties go to the later message) and writes the result as its own
version. A replayed batch recomputes the same version from the same
predecessor, so replays and restarts from the checkpoint neither lose nor
double an update. The state is one row per station, so rewriting it per batch
is cheap; readers take the newest complete version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators.readings import READING_FIELDS, latest_per_station

VERSION_PREFIX = "v-"


def _version_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}"


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete versions under ``path`` (those with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(VERSION_PREFIX):]))
    return sorted(ids)


def read_state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of the state table (older than ``before`` if given)."""
    ids = [i for i in _versions(spark, path) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(_version_folder(path, ids[-1]))


class StateMergeSink:
    """foreachBatch sink that merges each batch's newest reading per station into the state table."""

    def __init__(self, path: str, fields: Sequence[str] = READING_FIELDS):
        self.path = path
        self.fields = list(fields)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = latest_per_station(batch, self.fields, keep_order=True)
        previous = read_state(spark, self.path, before=batch_id)
        merged = incoming if previous is None else previous.unionByName(incoming)
        state = latest_per_station(merged, self.fields, keep_order=True)
        state.write.mode("overwrite").parquet(_version_folder(self.path, batch_id))


def current_state(spark: SparkSession, path: str) -> DataFrame:
    """The newest reading per station from the state table, in the plan's columns."""
    state = read_state(spark, path)
    if state is None:
        raise FileNotFoundError(f"no state version under {path}")
    return state.select("stationcode", "duedate", *READING_FIELDS)


HISTORY_ORDER = ["duedate", "fetched_at", "response_id", "pos"]
DIRECTORY_ATTRS = ["name", "capacity", "nom_arrondissement_communes"]


def _order_key():
    from pyspark.sql import functions as F

    return F.struct(*[F.col(c) for c in HISTORY_ORDER])


class HistoryMergeSink:
    """foreachBatch sink that merges station records into a versioned directory history.

    Each batch's records (stationcode, duedate, fetched_at, response_id, pos
    and the directory attributes) are appended to a record store. For every
    station in the batch only the tail of its history from its earliest new
    record onwards is rebuilt, from the stored records of that tail and the
    attributes in force just before it; earlier versions are kept, and the
    version in force before the tail is closed by the first rebuilt one. The
    result is exact whatever order the records arrive in. Both the record
    store and the history are written per batch id, so a replay recomputes
    the same version.
    """

    def __init__(self, path: str):
        self.records = f"{path.rstrip('/')}/records"
        self.history = f"{path.rstrip('/')}/history"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F

        from dockflow.operators.sequences import with_next, with_previous
        from dockflow.streaming.sinks import batch_folder, with_batch_id

        spark = batch.sparkSession
        cols = ["stationcode", *HISTORY_ORDER, *DIRECTORY_ATTRS]
        batch.select(*cols).write.mode("overwrite").parquet(batch_folder(self.records, batch_id))
        stored = with_batch_id(spark.read.parquet(f"{self.records}/batch-*")).filter(F.col("_batch") <= batch_id)
        earliest = batch.groupBy("stationcode").agg(F.min(_order_key()).alias("_from"))

        previous = read_state(spark, self.history, before=batch_id)
        attrs = F.struct(*[F.col(c) for c in DIRECTORY_ATTRS])
        tail = stored.join(earliest, "stationcode").filter(_order_key() >= F.col("_from")).select(*cols)
        if previous is None:
            kept = None
            unaffected = None
            seed = None
        else:
            prev = previous.join(earliest, "stationcode", "left")
            unaffected = prev.filter(F.col("_from").isNull()).drop("_from")
            kept = prev.filter(F.col("_from").isNotNull() & (F.col("start_key") < F.col("_from"))).drop("_from")
            seed = kept.groupBy("stationcode").agg(F.max_by(attrs, F.col("start_key")).alias("_seed"))
        day = F.date_trunc("day", F.col("duedate"))
        rows = with_previous(tail, ["stationcode"], HISTORY_ORDER, attrs, day, out="_prev")
        if seed is not None:
            rows = rows.join(seed, "stationcode", "left")
            first = F.col("_prev").isNull()
            rows = rows.withColumn("_prev", F.when(first, F.col("_seed")).otherwise(F.col("_prev"))).drop("_seed")
        starts = rows.filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(attrs)).select(
            "stationcode",
            F.col("duedate").alias("valid_from"),
            *DIRECTORY_ATTRS,
            _order_key().alias("start_key"),
        )
        versions = starts if kept is None else kept.drop("valid_to").unionByName(starts)
        bucket = F.date_trunc("day", F.col("valid_from"))
        closed = with_next(versions, ["stationcode"], ["start_key"], F.col("valid_from"), bucket, out="valid_to")
        result = closed.select("stationcode", "valid_from", "valid_to", *DIRECTORY_ATTRS, "start_key")
        if unaffected is not None:
            result = result.unionByName(unaffected.select(*result.columns))
        result.write.mode("overwrite").parquet(_version_folder(self.history, batch_id))


def directory_history(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a history kept by :class:`HistoryMergeSink`, in the plan's columns."""
    state = read_state(spark, f"{path.rstrip('/')}/history")
    if state is None:
        raise FileNotFoundError(f"no history version under {path}")
    return state.select("stationcode", "valid_from", "valid_to", *DIRECTORY_ATTRS)
