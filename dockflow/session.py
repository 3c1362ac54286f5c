"""Session settings the plans rely on, and the shared work folder.

Plans write intermediate tables, stream checkpoints and sink output under the
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is
missing in a local session is a fresh folder created and registered; on a
cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so day and hour labels are UTC labels."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="dockflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/dockflow/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def _importable_on_executors(spark: SparkSession) -> bool:
    def probe(_):
        import importlib.util

        yield importlib.util.find_spec("dockflow") is not None

    return bool(spark.sparkContext.parallelize([0], 1).mapPartitions(probe).first())


def ship_to_executors(spark: SparkSession) -> None:
    """Make this package importable by Python workers when it is not installed there.

    Needed only by steps that run Python on executors (the document sink).
    A one-task probe checks whether workers can import the package; if not,
    it is zipped once per Spark context on the driver and added with
    ``addPyFile``, which copies it to every executor as ``--py-files`` would.
    """
    import os
    import shutil

    import dockflow

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    if _importable_on_executors(spark):
        _SHIPPED.add(id(sc))
        return
    package_dir = os.path.dirname(os.path.abspath(dockflow.__file__))
    staging = tempfile.mkdtemp(prefix="dockflow-py-")
    archive = shutil.make_archive(
        os.path.join(staging, "dockflow"), "zip", root_dir=os.path.dirname(package_dir), base_dir="dockflow"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    For inputs that a plan reads more than once: the expensive lineage (scan,
    JSON decode, deduplication) runs once, and a lost executor re-reads the
    checkpoint instead of recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
