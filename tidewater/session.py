"""Where the library keeps what it writes: stored tables, stream checkpoints and
saved models.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster must be a shared file system that every executor reaches.
Only a local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables, stream checkpoints and models: the
    configured folder itself, so that the next application finds them again. (Spark's own
    checkpoint folder below it is new for every application.)"""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach (HDFS, S3, a shared mount) before running jobs "
                "that store tables or checkpoints"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def table_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable location of a named stored table under the work folder. Tables
    derived from an input folder are kept apart per ``source``, so rerunning
    a job over the same input finds its own table (and checkpoint) again."""
    if source is None:
        return f"{work_root(spark)}/tables/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_root(spark)}/tables/{name}-{digest}"


def run_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (exports, scratch outputs)."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def observing_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark``, with the same settings, for jobs that use Spark's
    ``Observation``. A session that has observed anything can't be serialised any more, and
    fitted logistic models carry theirs to the tasks, so they would fail in it."""
    beside = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            beside.conf.set(key, value)
    return beside


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return a DataFrame that reads it: for what must not
    be computed twice, such as rows dealt to ranges whose borders come from a sample."""
    location = run_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame
    that reads it back, so later stages do not recompute (or re-randomise) it and
    a lost executor does not force a replay of the whole lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
