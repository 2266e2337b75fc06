"""Structured Streaming building blocks.

* :func:`file_stream` reads a landing folder as a stream of new files.
* :func:`additive_upsert` is a ``foreachBatch`` sink that keeps a stored table of
  running totals per key. Each micro-batch is aggregated on its own (no
  streaming state), added to the stored totals of the parts it touches, such as its
  days, and written as a new table version tagged with the batch id; other parts stay as
  they are. A batch replayed
  after a failure finds its id already committed and is skipped, so rows are
  counted exactly once, and rows arriving late or out of order simply add to
  their key's totals.
* :func:`run_available` drives a query over everything available now and
  returns when done; its checkpoint lets the next run resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.parts import part_tag, part_values, part_versions, replace_parts, scan_parts
from tidewater.sources.tables import exists

PART = "_part"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files in ``folder`` (optionally only names matching ``file_glob``) as
    a stream under a declared schema."""
    # files may arrive long after newer ones; by default the stream skips week-old ones
    reader = spark.readStream.format(format).schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that Spark gave the stream when it began this checkpoint."""
    return spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"].replace("-", "")


def batch_tag(spark: SparkSession, batch_id: int, checkpoint: str | None) -> str:
    """What a table stores with a batch's changes: its number and the stream it belongs to."""
    return f"b{batch_id:012d}" + (f"-{_stream_id(spark, checkpoint)}" if checkpoint else "")


def next_batch(spark: SparkSession, path: str, batch_id: int, checkpoint: str | None) -> bool:
    """Whether the batch is new to the table at ``path``; false if it is delivered again.
    Fails if the table was filled under another checkpoint or is gone."""
    found, wanted = part_tag(spark, path), batch_tag(spark, batch_id, checkpoint)
    if found is None and batch_id > 0:
        raise RuntimeError(f"earlier batches of this stream should have filled the table at {path}, but it is missing")
    if found is not None and found.partition("-")[2] != wanted.partition("-")[2]:
        raise RuntimeError(f"the table at {path} was filled under another checkpoint than {checkpoint}")
    return found is None or found.partition("-")[0] < wanted.partition("-")[0]


def additive_upsert(
    path: str,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    nullable_sums: Sequence[str] = (),
    checkpoint: str | None = None,
    part: Column | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function adding each batch's per-key totals into the
    stored table at ``path``, which :func:`stored_totals` reads.

    ``aggregate`` turns a batch into one row per key with additive measure
    columns. Measures listed in ``nullable_sums`` stay null while every added
    value is null (a sum of nothing); the others treat null as 0. ``part`` derives a date
    or whole number from the keys; a batch rewrites only the parts it has keys in.

    With the stream's ``checkpoint`` the table remembers which checkpoint it belongs to. A
    new checkpoint would count its batches, and read its files, from the start again, so
    the job then fails instead of skipping or double-counting rows.
    """
    keys = list(keys)
    part = F.lit(0) if part is None else part

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not next_batch(spark, path, batch_id, checkpoint):
            return
        delta = aggregate(batch)
        measures = [c for c in delta.columns if c not in keys]
        delta = delta.withColumn(PART, part)
        touched = part_values(delta, PART)
        if part_versions(spark, path):
            current = scan_parts(spark, path, delta.schema, part=PART, only=touched)
            a = current.select(*[F.col(c).alias(f"a_{c}") for c in current.columns])
            b = delta.select(*[F.col(c).alias(f"b_{c}") for c in delta.columns])
            cond = None
            for k in keys:
                c = F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}"))
                cond = c if cond is None else cond & c
            j = a.join(b, cond, "full_outer")
            cols: list[Column] = [F.coalesce(F.col(f"b_{k}"), F.col(f"a_{k}")).alias(k) for k in keys]
            for m in measures:
                x, y = F.col(f"a_{m}"), F.col(f"b_{m}")
                total = F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))
                if m in nullable_sums:
                    total = F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(total)
                cols.append(total.cast(delta.schema[m].dataType).alias(m))
            delta = j.select(*cols).withColumn(PART, part)
        replace_parts(delta, path, PART, touched, tag=batch_tag(spark, batch_id, checkpoint))

    return apply


def stored_totals(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that :func:`additive_upsert` keeps; no rows before the first batch."""
    if not part_versions(spark, path):
        return spark.createDataFrame([], schema)
    return scan_parts(spark, path, StructType([*schema.fields]).add(PART, "string")).drop(PART)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file available now through ``sink``, then stop. The
    checkpoint records which files were consumed, so the next run continues
    with new files only."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def dedup_to_table(stream: DataFrame, path: str, checkpoint: str, event_time: str) -> None:
    """Add each distinct row of ``stream`` once to the table at ``path``, however late or
    out of order its copies arrive.

    Copies share their event time, so a batch is compared with the stored rows of its own
    dates only; no streaming state is kept and nothing is dropped for being late. Every
    batch writes its own folder, which a replay after a failure overwrites. Read the
    table with :func:`loaded_rows`.
    """
    columns = stream.columns
    day = F.to_date(event_time)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load = f"{_stream_id(spark, checkpoint)}-{batch_id}"
        rows = batch.distinct().withColumn("_day", day)
        stored = loaded_rows(spark, path, stream.schema, days=True)
        if stored is not None:
            first, last = rows.agg(F.min("_day"), F.max("_day")).first()
            near = F.col("_day").isNull() | F.col("_day").between(F.lit(first), F.lit(last))
            old = stored.where(near & (F.col("_load") != load)).select(*[F.col(c).alias(f"_old_{c}") for c in columns])
            same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in columns]
            rows = rows.join(old, same, "left_anti")
        rows.write.mode("overwrite").partitionBy("_day").parquet(f"{path.rstrip('/')}/_load={load}")

    run_available(stream, apply, checkpoint)


def loaded_rows(spark: SparkSession, path: str, schema: StructType, days: bool = False) -> DataFrame | None:
    """The rows that :func:`dedup_to_table` stored; with ``days`` also the folder columns
    ``_load`` and ``_day``, or None if nothing is stored yet."""
    if days and not exists(spark, path):
        return None
    table = spark.read.schema(StructType([*schema.fields]).add("_load", "string").add("_day", "date")).parquet(path)
    return table if days else table.select(*schema.names)
