"""Streaming reads of the feeds and the helpers stream jobs share.

A feed stream reads Parquet files as they land in a folder, with the
feed's declared schema.  Stream jobs keep their checkpoints and sinks in
the cluster's shared folder, so a restarted query resumes from its last
committed batch; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers whose output depends only on the batch, so a
replayed batch rewrites the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubshare import schemas
from pubshare.functions import days
from pubshare.sources import tables

#: Version of the stream jobs' state layout; a new layout starts new checkpoints.
STATE_VERSION = "v4"

#: Batches of a keyed sink after which its latest rows are gathered in one folder.
GATHER_EVERY = 50


def stream_source_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, or a glob matching
    exactly one file (a stream source cannot be a plain file)."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, path: str, feed: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one feed with its declared schema."""
    reader = spark.readStream.schema(schemas.FEEDS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def stream_dir(install_dir: str, job: str) -> str:
    """Folder of one stream job: its checkpoints and sinks."""
    return os.path.join(install_dir, "streams", STATE_VERSION, job)


def run_until_caught_up(query) -> None:
    """Wait for an available-now query to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_days(batch: DataFrame, path: str, keys: list[str], schema: T.StructType) -> list[str]:
    """Upsert ``batch`` rows into a table partitioned by ``dt`` at ``path``.

    Only the days present in the batch are rewritten: their stored rows
    whose keys the batch carries are replaced, other rows kept.  The merged
    rows are checkpointed before the dynamic partition overwrite, so the
    write never reads the files it replaces, and a replayed batch gives the
    same table.  Returns the days touched (bounded by the days in a batch).
    """
    spark = batch.sparkSession
    tables.ensure_checkpoint_dir(spark)
    # Several jobs read the batch; without this each would repeat its stateful work.
    batch.persist()
    touched = sorted(r["dt"] for r in batch.select("dt").distinct().collect())
    if not touched:
        batch.unpersist()
        return touched
    cols = [f.name for f in schema.fields]
    new = batch.select(*cols)
    try:
        old = (spark.read.schema(schema).option("basePath", path).parquet(path)
               .where(days.in_days(touched)).select(*cols))
        kept = old.join(new.select(*keys), keys, "left_anti")
        merged = kept.unionByName(new)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        merged = new
    merged = merged.checkpoint(eager=True)
    batch.unpersist()
    (merged.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))
    return touched


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows in a folder of their own, so that a replay rewrites the same files."""
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of :func:`write_batch`, with the number of their ``batch``."""
    return read_days(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))


def newest_generation(spark: SparkSession, path: str) -> int | None:
    """The last generation of a keyed sink whose opening snapshot is complete."""
    place = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "generation=*", "batch=-1", "_SUCCESS"))
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place) or []
    return max((int(f.getPath().getParent().getParent().getName().split("=")[1]) for f in found), default=None)


def write_keyed(rows: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Store the rows of the ``keys`` that a batch changed, so that reading them back stays cheap.

    Every :data:`GATHER_EVERY` batches a new generation opens with a snapshot of
    each key's latest row, and only the newest generation is read.  A snapshot
    counts once it is complete and a replayed batch writes the same files, so a
    stop at any point does no harm.  Generations before the newest with a complete
    snapshot may be deleted.
    """
    spark, generation = rows.sparkSession, batch_id // GATHER_EVERY
    folder = os.path.join(path, f"generation={generation}")
    if newest_generation(spark, path) != generation:
        write_batch(latest_rows(spark, path, rows.schema, keys), folder, -1)
    write_batch(rows, folder, batch_id)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest generation of :func:`write_keyed`, with each row's ``batch`` (-1 for the snapshot)."""
    return read_batches(spark, os.path.join(path, f"generation={newest_generation(spark, path)}"), schema)


def latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Each key's row from the last batch of :func:`write_keyed` that has one."""
    row = F.max_by(F.struct(*[f.name for f in schema.fields]), "batch").alias("last")
    return read_keyed(spark, path, schema).groupBy(*keys).agg(row).select("last.*")


def read_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table that stream batches write; empty if nothing was written."""
    cols = [f.name for f in schema.fields]
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*cols)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def valid_day(col: str = "dt"):
    return days.is_valid_day(col)


def late_cutoff(col: str = "dt"):
    """Midnight opening the second day after the row's day."""
    return F.to_timestamp_ntz(F.date_add(days.day_date(col), 2))
