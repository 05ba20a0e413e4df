"""Structured Streaming versions of roster ingest, history loading and tag counts.

Each job reads its table with ``readStream`` (new files of the source folder
are new input) and keeps its progress in a checkpoint, so a restart neither
loses nor repeats input:

* writes are keyed by the micro-batch id and overwrite on replay, so a batch
  that is re-run after a failure replaces its own output instead of adding to it;
* stateful counts live in Spark's state store, which is checkpointed with the
  offsets.

No watermark is set: late lines are never dropped. The only state kept is
bounded by the number of distinct keys of the result (tags), or lives in the
output table (the history).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensel import storage
from gensel.functions import columns as C
from gensel.plans.common import catalog
from gensel.sources import history as H
from gensel.sources.roster import FeatureCatalog, parse_roster


def _stream_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return storage.work_path(spark, "streams", name, tag)


def _source(spark: SparkSession, base_dir: str, table: str, bytes_per_trigger: int = 8 * 2**30) -> DataFrame:
    """A file stream over the table; new files matching it are new input.

    The path is given as a glob (the last letter as a one-letter class) so the
    file source accepts a table stored as a single file as well as a folder.
    """
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(path[:-1] + "[t]")


# -- roster ingest -----------------------------------------------------------------


def start_roster_ingest(lines: DataFrame, cat: FeatureCatalog, typed_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True):
    """Starts the streaming ingest: valid rows to ``typed_path``, rejects to ``quarantine_path``.

    Each micro-batch is written under ``batch_id=<n>`` in both tables with
    overwrite, so a replayed batch replaces its own files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed, quarantine = parse_roster(batch, cat)
        typed.write.mode("overwrite").parquet(f"{typed_path}/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streaming_roster_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the ingest stream over every available roster file; returns the typed table."""
    root = _stream_dir(spark, "roster_ingest", base_dir)
    cat = catalog(spark, base_dir)
    q = start_roster_ingest(
        _source(spark, base_dir, "roster_lines"), cat, f"{root}/typed", f"{root}/quarantine", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/typed").drop("batch_id")


# -- history append ---------------------------------------------------------------


def start_history_append(scores: DataFrame, history_path: str, staging_root: str, checkpoint: str,
                         available_now: bool = True):
    """Starts the streaming upsert of logged scores into the history table.

    For each micro-batch, the new state of the runs it touches (their existing
    rows plus the batch, collapsed) is first staged; only a complete stage is
    copied over those run partitions. A replayed batch reuses its complete
    stage, so a failure between the two steps never loses rows that were
    already in the table. Stages belong to the stream's own id, which a new
    checkpoint changes, and are removed once copied.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        stage = f"{staging_root}/{query}/batch_id={batch_id}"
        fresh = not storage.path_exists(spark, f"{stage}/_SUCCESS")
        if fresh:
            H.stage_merge(batch, history_path, stage)
        H.copy_stage(spark, stage, history_path)
        if fresh:
            storage.remove(spark, stage)

    writer = scores.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streaming_history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the history upsert stream over every available score file; returns the history."""
    root = _stream_dir(spark, "history_append", base_dir)
    q = start_history_append(
        _source(spark, base_dir, "candidate_scores"), f"{root}/history", f"{root}/staging", f"{root}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/history").select(*H.HISTORY_COLUMNS)


# -- tag counts --------------------------------------------------------------------


def tag_counts(records: DataFrame) -> DataFrame:
    """Examples and distinct records per tag, as a streaming-friendly aggregation.

    Each record contributes one row per distinct kept tag with the number of
    times the tag occurs in it, so both counts come from plain sums and
    counts (distinct aggregates are not available on streams).
    """
    kept = F.filter(C.default_tags(F.col("positions")), lambda t: C.keep_default_tag(t))
    per_record = records.select(kept.alias("tags")).select(
        "tags", F.explode(F.array_distinct("tags")).alias("tag")
    )
    mult = F.size(F.filter(F.col("tags"), lambda t: t == F.col("tag")))
    return per_record.groupBy("tag", C.attacking_label(F.col("tag")).alias("label")).agg(
        F.sum(mult).cast("long").alias("n_examples"), F.count(F.lit(1)).alias("n_records")
    )


def start_tag_counts(lines: DataFrame, cat: FeatureCatalog, out_path: str, checkpoint: str,
                     available_now: bool = True):
    """Starts the running tag counts; every micro-batch rewrites the full (small) result table."""
    typed, _ = parse_roster(lines, cat)
    counts = tag_counts(typed)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streaming_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the tag-count stream over every available roster file; returns the counts."""
    root = _stream_dir(spark, "tag_counts", base_dir)
    cat = catalog(spark, base_dir)
    q = start_tag_counts(_source(spark, base_dir, "roster_lines"), cat, f"{root}/counts", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/counts")
