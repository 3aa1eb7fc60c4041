"""Structured Streaming loads of arriving delivery files.

Every stream reads ``<landing>/*/<file_name>`` with the file source, so each
file, or each part of a large one, is picked up once, in arrival (modification
time) order, and its folder comes from its path. Progress lives in the checkpoint folder:

* appends (:func:`start_append_load`) go to a Parquet file sink, whose commit
  log makes each file's rows appear exactly once across restarts; good rows
  and rejects share one sink, split by the ``outcome`` partition column;
* the upsert (:func:`start_merge`) adds each micro-batch to a merged table
  as a step named after the checkpoint and the batch, and its rejects to a
  partition of that name, so a replay rewrites the same rows;
* the running census (:func:`start_key_census`) is a stateful streaming
  aggregation whose state is checkpointed, so a restart never counts a file
  twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatload.datasets import Dataset
from flatload.functions import sql
from flatload.operators.parse import LOADABLE, with_string_record
from flatload.operators.validate import checked_rows
from flatload.plans.loads import good_versions, merge_step
from flatload.sources.lines import file_folder
from flatload.sources.tables import TableStore

LOADED = "loaded"
REJECTED = "rejected"
#: How many partitions the census keeps its counts in.
CENSUS_PARTITIONS = 4
_PARTITIONS = "spark.sql.shuffle.partitions"


def stream_lines(spark: SparkSession, landing: str, dataset: Dataset,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming lines DataFrame (``folder, file_name, line``) of arriving files."""
    # by default the source ignores files dated a week before the newest one
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(f"{landing.rstrip('/')}/*/{dataset.file_name}")
    return raw.select(file_folder(dataset.file_name).alias("folder"),
                      F.lit(dataset.file_name).alias("file_name"),
                      F.col("value").alias("line"))


def checked_stream(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """``outcome, folder``, the declared columns, ``line`` and ``reason``."""
    checked = checked_rows(lines, dataset)
    outcome = F.when(F.col("reason").isNull(), F.lit(LOADED)).otherwise(F.lit(REJECTED))
    return checked.select(outcome.alias("outcome"), "folder",
                          *[sql.ident(c) for c in dataset.columns], "line", "reason")


def start_append_load(spark: SparkSession, landing: str, dataset: Dataset, sink: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Append every good line as a row and every bad line as a reject.

    ``sink`` is a Parquet table partitioned by ``outcome``; read it with
    :func:`loaded_rows` and :func:`rejected_rows`. All parts of a large file that have
    arrived make one micro-batch, unless ``max_files_per_trigger`` says otherwise.
    """
    rows = checked_stream(stream_lines(spark, landing, dataset, max_files_per_trigger), dataset)
    writer = (rows.writeStream.format("parquet").partitionBy("outcome")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(sink)


def loaded_rows(spark: SparkSession, sink: str, dataset: Dataset) -> DataFrame:
    """``folder`` plus the declared columns of every appended good line."""
    return (spark.read.parquet(sink).filter(F.col("outcome") == LOADED)
            .select("folder", *dataset.columns))


def rejected_rows(spark: SparkSession, sink: str, dataset: Dataset) -> DataFrame:
    """``dataset, folder, line, reason`` of every rejected line of a sink."""
    return (spark.read.parquet(sink).filter(F.col("outcome") == REJECTED)
            .select(F.lit(dataset.name).alias("dataset"), "folder", "line", "reason"))


def start_merge(spark: SparkSession, landing: str, dataset: Dataset, key: str,
                store: TableStore, table_name: str, checkpoint: str,
                max_files_per_trigger: int | None = None,
                trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Keep ``table_name`` current by upserting each arriving file on ``key``.

    A file delivered as a folder of parts must arrive in one step, such as a rename, and is
    then taken as a whole; ``max_files_per_trigger`` would tear it apart.

    A later folder's version wins regardless of arrival order, and applying
    a batch twice changes nothing. Bad lines go to ``<table_name>_rejected``.
    ``table_name`` always reads as the latest version of every key.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    lines = stream_lines(spark, landing, dataset, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        step = f"{run}-{batch_id:012d}"
        checked = checked_rows(batch, dataset).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_step(store, table_name, good_versions(checked, key), dataset, key, step)
            rejects = (checked.filter(F.col("reason").isNotNull())
                       .select(F.lit(dataset.name).alias("dataset"), "folder", "line", "reason",
                               F.lit(step).alias("batch")))
            store.replace_partition(f"{table_name}_rejected", rejects, "batch", step)
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_key_census(spark: SparkSession, landing: str, datasets: Mapping[str, Dataset],
                     store: TableStore, table_name: str, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Running ``dataset, name, lines, none_lines, declared`` over arriving files.

    The counts are streaming aggregation state; each micro-batch, which takes all
    files and parts that have arrived, replaces ``table_name`` with the complete
    current counts. There are only as many counts as names, so few partitions hold them.
    """
    streams = []
    for d in datasets.values():
        parsed = with_string_record(stream_lines(spark, landing, d, max_files_per_trigger))
        streams.append(parsed.filter(F.col("status").isin(*LOADABLE))
                       .select(F.lit(d.name).alias("dataset"),
                               F.explode("record").alias("name", "value")))
    names = streams[0]
    for s in streams[1:]:
        names = names.unionByName(s)
    counts = names.groupBy("dataset", "name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("value") == "None").cast("long")).alias("none_lines"))
    declared = None
    for d in datasets.values():
        test = (F.col("dataset") == d.name) & F.array_contains(d.declared_array(), F.col("name"))
        declared = test if declared is None else declared | test

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        store.replace(table_name, batch.select("dataset", "name", "lines", "none_lines",
                                               declared.alias("declared")))

    writer = (counts.writeStream.outputMode("complete").foreachBatch(apply_batch)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(CENSUS_PARTITIONS))  # a stream keeps the settings it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(_PARTITIONS, before)
