"""Ingest on arrival: append each landed CSV object's rows once to the raw lake tables.

The landed-object table is read as a file stream.  Each micro-batch keeps the create
events of ``.csv`` keys under a raw table and takes the earliest event of each object key
in the batch.  A registry table remembers, per key, the event time of the version that
was ingested.  A key is (re)ingested when it is new, or when the batch holds an earlier
create event than the one ingested (events can arrive out of time order); re-uploads and
repeated notifications add nothing, and ``removed`` events remove nothing.

Every output has one partition for each micro-batch, written as a whole even when it is
empty, so a batch that runs again after a failure replaces what it wrote before.  Rows carry
the event time of their version, and readers keep the version that the registry names: a key
whose earlier upload arrives late takes that upload's rows, or none if it holds no good line.
The stream's checkpoint records which batches are done, so a restart continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulake.plans.landing import create_events
from menulake.schemas import RAW_TABLE_COLUMNS
from menulake.sources.catalog import register_view
from menulake.sources.pipe_csv import parse_bodies
from menulake.streaming.source import parquet_stream


REGISTRY = "object_key string, event_time timestamp"
ROWS = "object_key string, event_time timestamp, table_name string, id bigint, fields array<string>"
QUARANTINE = "object_key string, event_time timestamp, line_no long, reason string, raw_line string"
CURRENT = "SELECT object_key, min(event_time) AS event_time FROM parquet.`{lake}/_ingested_keys` GROUP BY object_key"


def table_schema(table: str) -> str:
    """Columns of an ingested raw table: its own, and the object and version they came from."""
    columns = ", ".join(f"`{c}` string" for c in RAW_TABLE_COLUMNS[table][1:])
    return f"object_key string, event_time timestamp, id bigint, {columns}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the micro-batch's partition of an output, replacing what an earlier attempt left there."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def prepare_lake(spark: SparkSession, lake: str, database: str | None = None) -> None:
    """Give every output of ``lake`` an empty first partition, and name the tables in ``database``.

    The catalogued tables are views, which show each key's registered version at any time.
    """
    schemas = {"_ingested_keys": REGISTRY, "_rows": ROWS, "_quarantine": QUARANTINE} | {t: table_schema(t) for t in RAW_TABLE_COLUMNS}
    for name, schema in schemas.items():
        write_batch(spark.createDataFrame([], schema), f"{lake}/{name}", -1)
    for t, cols in RAW_TABLE_COLUMNS.items() if database else ():
        names = ", ".join(f"r.`{c}`" for c in (*cols, "object_key", "event_time"))
        register_view(spark, t, f"SELECT {names} FROM parquet.`{lake}/{t}` r LEFT SEMI JOIN ({CURRENT.format(lake=lake)}) k "
                      "ON r.object_key = k.object_key AND r.event_time = k.event_time", database)


def ingest_batch(batch: DataFrame, batch_id: int, lake: str, derive: Callable[[SparkSession, int], None] | None = None) -> None:
    """Process one micro-batch of landed-object events into the lake under ``lake``.

    ``derive`` writes what follows from the batch's rows, before readers are told that the rows count.
    """
    spark = batch.sparkSession
    events = create_events(batch)
    first = events.groupBy("object_key").agg(F.min(F.struct("event_time", "body", "table_name")).alias("_e"))
    first = first.select("object_key", "_e.event_time", "_e.body", "_e.table_name")
    registry = spark.read.schema(f"{REGISTRY}, batch_id bigint").parquet(f"{lake}/_ingested_keys")
    done = registry.where(F.col("batch_id") < batch_id).groupBy("object_key").agg(F.min("event_time").alias("_done"))
    first = first.join(done, "object_key", "left").where(
        F.col("_done").isNull() | (F.col("event_time") < F.col("_done"))).drop("_done")
    lines = parse_bodies(first, ["object_key", "event_time", "table_name"])
    lines.persist()
    try:
        good = lines.where(F.col("reason").isNull()).select("object_key", "event_time", "table_name", "id", "fields")
        write_batch(good, f"{lake}/_rows", batch_id)
        for t, cols in RAW_TABLE_COLUMNS.items():
            typed = good.where(F.col("table_name") == t).select(
                "object_key", "event_time", "id", *[F.col("fields")[i].alias(c) for i, c in enumerate(cols[1:])])
            write_batch(typed, f"{lake}/{t}", batch_id)
        bad = lines.where(F.col("reason").isNotNull()).select(
            "object_key", "event_time", "line_no", "reason", "raw_line")
        write_batch(bad, f"{lake}/_quarantine", batch_id)
        if derive:
            spark.catalog.refreshByPath(lake)
            derive(spark, batch_id)
        write_batch(first.select("object_key", "event_time"), f"{lake}/_ingested_keys", batch_id)
    finally:
        lines.unpersist()
    spark.catalog.refreshByPath(lake)


def start_ingest(spark: SparkSession, landed_path: str, lake: str, checkpoint: str, files_per_trigger: int = 100,
                 database: str | None = None, derive: Callable[[SparkSession, int], None] | None = None):
    """Start the ingest stream over the landed-object files at ``landed_path``; returns the query.

    With ``database`` the raw tables are catalogued there from the start and refreshed in each batch.
    """
    prepare_lake(spark, lake, database)
    stream = parquet_stream(spark, landed_path, files_per_trigger)
    return (stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, lake, derive))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ingested_rows(spark: SparkSession, lake: str) -> DataFrame:
    """All rows ingested so far: object_key, table_name, id, fields.

    Only each key's registered version (its earliest create event) counts, so a key whose
    earlier event arrived late and held no good line contributes no rows.
    """
    rows = spark.read.schema(ROWS).parquet(f"{lake}/_rows")
    return rows.join(spark.sql(CURRENT.format(lake=lake)), ["object_key", "event_time"], "left_semi").select(
        "object_key", "table_name", "id", "fields")
