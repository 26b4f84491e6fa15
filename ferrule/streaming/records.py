"""Streaming scoring of raw hourly records with a saved demand model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrule.operators import rental
from ferrule.plans.rental import load_demand_model, run_demand_job
from ferrule.sources.tables import PROBE_RECORDS_SCHEMA, read_stream_table, table_path
from ferrule.workspace import new_run_dir


def start_record_scoring(spark: SparkSession, source_folder: str, model_dir: str, out_dir: str,
                         table: str = "probe_records", max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Score records as they arrive: ``<out>/scored`` and ``<out>/quarantine``.

    The model is read once, before the stream starts, and joined to the records;
    no state is kept, so both outputs go through the exactly-once file sink.
    """
    out = out_dir.rstrip("/")
    scorer = load_demand_model(spark, model_dir)
    records = read_stream_table(spark, source_folder, table, PROBE_RECORDS_SCHEMA, max_files_per_trigger)
    scored = rental.score_records(records, scorer)
    good = scored.where(F.col("status") == "scored").select("record_id", "label", "prediction")
    bad = scored.where(F.col("status") != "scored").select("record_id", "line", "status")
    queries = []
    for name, df in (("scored", good), ("quarantine", bad)):
        writer = (df.writeStream.format("parquet").option("path", f"{out}/{name}")
                  .option("checkpointLocation", f"{out}/_checkpoints/{name}").outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 seconds")
        queries.append(writer.start())
    return queries


def rental_record_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    job_dir = new_run_dir(spark, "demand-job")
    paths = run_demand_job(spark, table_path(folder, "rental_hours"), job_dir, with_trees=False)
    out = new_run_dir(spark, "record-scoring")
    for q in start_record_scoring(spark, folder, paths["model"], out):
        q.awaitTermination()
    return spark.read.parquet(f"{out}/scored")
