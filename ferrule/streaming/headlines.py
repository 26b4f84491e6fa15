"""Streaming headline ingest and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrule.operators import bayes, news
from ferrule.plans.headlines import load_headline_model, run_headline_job
from ferrule.sources.tables import LINES_SCHEMA, read_stream_table, table_path
from ferrule.workspace import new_run_dir


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 seconds")
    return writer.start()


def start_headline_ingest(spark: SparkSession, source_folder: str, out_dir: str,
                          table: str = "news_lines", max_files_per_trigger: int | None = None,
                          available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Parse raw lines as they arrive: ``<out>/parsed`` and ``<out>/quarantine``.

    Progress lives in ``<out>/_checkpoints``; restarting with the same
    ``out_dir`` resumes where the last committed batch ended.
    """
    out = out_dir.rstrip("/")
    lines = read_stream_table(spark, source_folder, table, LINES_SCHEMA, max_files_per_trigger)
    parsed, quarantine = news.split_news_lines(lines)
    return [_start(parsed, f"{out}/parsed", f"{out}/_checkpoints/parsed", available_now, processing_time),
            _start(quarantine, f"{out}/quarantine", f"{out}/_checkpoints/quarantine", available_now, processing_time)]


class HeadlineBatchScorer:
    """``foreachBatch`` function scoring one micro-batch with a fixed model.

    The IDF table and likelihoods are read from the model folder once, at
    construction, and cached; nothing is refitted from the stream.
    """

    def __init__(self, spark: SparkSession, model_dir: str, out_dir: str):
        idf, model = load_headline_model(spark, model_dir)
        self.idf = idf.persist()
        self.idf.count()
        model.likelihoods = model.likelihoods.persist()
        model.likelihoods.count()
        self.model = model
        self.out = out_dir.rstrip("/")

    def close(self) -> None:
        """Release the cached model tables once the stream has stopped."""
        self.idf.unpersist()
        self.model.likelihoods.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed, quarantine = news.split_news_lines(batch)
        rows = news.with_terms(news.with_tokens(parsed))
        scored = bayes.score_rows(rows, self.idf, self.model, keep=("line_no", "label"))
        result = scored.select("line_no", "label", "prediction",
                               news.decode_label(F.col("prediction")).alias("category"))
        result.write.mode("overwrite").parquet(f"{self.out}/scored/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{self.out}/quarantine/batch_id={batch_id}")


def start_headline_scoring(spark: SparkSession, source_folder: str, model_dir: str, out_dir: str,
                           table: str = "news_lines", max_files_per_trigger: int | None = None,
                           available_now: bool = True,
                           processing_time: str | None = None) -> tuple[StreamingQuery, HeadlineBatchScorer]:
    """Start scoring; returns the query and its scorer (``close()`` it after the stop)."""
    out = out_dir.rstrip("/")
    lines = read_stream_table(spark, source_folder, table, LINES_SCHEMA, max_files_per_trigger)
    scorer = HeadlineBatchScorer(spark, model_dir, out)
    writer = (lines.writeStream.foreachBatch(scorer)
              .option("checkpointLocation", f"{out}/_checkpoints/scoring"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 seconds")
    return writer.start(), scorer


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/scored").drop("batch_id")


def news_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "headline-ingest")
    for q in start_headline_ingest(spark, folder, out):
        q.awaitTermination()
    return spark.read.parquet(f"{out}/parsed")


def headline_scoring_stream(spark: SparkSession, folder: str) -> DataFrame:
    job_dir = new_run_dir(spark, "headline-job")
    paths = run_headline_job(spark, table_path(folder, "news_lines"), job_dir)
    out = new_run_dir(spark, "headline-scoring")
    query, scorer = start_headline_scoring(spark, folder, paths["model"], out)
    try:
        query.awaitTermination()
    finally:
        scorer.close()
    return read_scored(spark, out)
