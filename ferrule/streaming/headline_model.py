"""Keeping the headline model current from a stream of raw lines.

IDF weights change with every line, and with them what earlier lines add to
the model.  So the stream keeps plain counts, which only ever add up: lines,
lines by bucket, and training lines and terms by class.  Each micro-batch adds
its counts to those of the batch before and derives the model from the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferrule.operators import bayes, news
from ferrule.operators.common import broadcast_bounded
from ferrule.plans.headlines import headline_rows
from ferrule.sources.models import write_table
from ferrule.sources.tables import LINES_SCHEMA, read_stream_table
from ferrule.workspace import new_run_dir

KEYS = ("kind", "label", "bucket")


def model_counts(rows: DataFrame) -> DataFrame:
    """``(kind, label, bucket, n)``: everything the model needs to know of the rows.

    kind is ``lines``, ``lines_with_bucket``, ``class_lines`` or
    ``class_terms``; the last two count training rows only.
    """
    def entry(kind, label=None, bucket=None, n=1):
        return F.struct(F.lit(kind).alias("kind"), F.lit(label).cast("double").alias("label"),
                        F.lit(bucket).cast("int").alias("bucket"), F.lit(n).cast("bigint").alias("n"))

    label = F.col("label")
    every = F.concat(F.array(entry("lines")),
                     F.transform("terms", lambda t: entry("lines_with_bucket", bucket=t["bucket"])))
    training = F.concat(F.array(entry("class_lines", label)),
                        F.transform("terms", lambda t: entry("class_terms", label, t["bucket"], t["count"])))
    entries = F.when(F.col("in_train"), F.concat(every, training)).otherwise(every)
    return rows.select(F.explode(entries).alias("e")).groupBy(*[F.col(f"e.{k}").alias(k) for k in KEYS]).agg(
        F.sum("e.n").alias("n"))


def model_from_counts(counts: DataFrame) -> tuple[DataFrame, bayes.ClassStats]:
    """IDF weights and class statistics that the counted rows would give."""
    def of(kind):
        return counts.where(F.col("kind") == kind)

    n_lines = of("lines").agg(F.sum("n")).first()[0] or 0
    idf = news.idf_table(of("lines_with_bucket").select("bucket", F.col("n").alias("df")), n_lines)
    sums = (of("class_terms").join(broadcast_bounded(idf, news.NUM_BUCKETS), "bucket")
            .select("label", "bucket", (F.col("n") * F.col("idf")).alias("s")))
    n_rows = {r["label"]: r["n"] for r in of("class_lines").collect()}
    totals = {r["label"]: r["t"] for r in sums.groupBy("label").agg(F.sum("s").alias("t")).collect()}
    return idf, bayes.ClassStats(sorted(n_rows), n_rows, {c: totals.get(c, 0.0) for c in n_rows}, sums)


class HeadlineModelUpdater:
    """``foreachBatch`` function that adds one micro-batch to the model.

    A batch that runs again after a failure starts from the same earlier counts
    and replaces its own tables, so no line counts twice.
    """

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def _table(self, name: str, batch_id: int) -> str:
        return f"{self.out}/{name}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts = model_counts(headline_rows(batch))
        if batch_id > 0:
            earlier = batch.sparkSession.read.parquet(self._table("counts", batch_id - 1))
            counts = counts.unionByName(earlier).groupBy(*KEYS).agg(F.sum("n").alias("n"))
        counts = write_table(counts, self._table("counts", batch_id), mode="overwrite")
        idf, stats = model_from_counts(counts)
        write_table(idf, self._table("idf_weights", batch_id), mode="overwrite")
        if stats.labels:  # no model before the first training line
            write_table(bayes.model_table(stats), self._table("bayes_model", batch_id), mode="overwrite")


def start_headline_model(spark: SparkSession, source_folder: str, out_dir: str, table: str = "news_lines",
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Keep ``<out>/idf_weights`` and ``<out>/bayes_model`` current; restart with the same ``out_dir`` to resume."""
    lines = read_stream_table(spark, source_folder, table, LINES_SCHEMA, max_files_per_trigger)
    writer = (lines.writeStream.foreachBatch(HeadlineModelUpdater(out_dir))
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoints/model"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The newest version of ``idf_weights`` or ``bayes_model``."""
    versions = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def news_model_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The model after all lines of the table have arrived as a stream."""
    out = new_run_dir(spark, "headline-model-stream")
    start_headline_model(spark, folder, out).awaitTermination()
    return read_latest(spark, out, "bayes_model")
