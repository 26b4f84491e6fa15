"""Headline categorization: parse, tokenize, hash, IDF, Naive Bayes, word vectors.

``run_headline_job`` is the whole job (what a scheduler runs); the other
functions are its steps, each returning one DataFrame for a table folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.holdout import in_train
from ferrule.functions.text import split_dropping_trailing
from ferrule.operators import bayes, metrics, news
from ferrule.operators.common import spread
from ferrule.operators.embeddings import fit_word_vectors, similar_words
from ferrule.operators.sampling import first_line_summary
from ferrule.sources.lines import read_lines
from ferrule.sources.models import load_model, save_model, write_table
from ferrule.sources.tables import read_table, table_path
from ferrule.workspace import new_run_dir, stored, work_root


def headline_rows(lines: DataFrame) -> DataFrame:
    """Parsed rows with tokens, row-local bucket counts and the split flag."""
    rows = news.with_tokens(news.parse_news_lines(lines))
    return news.with_split(news.with_terms(rows))


@dataclass
class HeadlineModel:
    idf: DataFrame          # (bucket, df, idf)
    stats: bayes.ClassStats
    model: bayes.BayesModel


def fit_headline_model(rows: DataFrame, smoothing: float = bayes.DEFAULT_SMOOTHING,
                       idf_rows: DataFrame | None = None) -> HeadlineModel:
    """IDF over ``idf_rows`` (by default all rows, test rows included), Naive Bayes on training rows."""
    work_root(rows.sparkSession)
    idf = news.fit_idf(rows if idf_rows is None else idf_rows).checkpoint()
    train = rows.where(F.col("in_train"))
    values = news.tfidf_terms(train, idf, keep=("label",))
    stats = bayes.class_stats(train.select("label"), values)
    return HeadlineModel(idf, stats, bayes.BayesModel.from_stats(stats, smoothing))


def holdout_predictions(rows: DataFrame, fitted: HeadlineModel) -> DataFrame:
    test = rows.where(~F.col("in_train"))
    scored = bayes.score_rows(test, fitted.idf, fitted.model, keep=("line_no", "label"))
    return scored.select("line_no", "label", "prediction")


def classify_titles(titles: DataFrame, idf: DataFrame, model: bayes.BayesModel,
                    key: str = "probe_id", title_col: str = "title") -> DataFrame:
    """``(key, prediction, category)`` for raw titles; a null title gets nulls."""
    rows = news.with_terms(news.with_tokens(titles.select(key, title_col), title_col))
    rows = rows.withColumn("_missing", F.col(title_col).isNull())
    scored = bayes.score_rows(rows, idf, model, keep=(key, "_missing"))
    prediction = F.when(F.col("_missing"), F.lit(None).cast("double")).otherwise(F.col("prediction"))
    return scored.select(key, prediction.alias("prediction")).withColumn(
        "category", news.decode_label(F.col("prediction")))


def smoothing_sweep(rows: DataFrame, fitted: HeadlineModel,
                    grid: tuple[float, ...] = bayes.SMOOTHING_GRID) -> DataFrame:
    """``(lambda, accuracy, legacy_auc)`` for every smoothing value.

    One scoring pass gives every candidate's predictions; both metrics come
    from one small table of counts per candidate and true label.
    """
    test = rows.where(~F.col("in_train"))
    preds = bayes.sweep_predictions(test, fitted.idf, fitted.stats, list(grid))
    positive = F.col("prediction") > 0.5
    points = (preds.groupBy("lambda", F.col("label").alias("score"))
              .agg(F.count(F.when(positive, 1)).alias("pos"), F.count(F.when(~positive, 1)).alias("neg"),
                   F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct")))
    acc = points.groupBy("lambda").agg(
        (F.sum("correct") / (F.sum("pos") + F.sum("neg"))).alias("accuracy"))
    auc = metrics.roc_area_from_counts(points, ["lambda"], "score").withColumnRenamed("area_under_roc", "legacy_auc")
    return acc.join(auc, "lambda", "left").select("lambda", "accuracy", "legacy_auc")


def telling_words(rows: DataFrame, fitted: HeadlineModel, top: int = 20) -> DataFrame:
    """The ``top`` buckets that speak most for each category, with their commonest training word.

    A bucket's lift is its log likelihood in the category less the highest in
    any other class.  Buckets without a training word are left out.
    """
    counts = rows.where(F.col("in_train")).select(F.explode("tokens").alias("word")).groupBy("word").count()
    words = (counts.groupBy(news.bucket_of(F.col("word")).alias("bucket"))
             .agg(F.min(F.struct((-F.col("count")).alias("minus_n"), "word")).alias("best")))
    classes = (bayes.model_table(fitted.stats).groupBy("bucket")
               .agg(F.collect_list(F.struct("label", "log_likelihood")).alias("classes")))
    each = classes.join(words, "bucket").select("bucket", "best", "classes", F.explode("classes").alias("c"))
    others = F.filter("classes", lambda x: x["label"] != F.col("c.label"))
    lift = F.col("c.log_likelihood") - F.array_max(F.transform(others, lambda x: x["log_likelihood"]))
    lifts = each.select(F.col("c.label").alias("label"), "bucket", F.col("best.word").alias("word"),
                        (-F.col("best.minus_n")).alias("n"), lift.alias("lift"))
    order = Window.partitionBy("label").orderBy(F.round("lift", 9).desc(), "bucket")  # at most one row for each bucket
    return (lifts.where(F.col("label").isin(list(news.LABEL_NAMES)) & F.col("lift").isNotNull())
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("label", "rank", "bucket", "word", "n", "lift"))


def ingest_headline_files(spark: SparkSession, path: str) -> DataFrame:
    """Parsed lines of text files with their split; lines too short to parse are written to a quarantine table."""
    lines = stored(read_lines(spark, path), "headline-lines")  # numbering takes two scans of the files
    parsed, quarantine = news.split_news_lines(lines)
    stored(quarantine, "news-quarantine")
    return news.with_split(parsed)


def job_metrics(fitted: HeadlineModel, predictions: DataFrame) -> DataFrame:
    """Training rows (counted while fitting) and the hold-out class-code errors."""
    n_train = fitted.stats.n_total
    errors = metrics.class_code_errors(predictions)
    return errors.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "n_match",
                         "accuracy", "mse", "rmse")


def save_headline_model(folder: str, fitted: HeadlineModel, smoothing: float = bayes.DEFAULT_SMOOTHING) -> str:
    return save_model(folder, {"idf_weights": fitted.idf,
                               "bayes_model": bayes.model_table(fitted.stats, smoothing)})


def load_headline_model(spark: SparkSession, folder: str) -> tuple[DataFrame, bayes.BayesModel]:
    parts = load_model(spark, folder, ["idf_weights", "bayes_model"])
    return parts["idf_weights"], bayes.BayesModel.from_table(parts["bayes_model"])


def run_headline_job(spark: SparkSession, lines_path: str, out_dir: str,
                     probe_headlines_path: str | None = None,
                     probe_words_path: str | None = None) -> dict[str, str]:
    """The whole headline job; returns the paths of the tables it wrote.

    Writes: ``lines`` (numbered), ``preview`` (line count, first line), ``quarantine`` (lines with
    fewer than five fields), ``model/idf_weights`` and ``model/bayes_model``,
    ``predictions`` (test rows), ``metrics``, ``smoothing_sweep``, and when
    probes are given ``probe_classification``, ``word_vectors`` and
    ``similar_words``.
    """
    out = out_dir.rstrip("/")
    paths = {}
    lines = write_table(spread(read_lines(spark, lines_path)), paths.setdefault("lines", f"{out}/lines"))
    first_line_summary(lines).write.parquet(paths.setdefault("preview", f"{out}/preview"))
    news.news_quarantine(lines).write.parquet(paths.setdefault("quarantine", f"{out}/quarantine"))
    rows = write_table(headline_rows(lines), paths.setdefault("rows", f"{out}/rows"))
    fitted = fit_headline_model(rows)
    save_headline_model(paths.setdefault("model", f"{out}/model"), fitted)
    predictions = write_table(holdout_predictions(rows, fitted), paths.setdefault("predictions", f"{out}/predictions"))
    job_metrics(fitted, predictions).write.parquet(paths.setdefault("metrics", f"{out}/metrics"))
    smoothing_sweep(rows, fitted).write.parquet(paths.setdefault("smoothing_sweep", f"{out}/smoothing_sweep"))
    if probe_headlines_path:
        probes = spark.read.parquet(probe_headlines_path)
        classify_titles(probes, fitted.idf, fitted.model).write.parquet(
            paths.setdefault("probe_classification", f"{out}/probe_classification"))
    if probe_words_path:
        vectors = write_table(fit_word_vectors(rows), paths.setdefault("word_vectors", f"{out}/word_vectors"))
        words = spark.read.parquet(probe_words_path).select(F.lower("word").alias("query"))
        similar_words(vectors, words).write.parquet(paths.setdefault("similar_words", f"{out}/similar_words"))
    return paths


# ---- one DataFrame per step, over a folder of input tables -----------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "news_lines"))


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return headline_rows(_lines(spark, folder))


def _stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written once to the work folder, for steps that fit and then score.

    Fitting runs several aggregates over the rows; reading the written table
    spares re-parsing and re-tokenizing the raw lines for each of them.
    """
    return write_table(_rows(spark, folder), f"{new_run_dir(spark, 'headline-rows')}/rows")


def news_preview(spark: SparkSession, folder: str) -> DataFrame:
    return first_line_summary(read_table(spark, folder, "news_lines"))


def news_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines; the lines too short to parse are written to a quarantine table."""
    stored(news.news_quarantine(_lines(spark, folder)), "news-quarantine")
    return _parsed(spark, folder)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return news.parse_news_lines(_lines(spark, folder))


def news_title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return news.with_tokens(_parsed(spark, folder)).select("line_no", "tokens", "n_tokens")


def title_dash_trim(spark: SparkSession, folder: str) -> DataFrame:
    from ferrule.functions.text import trim_trailing_dash
    return _parsed(spark, folder).select("line_no", trim_trailing_dash(F.col("title")).alias("trimmed"))


def news_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return news.explode_terms(_rows(spark, folder))


def news_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The bucket weights, read from the folder of the headline model that they were saved with."""
    model = save_headline_model(f"{new_run_dir(spark, 'headline-model')}/model", fit_headline_model(_stored_rows(spark, folder)))
    return load_model(spark, model, ["idf_weights"])["idf_weights"]


def news_tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    rows = _rows(spark, folder)
    return news.tfidf_terms(rows, news.fit_idf(rows))


def news_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return news.with_split(_parsed(spark, folder)).select("line_no", "in_train")


def news_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    fitted = fit_headline_model(_stored_rows(spark, folder))
    return stored(bayes.model_table(fitted.stats), "bayes-model")


def news_bayes_class_scores(spark: SparkSession, folder: str) -> DataFrame:
    rows = _stored_rows(spark, folder)
    fitted = fit_headline_model(rows)
    scored = bayes.score_rows(rows.where(~F.col("in_train")), fitted.idf, fitted.model)
    return bayes.class_scores_long(scored, fitted.model)


def news_bayes_predictions(spark: SparkSession, folder: str) -> DataFrame:
    rows = _stored_rows(spark, folder)
    return stored(holdout_predictions(rows, fit_headline_model(rows)), "headline-predictions")


def news_class_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.match_counts(news_bayes_predictions(spark, folder))


def news_bayes_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    rows = _stored_rows(spark, folder)
    fitted = fit_headline_model(rows)
    model_dir = f"{new_run_dir(spark, 'headline-model')}/model"
    save_headline_model(model_dir, fitted)
    idf2, model2 = load_headline_model(spark, model_dir)
    saved = bayes.model_table(fitted.stats)
    reloaded = spark.read.parquet(f"{model_dir}/bayes_model")
    same_model = (saved.alias("a").join(reloaded.alias("b"), ["label", "bucket"], "full_outer")
                  .agg(F.bool_and(F.coalesce((F.col("a.log_prior") == F.col("b.log_prior"))
                                             & (F.col("a.log_likelihood") == F.col("b.log_likelihood")),
                                             F.lit(False))).alias("ok")).first()["ok"])
    same_idf = (fitted.idf.alias("a").join(idf2.alias("b"), "bucket", "full_outer")
                .agg(F.bool_and(F.coalesce(F.col("a.idf") == F.col("b.idf"), F.lit(False))).alias("ok"))
                .first()["ok"])
    test = rows.where(~F.col("in_train"))
    before = bayes.score_rows(test, fitted.idf, fitted.model).select("line_no", "prediction")
    after = bayes.score_rows(test, idf2, model2).select("line_no", F.col("prediction").alias("reloaded_prediction"))
    return (before.join(after, "line_no", "full_outer")
            .select("line_no", "prediction", "reloaded_prediction",
                    F.lit(bool(same_model and same_idf)).alias("same_model")))


def headline_classification(spark: SparkSession, folder: str) -> DataFrame:
    fitted = fit_headline_model(_stored_rows(spark, folder))
    return classify_titles(read_table(spark, folder, "probe_headlines"), fitted.idf, fitted.model)


def news_smoothing_sweep(spark: SparkSession, folder: str) -> DataFrame:
    rows = _stored_rows(spark, folder)
    return stored(smoothing_sweep(rows, fit_headline_model(rows)), "smoothing-sweep")


def news_vocabulary_size_approx(spark: SparkSession, folder: str) -> DataFrame:
    return news.vocabulary_size(news.with_tokens(_parsed(spark, folder)))


def news_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    rows = news.with_tokens(_parsed(spark, folder))
    return write_table(fit_word_vectors(rows), f"{new_run_dir(spark, 'word-vectors')}/word_vectors")


def news_similar_words(spark: SparkSession, folder: str) -> DataFrame:
    vectors = news_word_vectors(spark, folder)
    words = read_table(spark, folder, "probe_words").select(F.lower("word").alias("query"))
    return similar_words(vectors, words)


def news_bayes_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "headline-job")
    paths = run_headline_job(spark, table_path(folder, "news_lines"), out,
                             table_path(folder, "probe_headlines"), table_path(folder, "probe_words"))
    return spark.read.parquet(paths["metrics"])


def news_telling_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 words that speak most strongly for each category, to explain predictions."""
    rows = _stored_rows(spark, folder)
    return telling_words(rows, fit_headline_model(rows))


def news_story_split(spark: SparkSession, folder: str) -> DataFrame:
    return story_split(_lines(spark, folder))


def story_split(lines: DataFrame) -> DataFrame:
    """Training or test by story, so that headlines of one story share a side.

    A line without a story id is a story of its own.
    """
    parts = lines.select("line_no", split_dropping_trailing(F.col("line"), "\t").alias("parts"))
    story = F.nullif(F.get(F.col("parts"), news.STORY_FIELD), F.lit(""))
    return (parts.where(F.size("parts") >= news.MIN_FIELDS).select("line_no", story.alias("story_id"))
            .withColumn("in_train", in_train(F.coalesce("story_id", F.col("line_no").cast("string")))))


def headline_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each predicted category per day of publication, by the saved headline model."""
    rows = _stored_rows(spark, folder)
    model_dir = f"{new_run_dir(spark, 'headline-model')}/model"
    save_headline_model(model_dir, fit_headline_model(rows))
    idf, model = load_headline_model(spark, model_dir)
    published = F.get(split_dropping_trailing(F.col("line"), "\t"), news.TIME_FIELD)
    seconds = F.when(published.rlike(r"\A[0-9]{1,14}\z"), F.floor(published.cast("bigint") / 1000))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    days = _lines(spark, folder).select("line", "line_no", day.alias("day"))
    texts = (days.select("line_no", "day", split_dropping_trailing(F.col("line"), "\t").alias("parts"))
             .where(F.size("parts") >= news.MIN_FIELDS)
             .select("line_no", "day", F.get(F.col("parts"), 1).alias("title")))
    texts = news.with_terms(news.with_tokens(texts))
    scored = bayes.score_rows(texts, idf, model, keep=("line_no", "day"))
    counts = (scored.groupBy("day", news.decode_label(F.col("prediction")).alias("category"))
              .agg(F.count("*").alias("n")))
    n_day = F.sum("n").over(Window.partitionBy("day"))  # a few categories for each day
    return counts.select("day", "category", "n", n_day.alias("n_day"), (F.col("n") / n_day).alias("share"))
