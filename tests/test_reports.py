"""Raw-file ingest, telling words, monthly backtest, cross-validation, leakage figures and the streamed model."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.operators import linear
from ferrule.plans import evergreen, headlines, leakage, rental
from ferrule.sources.csv_files import read_header_csv
from ferrule.sources.tables import LINES_SCHEMA, RENTAL_COLUMNS, RENTAL_SCHEMA
from ferrule.streaming.headline_model import read_latest, start_headline_model


def headline(title: str, category: str, story: str = "s1") -> str:
    return "\t".join(["1", title, "http://x", "Paper", category, story, "x", "1400000000000"])


def news_lines(spark, lines: list[str], first: int = 0):
    return spark.createDataFrame([(first + i, line) for i, line in enumerate(lines)], LINES_SCHEMA).coalesce(1)


def hourly(day: str, hr: str = "1", cnt: str = "10", temp: str = "0.5") -> tuple:
    return ("7", day, "1", "0", "1", hr, "0", "3", "1", "1", temp, "0.5", "0.5", "0.1", "3", "7", cnt)


def test_text_files_are_numbered_through_and_only_line_feeds_end_lines(spark, scratch):
    os.mkdir(f"{scratch}/text")
    with open(f"{scratch}/text/a.txt", "w", newline="") as f:
        f.write(headline("one", "b") + "\r\n\nshort\tline\n")
    with open(f"{scratch}/text/b.txt", "w", newline="") as f:
        f.write(headline("two\rthree", "m") + "\n")
    rows = headlines.ingest_headline_files(spark, f"{scratch}/text").orderBy("line_no").collect()
    assert [(r.line_no, r.title, r.category, r.label) for r in rows] == [(0, "one", "b", 0.0), (3, "two\rthree", "m", 3.0)]


def test_csv_values_come_back_as_written(spark, scratch):
    os.mkdir(f"{scratch}/csv")
    record = [" 07 ", "2011-01-01", 'say "hi"', "a,b", "two\nlines", "0.50", "", *["x"] * 10]
    cells = [c if c.strip('",\n') == c and not set(c) & set(',"\n') else '"' + c.replace('"', '""') + '"' for c in record]
    for name in "ab":
        with open(f"{scratch}/csv/{name}.csv", "w", newline="") as f:
            f.write(",".join(RENTAL_COLUMNS) + "\n" + ",".join(cells) + "\n")
    rows = read_header_csv(spark, f"{scratch}/csv", RENTAL_SCHEMA).collect()
    assert [list(r) for r in rows] == [[c or None for c in record]] * 2


def test_telling_words_name_the_commonest_word_of_each_bucket(spark):
    lines = [headline("oil oil shares", "b")] * 20 + [headline("film shares", "e")] * 20
    rows = headlines.headline_rows(news_lines(spark, lines)).cache()
    n = {r.label: r["count"] for r in rows.where("in_train").groupBy("label").count().collect()}
    found = headlines.telling_words(rows, headlines.fit_headline_model(rows)).orderBy("label", "rank").collect()
    first = {r.label: (r.word, r.n) for r in found if r["rank"] == 1}
    assert first == {0.0: ("oil", 2 * n[0.0]), 2.0: ("film", n[2.0])}
    assert len(found) == 6  # three buckets hold training words
    one_class = headlines.headline_rows(news_lines(spark, lines[:20]))
    assert headlines.telling_words(one_class, headlines.fit_headline_model(one_class)).count() == 0


def test_monthly_backtest_fits_on_earlier_months_only(spark):
    days = ["2011-01-03", "2011-01-04", "2011-02-01", "2011-04-09", "2011-04-09", "2011-02-30", "later"]
    records = [hourly(d, hr=str(i % 3), cnt=str(10 * i + 5)) for i, d in enumerate(days)]
    got = {r.month: r for r in rental.monthly_backtest(spark.createDataFrame(records, RENTAL_SCHEMA)).collect()}
    assert {m: (r.n_train, r.n_test) for m, r in got.items()} == {"2011-02": (2, 1), "2011-04": (3, 2)}

    hours = np.array([i % 3 for i in range(5)])
    ones = np.ones((5, 7))  # every other category has a single value
    x = np.hstack([ones, np.eye(3)[hours], np.full((5, 1), 0.5), np.full((5, 2), 0.5), np.full((5, 1), 0.1)])
    y = 10.0 * np.arange(5) + 5
    w = np.zeros(x.shape[1])
    for t in range(1, 101):
        new = w - 0.01 / math.sqrt(t) * ((x[:3] @ w - y[:3]) @ x[:3]) / 3
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    e = y[3:] - x[3:] @ w
    april = got["2011-04"]
    assert (april.rmse, april.mae, april.bias) == pytest.approx((math.sqrt((e ** 2).mean()), abs(e).mean(), e.mean()))


def test_a_left_out_fold_does_not_shape_the_fit(spark):
    rng = np.random.default_rng(5)
    rows = [(float(i % 2), [float(v) for v in rng.normal(i % 2, 1, 3)], i % 5) for i in range(60)]
    data = spark.createDataFrame(rows, "label double, features array<double>, fold int")
    without = linear.Candidate("without", "features", left_out=2)
    everything = linear.Candidate("all", "features")
    linear.descend(data, [without, everything], 3)
    plain = linear.Candidate("plain", "features")
    linear.descend(data.where("fold != 2"), [plain], 3)
    assert without.weights == pytest.approx(plain.weights)
    assert without.weights != pytest.approx(everything.weights)


def test_cross_validation_saves_and_tests_the_chosen_step_only(spark, small_dir, scratch):
    points, scaler = evergreen._points_and_scaler(spark, small_dir)
    rows = evergreen.cross_validate_steps(points, scaler, f"{scratch}/model").collect()
    chosen = [r for r in rows if r.chosen]
    best = max(r.cv_area_under_roc for r in rows)
    assert [r.step for r in chosen] == [min(r.step for r in rows if r.cv_area_under_roc >= best - 1e-9)]
    assert all((r.test_accuracy is not None) == r.chosen for r in rows)
    direct, _ = evergreen.fit_single(points, features="scaled", step=chosen[0].step)
    saved, _ = linear.weights_from_table(spark.read.parquet(f"{scratch}/model/weights"))
    assert saved == pytest.approx(direct)


def test_unseen_categories_are_counted_apart(spark):
    records = [(str(i), *hourly("2011-01-03", hr=str(i % 2))[1:]) for i in range(40)]
    split = rental.rental.with_split(spark.createDataFrame(records, RENTAL_SCHEMA))
    test_id = split.where(~F.col("in_train")).agg(F.min("instant")).first()[0]
    records = [(r[0], *hourly("2011-01-03", hr="23")[1:]) if r[0] == test_id else r for r in records]
    everything, train = leakage.demand_figures(spark.createDataFrame(records, RENTAL_SCHEMA))
    assert (everything[5], train[5]) == (0, 1)
    assert train[4] == everything[4] - 1 and train[3] == everything[3]


def test_streamed_model_equals_the_batch_model_after_a_restart(spark, scratch):
    parts = [[headline("oil up", "b"), headline("film out", "e"), "short"] * 4, [headline("oil film", "m")] * 5]
    lines = [news_lines(spark, parts[0]), news_lines(spark, parts[1], first=12)]
    for i, part in enumerate(lines):
        part.write.parquet(f"{scratch}/in/news_lines-{i}.parquet")
        start_headline_model(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1).awaitTermination()
    start_headline_model(spark, f"{scratch}/in", f"{scratch}/out").awaitTermination()  # nothing new
    rows = headlines.headline_rows(lines[0].union(lines[1]))
    want = headlines.bayes.model_table(headlines.fit_headline_model(rows).stats)
    got = read_latest(spark, f"{scratch}/out", "bayes_model")
    both = want.alias("a").join(got.alias("b"), ["label", "bucket"], "full_outer")
    same = (F.abs(F.col("a.log_likelihood") - F.col("b.log_likelihood")) < 1e-9) & (
        F.abs(F.col("a.log_prior") - F.col("b.log_prior")) < 1e-9)
    assert both.count() == want.count() and both.where(~F.coalesce(same, F.lit(False))).count() == 0
