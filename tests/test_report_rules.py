"""Reports and scoring jobs on small made-up inputs whose results can be worked out by hand."""

from __future__ import annotations

import hashlib
import math
import os
import time
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ferrule.operators import pages
from ferrule.plans import evergreen, headlines, rental
from ferrule.sources.tables import LINES_SCHEMA, read_table
from ferrule.streaming.records import start_record_scoring

DAY = 86_400_000
WORDS = {"b": "stocks market shares", "t": "robot chip software", "e": "film song actor", "m": "virus doctor clinic"}


def headline(category: str, title: str, story: str, published: str) -> str:
    return "\t".join(["1", title, "http://x", "Paper", category, story, "x", published])


def write_lines(spark, lines: list[str], path: str) -> None:
    spark.createDataFrame(list(enumerate(lines)), LINES_SCHEMA).repartition(3).write.parquet(path)


def in_train(key: str) -> bool:
    return int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8


def test_stories_stay_on_one_side(spark, scratch):
    stories = [f"S{i % 30} " for i in range(90)] + ["", "s1"]
    lines = [headline("b", "A title", s, "0") for s in stories] + ["1\tshort\tx\tPaper\tb", "1\ttoo\tshort", ""]
    write_lines(spark, lines, f"{scratch}/news_lines.parquet")
    got = {r["line_no"]: (r["story_id"], r["in_train"]) for r in headlines.news_story_split(spark, scratch).collect()}
    want = {i: (s or None, in_train(s or str(i))) for i, s in enumerate([*stories, ""])}
    assert got == want and {side for _, side in want.values()} == {True, False}


def test_category_shares_by_day_of_publication(spark, scratch):
    """Each category has words of its own, so every prediction is sure."""
    times = {"0": date(1970, 1, 1), str(DAY - 1): date(1970, 1, 1), str(DAY): date(1970, 1, 2), "": None,
             "12x": None, "123456789012345": None, " 5": None}
    lines, want = [], Counter()
    for i in range(40):
        for category, words in WORDS.items():
            published = list(times)[(i + i * len(words)) % len(times)]
            lines.append(headline(category, words, f"{category}{i}", published))
            name = {"b": "business", "t": "science and technology", "e": "entertainment", "m": "health"}[category]
            want[times[published], name] += 1
    write_lines(spark, lines, f"{scratch}/news_lines.parquet")
    rows = headlines.headline_category_drift(spark, scratch).collect()
    assert {(r["day"], r["category"]): r["n"] for r in rows} == want
    for r in rows:
        assert r["n_day"] == sum(n for (day, _), n in want.items() if day == r["day"])
        assert r["share"] == pytest.approx(r["n"] / r["n_day"])


def test_accuracy_by_host_adds_up_to_the_predictions(spark, small_dir):
    predicted = {r["line_no"]: r["prediction"] == r["label"] for r in evergreen.page_binary_predictions(spark, small_dir).collect()}
    want: dict[str, list[int]] = {}
    for r in evergreen.page_fields(spark, small_dir).collect():
        if r["line_no"] in predicted:
            host = r["fields"][0].split("://", 1)[-1]
            for end in "/:?#":
                host = host.split(end)[0]
            counts = want.setdefault(host.lower(), [0, 0])
            counts[0] += 1
            counts[1] += predicted[r["line_no"]]
    got = {r["host"]: [r["n"], r["n_match"]] for r in evergreen.page_host_accuracy(spark, small_dir).collect()}
    assert got == want and len(got) > 1


def test_raw_page_lines_are_scored_or_rejected(spark):
    def line(features: list[str], *label: str) -> str:
        return "\t".join(f'"{x}"' for x in ["http://x", "1", "text", "sports", *features, *label])

    numbers = ["3"] + ["0"] * 20 + ["?"]
    lines = [line(numbers, "1"), line(numbers), line(numbers, "x"), line(["?"] + numbers[1:], "0"), "  ",
             line(numbers, "1", "2"), line(["null"] + numbers[1:], "1")]
    frame = spark.createDataFrame(list(enumerate(lines)), LINES_SCHEMA)
    # Only the first feature has a weight: (3 - 1) / 4 * 2 = 1, and (0 - 1) / 4 * 2 = -0.5 where it is missing.
    got = {r[0]: r[1:] for r in pages.score_lines(frame, [2.0] + [0.0] * 21, [1.0] + [0.0] * 21, [4.0] + [1.0] * 21).collect()}
    up, down = pytest.approx(1 / (1 + math.exp(-1))), pytest.approx(1 / (1 + math.exp(0.5)))
    none = (None, None, None)
    assert got == {0: ("scored", 1.0, up, 1.0), 1: ("scored", None, up, 1.0), 2: ("scored", None, up, 1.0),
                   3: ("scored", 0.0, down, 0.0), 4: ("blank", *none), 5: ("field_count", *none), 6: ("bad_number", *none)}


def test_residuals_by_hour_are_those_of_the_predictions(spark, small_dir):
    hours = {r["instant"]: r["hr"] for r in rental.rental_valid_rows(spark, small_dir).collect()}
    residuals: dict[int, list[float]] = {}
    for r in rental.rental_linear_predictions(spark, small_dir).collect():
        residuals.setdefault(int(hours[r["instant"]]), []).append(r["label"] - r["prediction"])
    rows = rental.rental_residuals_by_hour(spark, small_dir).collect()
    assert {r["hour"]: r["n"] for r in rows} == {hour: len(x) for hour, x in residuals.items()}
    for r in rows:
        x = residuals[r["hour"]]
        mean = sum(x) / len(x)
        assert r["mean_residual"] == pytest.approx(mean, rel=1e-6, abs=1e-6)
        if len(x) > 1:
            assert r["std_residual"] == pytest.approx(math.sqrt(sum((v - mean) ** 2 for v in x) / (len(x) - 1)), rel=1e-6)


def test_record_scoring_resumes_without_duplicates(spark, small_dir, scratch):
    paths = rental.run_demand_job(spark, f"{small_dir}/rental_hours.parquet", f"{scratch}/job",
                                  f"{small_dir}/probe_records.parquet", with_trees=False)
    source = f"{scratch}/source"
    os.makedirs(source)
    records = read_table(spark, small_dir, "probe_records")
    for i in range(4):
        records.where(F.col("record_id") % 4 == i).write.parquet(f"{source}/probe_records-{i}.parquet")
    first = start_record_scoring(spark, source, paths["model"], f"{scratch}/out", max_files_per_trigger=1,
                                 available_now=False, processing_time="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and not all(q.lastProgress for q in first):
        time.sleep(0.5)
    for query in first:
        query.stop()
    for query in start_record_scoring(spark, source, paths["model"], f"{scratch}/out", max_files_per_trigger=1):
        query.awaitTermination()
    want = spark.read.parquet(paths["probe_scores"])
    scored, rejected = (spark.read.parquet(f"{scratch}/out/{name}") for name in ("scored", "quarantine"))
    assert sorted(scored.collect()) == sorted(want.where("status = 'scored'").select("record_id", "label", "prediction").collect())
    assert sorted(rejected.select("record_id", "status").collect()) == sorted(
        want.where("status != 'scored'").select("record_id", "status").collect())
