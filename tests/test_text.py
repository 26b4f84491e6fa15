"""Tokenizer, field splitting, dash trimming and hash buckets."""

from __future__ import annotations

from pyspark.sql import functions as F

from ferrule.functions.text import split_dropping_trailing, strip_control, tokenize, trim_trailing_dash
from ferrule.operators.news import bucket_counts, bucket_of, split_news_lines


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r["x"] for r in df.select(expr(F.col("t")).alias("x")).collect()]


def test_tokenize_known_cases(spark):
    cases = ["", "  ", "a b  ", " A  b", "a ,", "Carey's x,y", "a.\nB c"]
    expected = [[""], [], ["a", "b"], ["", "a", "", "b"], ["a", ""], ["careys", "xy"], ["a.\nb", "c"]]
    assert _one(spark, cases, tokenize) == expected


def test_tokenize_null_title_is_null(spark):
    assert _one(spark, [None], tokenize) == [None]


def test_tokenize_lowers_each_word_as_if_alone(spark):
    # A capital sigma's small form depends on the letters around it. Made-up words.
    titles = ["ΟΔΟΣ ΣΑΣ, Σ Σ'Α ΑΣ' Β", "İI İ ǅ", "ΑΣ ΑΣ ΑΣ\u0301 Α", ", ' ,", "' "]
    alone = _one(spark, titles, lambda c: F.transform(
        split_dropping_trailing(c, " "), lambda t: F.translate(F.lower(t), ",'", "")))
    assert _one(spark, titles, tokenize) == alone


def test_split_drops_only_trailing_empty_parts(spark):
    got = _one(spark, ["", "\t\t", "a\tb\t\t", "\ta", "a\t\tb"], lambda c: split_dropping_trailing(c, "\t"))
    assert got == [[""], [], ["a", "b"], ["", "a"], ["a", "", "b"]]


def test_trailing_dash(spark):
    got = _one(spark, ["a-", "a--", "-", "a-\n", "a- ", "a—", "plain"], trim_trailing_dash)
    assert got == ["a", "a-", "", "a-\n", "a- ", "a—", "plain"]


def test_strip_control_removes_tabs_and_carriage_returns(spark):
    assert _one(spark, ["\t a b \r", "\x01x\x00"], strip_control) == ["a b", "x"]


def test_buckets_match_known_values(spark):
    got = _one(spark, ["stocks", "mariah", "a", "four", ""], bucket_of)
    assert got == [3206, 9151, 3170, 1243, 3372]


def test_bucket_counts_add_repeats(spark):
    got = _one(spark, ["stocks stocks a", "", "  "], lambda c: bucket_counts(tokenize(c)))
    assert [[(r["bucket"], r["count"]) for r in x] for x in got] == [[(3170, 1.0), (3206, 2.0)], [(3372, 1.0)], []]


def test_bucket_counts_long_title(spark):
    # A title of a few thousand words stays row-local and exact.
    words = " ".join(f"w{i % 37}" for i in range(3000))
    got = _one(spark, [words], lambda c: bucket_counts(tokenize(c)))[0]
    assert sum(r["count"] for r in got) == 3000.0


def test_news_lines_parse_and_quarantine(spark):
    rows = [
        (0, "1\tTitle A\turl\tpub\tb\tstory\thost\t123"),
        (1, "2\tTitle B\turl\tpub\t e\tstory"),
        (2, "3\tshort\turl"),
        (3, ""),
        (4, "4\tT\tu\tp\tm\t\t\t"),
        (5, "5\tT\tu\tp\tx\ts\th\t1\textra"),
    ]
    lines = spark.createDataFrame(rows, "line_no bigint, line string")
    parsed, quarantine = split_news_lines(lines)
    got = {r["line_no"]: (r["title"], r["category"], r["label"]) for r in parsed.collect()}
    assert got == {0: ("Title A", "b", 0.0), 1: ("Title B", " e", -1.0), 4: ("T", "m", 3.0), 5: ("T", "x", -1.0)}
    q = {r["line_no"]: r["n_fields"] for r in quarantine.collect()}
    assert q == {2: 3, 3: 1}
