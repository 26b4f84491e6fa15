"""Hourly-record validation, dictionary, encodings and record scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrule.operators import linear, rental
from ferrule.plans.rental import fit_linear
from ferrule.sources.tables import RENTAL_COLUMNS

SAMPLE = [
    "1,2030-05-04,1,0,1,0,0,6,0,1,0.5,0.25,0.75,0,4,12,16",
    "2,2030-05-04,1,0,1,1,0,6,0,1,0.52,0.27,0.8,0,9,31,40",
    "33,2030-05-05,1,0,1,9,0,0,0,2,0.38,0.35,0.7,0.2,2,18,20",
]


def _records(spark, lines):
    return spark.createDataFrame([tuple(x.split(",")) for x in lines], ", ".join(f"{c} string" for c in RENTAL_COLUMNS))


def codes(dictionary, column):
    return {r["value"]: r["idx"] for r in dictionary.table.where(F.col("column") == column).collect()}


def scorer_of(spark, dictionary, weights):
    return rental.LinearScorer.from_weights(dictionary, linear.weights_table(spark, weights, 1))


def test_dictionary_and_one_hot_of_sample_rows(spark):
    valid = rental.valid_rows(_records(spark, SAMPLE))
    table = rental.fit_dictionary(valid)
    d = rental.Dictionary.from_table(table)
    assert codes(d, "hr") == {"0": 0, "1": 1, "9": 2}
    vec = rental.one_hot_vectors(valid, d).where(F.col("instant") == "1").first()["features"]
    assert vec == [1, 1, 1, 1, 0, 0, 1, 0, 1, 1, 1, 0, 0.5, 0.25, 0.75, 0]
    offsets = {r["column"]: (r["cardinality"], r["offset"], r["width"]) for r in rental.offsets_table(table).collect()}
    assert offsets["season"] == (1, 0, 12) and offsets["hr"] == (3, 3, 12)


def test_values_sort_as_strings(spark):
    rows = [f"{i},2019-01-01,{1 + i % 4},0,{m},0,0,1,1,1,0.1,0.1,0.1,0.1,1,1,2" for i, m in enumerate(range(1, 13))]
    d = rental.Dictionary.from_table(rental.fit_dictionary(rental.valid_rows(_records(spark, rows))))
    assert sorted(codes(d, "mnth"), key=codes(d, "mnth").get) == ["1", "10", "11", "12", "2", "3", "4", "5",
                                                                    "6", "7", "8", "9"]
    assert codes(d, "season") == {"1": 0, "2": 1, "3": 2, "4": 3}


def test_invalid_rows_name_first_failing_column(spark):
    rows = [SAMPLE[0], SAMPLE[1].replace(",0.8,", ",,"), SAMPLE[2].replace(",0.38,", ",x,")]
    records = _records(spark, rows).withColumn("hum", F.when(F.col("instant") == "2", None).otherwise(F.col("hum")))
    valid, quarantine = rental.split_valid_rows(records)
    assert [r["instant"] for r in valid.collect()] == ["1"]
    assert {r["instant"]: r["failed_column"] for r in quarantine.collect()} == {"2": "hum", "33": "temp"}


def test_ordinal_reads_padded_codes(spark):
    valid = rental.valid_rows(_records(spark, [SAMPLE[2].replace(",9,", ",09,").replace("33,2011-01-02,1", "33,2011-01-02, 1")]))
    assert rental.ordinal_vectors(valid).first()["features"][:4] == [1.0, 0.0, 1.0, 9.0]


def test_record_scoring_statuses(spark):
    valid = rental.valid_rows(_records(spark, SAMPLE))
    d = rental.Dictionary.from_table(rental.fit_dictionary(valid))
    scorer = scorer_of(spark, d, [1.0] * (d.width + 4))
    probes = [(1, SAMPLE[0]), (2, SAMPLE[0].rsplit(",", 1)[0]), (3, SAMPLE[0].replace(",1,0,1,0,", ",5,0,1,0,", 1)),
              (4, SAMPLE[0].replace(",0.75,", ",,")), (5, SAMPLE[0] + ","), (6, SAMPLE[0].replace(",0,0,6,", ",00,0,6,", 1))]
    df = spark.createDataFrame(probes, "record_id bigint, line string")
    got = {r["record_id"]: (r["status"], r["label"], r["prediction"]) for r in rental.score_records(df, scorer).collect()}
    assert got[1] == ("scored", 16.0, pytest.approx(8 + 0.5 + 0.25 + 0.75))
    assert got[2][0] == "field_count" and got[5][0] == "scored"
    assert got[3] == ("unseen_category", None, None) and got[6][0] == "unseen_category"
    assert got[4][0] == "bad_number"


def test_split_keeps_copies_together(spark, small_dir):
    from ferrule.plans.rental import rental_train_test_split, rental_valid_rows
    split = rental_train_test_split(spark, small_dir)
    assert split.count() == split.select("instant").distinct().count()
    again = rental.with_split(rental_valid_rows(spark, small_dir).repartition(7)).select("instant", "in_train").distinct()
    assert again.count() == split.count()
    assert again.join(split, ["instant", "in_train"], "left_anti").count() == 0


def test_sparse_vectors_are_the_one_hot_vectors_and_fit_the_same_weights(spark, small_dir):
    from ferrule.plans.rental import rental_valid_rows
    valid = rental_valid_rows(spark, small_dir).cache()
    d = rental.Dictionary.from_table(rental.fit_dictionary(valid))

    def filled(row):
        dense = [0.0] * (d.width + 4)
        for at, value in zip(*row["features"]):
            dense[at] = value
        return row["instant"], dense, row["label"]

    dense, sparse = rental.one_hot_vectors(valid, d), rental.sparse_vectors(valid, d)
    assert sorted(map(filled, sparse.collect())) == sorted((r[0], list(r[1]), r[2]) for r in dense.collect())
    weights, taken = fit_linear(valid, d)
    again, steps = fit_linear(valid, d, wide=True)
    assert steps == taken and again == pytest.approx(weights, rel=1e-9, abs=1e-12)


def test_a_column_with_200000_values_fits_and_scores(spark):
    """Each value's demand is its own; a made-up column of stations stands in the hour's place."""
    n = 200_000
    rows = spark.range(2 * n).select(*[F.lit("1").alias(c) for c in rental.CATEGORY_COLUMNS if c != "hr"],
                                     F.col("id").cast("string").alias("instant"), (F.col("id") % n).cast("string").alias("hr"),
                                     *[F.lit(0.0).alias(c) for c in rental.NUMERIC_COLUMNS],
                                     (F.col("id") % n % 7).cast("double").alias("label"))
    d = rental.Dictionary.from_table(rental.fit_dictionary(rows))
    assert d.sizes["hr"] == n and d.table.agg(F.max("idx")).first()[0] == n - 1
    weights, taken = fit_linear(rows, d, wide=True, iterations=3)
    assert taken == 3 and len(weights) == n + 7 + 4
    scorer = scorer_of(spark, d, weights)
    known = rows.where("instant in ('5', '200005', '77777')")
    got = {r["hr"]: r["prediction"] for r in scorer.predict(known.unionByName(
        known.limit(1).withColumn("hr", F.lit("new")))).collect()}
    base, offset = sum(weights[[0, 1, 2, n + 3, n + 4, n + 5, n + 6]]), 3
    want = {value: pytest.approx(base + weights[offset + codes_of(d, value)]) for value in ("5", "77777")}
    assert got == want | {"new": None}


def codes_of(dictionary, hour):
    return dictionary.table.where((F.col("column") == "hr") & (F.col("value") == hour)).first()["idx"]
