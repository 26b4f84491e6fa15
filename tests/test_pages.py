"""Page-line validation, labeled points, statistics and scaling."""

from __future__ import annotations

import pytest

from ferrule.operators import pages


def _line(features, label="1", extra_fields=0, missing_field=False):
    parts = ['"http://x.example/a"', '"7"', '"{"title":"t","body":"b c"}"', '"news"']
    parts += [f'"{v}"' for v in features] + [f'"{label}"'] + ['"z"'] * extra_fields
    if missing_field:
        parts = parts[:-2] + parts[-1:]
    return "\t".join(parts)


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def test_validation_statuses(spark):
    good = ["0.5"] * 21 + ["?"]
    lines = [
        _line(good),
        "",
        "   \r",
        _line(good, missing_field=True),
        _line(good, extra_fields=1),
        "\t" + _line(good) + " \r",
        _line(["null"] + good[1:]),
        _line(good, label="?"),
        _line(["1e-3", "-1", "+2", ".5", "3."] + good[5:]),
    ]
    got = [(r["n_fields"], r["status"]) for r in
           pages.validate_page_lines(_lines(spark, lines)).orderBy("line_no").collect()]
    assert got == [(27, "kept"), (0, "blank"), (0, "blank"), (26, "field_count"), (28, "field_count"),
                   (27, "kept"), (27, "bad_number"), (27, "bad_number"), (27, "kept")]


def test_labeled_points_read_missing_as_zero(spark):
    feats = ["?", "2"] + ["0"] * 20
    validated = pages.validate_page_lines(_lines(spark, [_line(feats, label="0")]))
    r = pages.labeled_points(validated).first()
    assert r["label"] == 0.0 and r["features"][:2] == [0.0, 2.0] and r["n_missing"] == 1
    fields = pages.page_fields(validated).first()["fields"]
    assert fields[2] == "{title:t,body:b c}" and len(fields) == 27


def test_stats_and_scaling_known_rows(spark):
    df = spark.createDataFrame([([1.0, 5.0, 0.0],), ([2.0, 5.0, 0.0],), ([3.0, 5.0, 3.0],)], "features array<double>")
    stats = {r["j"]: r for r in pages.feature_stats(df, n_features=3).collect()}
    assert [stats[j]["mean"] for j in range(3)] == pytest.approx([2.0, 5.0, 1.0])
    assert [stats[j]["variance"] for j in range(3)] == pytest.approx([1.0, 0.0, 3.0])
    assert [stats[j]["nonzero"] for j in range(3)] == [3, 3, 1]
    scaler = pages.fit_scaler(df, n_features=3)
    means, stds = pages.scaler_arrays(scaler)
    assert stds[1] == 0.0
    first = pages.scale_features(df, means, stds).first()["scaled"]
    assert first == pytest.approx([-1.0, 0.0, -0.57735], abs=1e-5)


def test_scaled_features_have_unit_variance(spark, small_dir):
    from ferrule.plans.evergreen import page_scaled_points
    stats = pages.feature_stats(page_scaled_points(spark, small_dir), features_col="scaled").collect()
    for r in stats:
        assert r["mean"] == pytest.approx(0.0, abs=1e-9)
        assert r["variance"] == pytest.approx(1.0, abs=1e-9) or (r["max"] == 0.0 and r["min"] == 0.0)
