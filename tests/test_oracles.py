"""Every query that has DuckDB SQL stating its result is compared with it.

Doubles are rounded to 12 significant digits and 6 places, rows compared as
multisets.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from ferrule.plans import evergreen, headlines, rental
from ferrule.plans.oracles import oracle_queries
from ferrule.streaming import headlines as headline_streams
from ferrule.streaming import records as record_streams

MODULES = (headlines, evergreen, rental, headline_streams, record_streams)


def _function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return repr(v)
        # 12 significant digits first: a large sum (a variance of 5e7, say)
        # carries no more than that across summation orders.
        return round(float(f"{v:.12g}"), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(small_dir, f)}')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, duck, small_dir, name):
    df = _function(name)(spark, small_dir)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    res = duck.execute(oracle_queries()[name])
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert df.columns == [d[0] for d in res.description]
    assert got == expected


ODD_CHECKED = ("news_line_fields", "news_title_tokens", "title_dash_trim", "news_term_counts", "news_idf_weights",
               "page_line_validation", "page_labeled_points", "page_feature_stats", "rental_valid_rows",
               "rental_category_dictionary", "rental_one_hot_vectors", "rental_ordinal_vectors",
               "rental_train_test_split", "rental_preview")


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con, folder


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_query_matches_sql_on_dirty_tables(spark, odd_duck, name):
    # The odd tables hold nulls, repeated rows and repeated keys.
    con, folder = odd_duck
    df = _function(name)(spark, folder)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    expected = sorted((tuple(_norm(x) for x in r) for r in con.execute(oracle_queries()[name]).fetchall()), key=repr)
    assert got == expected
