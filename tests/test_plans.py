"""Plan shape: no row-at-a-time Python, no needless shuffles, scans pruned."""

from __future__ import annotations

from ferrule.operators import bayes, news
from ferrule.operators.embeddings import word_counts
from ferrule.plans.headlines import fit_headline_model, headline_rows
from ferrule.plans.rental import rental_one_hot_vectors
from ferrule.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_needs_no_shuffle_and_no_row_at_a_time_python(spark, small_dir):
    rows = headline_rows(read_table(spark, small_dir, "news_lines"))
    fitted = fit_headline_model(rows)
    scored = bayes.score_rows(rows, fitted.idf, fitted.model)
    plan = _plan(scored)
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_term_counts_need_no_shuffle(spark, small_dir):
    rows = headline_rows(read_table(spark, small_dir, "news_lines"))
    plan = _plan(news.explode_terms(rows))
    assert "Exchange" not in plan


def test_exploding_terms_computes_them_once(spark, small_dir):
    rows = headline_rows(read_table(spark, small_dir, "news_lines"))
    idf = spark.createDataFrame([(1, 1.0)], "bucket int, idf double")
    for exploded in (news.tfidf_terms(rows, idf), news.explode_terms(rows)):
        assert _plan(exploded).count("pmod(hash(") == 1


def test_counting_words_tokenizes_once(spark, small_dir):
    rows = news.with_tokens(news.parse_news_lines(read_table(spark, small_dir, "news_lines")))
    assert _plan(word_counts(rows)).count("lower(") == 1


def test_one_hot_moves_no_records(spark, small_dir):
    plan = _plan(rental_one_hot_vectors(spark, small_dir)).replace("BroadcastExchange", "")  # the dictionary's values
    assert "Exchange" not in plan and "Python" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    from ferrule.plans.rental import rental_preview
    plan = _plan(rental_preview(spark, small_dir))
    assert "ReadSchema: struct<instant:string,dteday:string,hr:string,cnt:string>" in plan
