"""DuckDB SQL stating what the headline queries return.

Each constant is one SELECT over the raw tables (``news_lines``,
``probe_headlines``) registered as views under their names.  The bucket of
a token is Spark's 32-bit Murmur3 (seed 42) of its UTF-8 bytes, written out
in SQL: whole little-endian 4-byte words first, then each trailing byte as
its own sign-extended word, finalized with the byte length.
"""

from __future__ import annotations


def java_split(text: str, delimiter: str) -> str:
    """SQL for a split that drops trailing empty parts (``''`` gives ``['']``)."""
    stripped = f"regexp_replace({text}, {delimiter} || '+$', '')"
    return (f"(CASE WHEN {text} = '' THEN ['']::VARCHAR[] "
            f"WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({stripped}, {delimiter}) END)")


def holdout(key_sql: str, seed: int = 123, fraction: float = 0.8) -> str:
    return (f"(('0x' || substr(md5('{seed}:' || ({key_sql})::VARCHAR), 1, 8))::BIGINT "
            f"/ 4294967296.0 < {fraction})")


# Lines split on tab, titles and category codes, labels, split flag.
PARSED_CTE = f"""
split_lines AS (
  SELECT line_no, {java_split('line', 'chr(9)')} AS parts FROM news_lines
),
parsed AS (
  SELECT line_no, parts[2] AS title, parts[5] AS category,
         (CASE parts[5] WHEN 'b' THEN 0.0 WHEN 't' THEN 1.0 WHEN 'e' THEN 2.0 WHEN 'm' THEN 3.0
          ELSE -1.0 END)::DOUBLE AS label,
         {holdout('line_no')} AS in_train
  FROM split_lines WHERE len(parts) >= 5
)"""

TOKENS_CTE = f"""
tokens AS (
  SELECT line_no, label, in_train,
         list_transform({java_split('title', "' '")},
                        lambda t: replace(replace(lower(t), ',', ''), '''', '')) AS tokens
  FROM parsed
)"""


def murmur_bucket_cte(name: str, source: str, num_buckets: int = 10000) -> str:
    """CTE ``name(tok, bucket)`` for the distinct ``tok`` values of ``source``."""
    return f"""
{name}_bytes AS (
  SELECT tok, list_transform(range(octet_length(encode(tok))),
                             lambda i: ('0x' || substr(hex(encode(tok)), 2 * i + 1, 2))::BIGINT) AS bytes
  FROM (SELECT DISTINCT tok FROM {source})
),
{name}_words AS (
  SELECT tok, len(bytes) AS n,
    list_concat(
      list_transform(range(len(bytes) // 4),
        lambda k: (bytes[4 * k + 1] + bytes[4 * k + 2] * 256 + bytes[4 * k + 3] * 65536
                   + bytes[4 * k + 4] * 16777216)::UHUGEINT),
      list_transform(bytes[len(bytes) - len(bytes) % 4 + 1:],
        lambda x: (CASE WHEN x >= 128 THEN x + 4294967040 ELSE x END)::UHUGEINT)) AS ks
  FROM {name}_bytes
),
{name}_k1 AS (
  SELECT tok, n, list_transform(
      list_transform(list_transform(ks, lambda k: (k * 3432918353) % 4294967296),
                     lambda v: ((v << 15) | (v >> 17)) % 4294967296),
      lambda v: (v * 461845907) % 4294967296) AS ks
  FROM {name}_words
),
{name}_h AS (
  SELECT tok, n, list_reduce(ks, lambda acc, k:
      list_transform([xor(acc, k)],
                     lambda x: ((((x << 13) | (x >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296)[1],
      42::UHUGEINT) AS h
  FROM {name}_k1
),
{name}_f1 AS (SELECT tok, xor(h, n::UHUGEINT) AS h FROM {name}_h),
{name}_f2 AS (SELECT tok, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM {name}_f1),
{name}_f3 AS (SELECT tok, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM {name}_f2),
{name}_f4 AS (SELECT tok, xor(h, h >> 16) AS h FROM {name}_f3),
{name} AS (
  SELECT tok, (((CASE WHEN h >= 2147483648 THEN h::HUGEINT - 4294967296 ELSE h::HUGEINT END)
                % {num_buckets} + {num_buckets}) % {num_buckets})::INTEGER AS bucket
  FROM {name}_f4
)"""


# Term counts, IDF over all parsed rows, TF-IDF values.
TFIDF_CTE = f"""
tok_long AS (SELECT line_no, unnest(tokens) AS tok FROM tokens),
{murmur_bucket_cte('buckets', 'tok_long')},
term_counts AS (
  SELECT line_no, bucket, count(*)::DOUBLE AS count
  FROM tok_long JOIN buckets USING (tok) GROUP BY line_no, bucket
),
doc_freq AS (SELECT bucket, count(*) AS df FROM term_counts GROUP BY bucket),
idf AS (
  SELECT b.bucket::INTEGER AS bucket, coalesce(d.df, 0)::BIGINT AS df,
         ln(((SELECT count(*) FROM parsed) + 1)::DOUBLE / (coalesce(d.df, 0) + 1)::DOUBLE) AS idf
  FROM range(10000) b(bucket) LEFT JOIN doc_freq d ON d.bucket = b.bucket
),
tfidf AS (
  SELECT line_no, bucket, count * idf AS value FROM term_counts JOIN idf USING (bucket)
)"""


def bayes_model_cte(lam_sql: str = "1.0", lam_table: str | None = None) -> str:
    """CTE ``model(lam, label, bucket, log_prior, log_likelihood)``."""
    lams = f"SELECT * FROM {lam_table}" if lam_table else f"SELECT {lam_sql}::DOUBLE AS lam"
    return f"""
lams AS ({lams}),
train_vals AS (
  SELECT t.label, v.bucket, v.value FROM tfidf v JOIN tokens t USING (line_no) WHERE t.in_train
),
sums AS (SELECT label, bucket, sum(value) AS s FROM train_vals GROUP BY label, bucket),
classes AS (SELECT label, count(*) AS n_c FROM tokens WHERE in_train GROUP BY label),
totals AS (
  SELECT c.label, c.n_c, coalesce((SELECT sum(s) FROM sums WHERE sums.label = c.label), 0.0) AS t
  FROM classes c
),
model AS (
  SELECT l.lam, c.label, b.bucket::INTEGER AS bucket,
         ln((c.n_c + l.lam) / ((SELECT sum(n_c) FROM classes) + (SELECT count(*) FROM classes) * l.lam)) AS log_prior,
         ln((coalesce(s.s, 0.0) + l.lam) / (c.t + 10000 * l.lam)) AS log_likelihood
  FROM lams l CROSS JOIN totals c CROSS JOIN range(10000) b(bucket)
  LEFT JOIN sums s ON s.label = c.label AND s.bucket = b.bucket
)"""


SCORES_CTE = """
test_rows AS (SELECT line_no, label FROM tokens WHERE NOT in_train),
priors AS (SELECT DISTINCT lam, label AS class, log_prior FROM model),
contrib AS (
  SELECT m.lam, v.line_no, m.label AS class, sum(v.value * m.log_likelihood) AS s
  FROM tfidf v JOIN test_rows r USING (line_no) JOIN model m ON m.bucket = v.bucket
  GROUP BY m.lam, v.line_no, m.label
),
scores AS (
  SELECT p.lam, r.line_no, r.label, p.class, p.log_prior + coalesce(c.s, 0.0) AS score
  FROM test_rows r CROSS JOIN priors p
  LEFT JOIN contrib c ON c.line_no = r.line_no AND c.class = p.class AND c.lam = p.lam
),
predictions AS (
  SELECT lam, line_no, label, class AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY lam, line_no ORDER BY score DESC, class ASC) AS rn FROM scores)
  WHERE rn = 1
)"""

NEWS_PREVIEW_SQL = """
SELECT count(*)::BIGINT AS n_lines, arg_min(line, line_no) AS first_line FROM news_lines
"""

NEWS_LINE_FIELDS_SQL = f"WITH {PARSED_CTE}\nSELECT line_no, title, category, label FROM parsed"

NEWS_TITLE_TOKENS_SQL = (f"WITH {PARSED_CTE}, {TOKENS_CTE}\n"
                         "SELECT line_no, tokens, len(tokens)::INTEGER AS n_tokens FROM tokens")

TITLE_DASH_TRIM_SQL = f"""WITH {PARSED_CTE}
SELECT line_no, CASE WHEN suffix(title, '-') THEN left(title, length(title) - 1) ELSE title END AS trimmed
FROM parsed"""

NEWS_TRAIN_TEST_SPLIT_SQL = f"WITH {PARSED_CTE}\nSELECT line_no, in_train FROM parsed"

NEWS_TERM_COUNTS_SQL = f"WITH {PARSED_CTE}, {TOKENS_CTE}, {TFIDF_CTE}\nSELECT line_no, bucket, count FROM term_counts"

NEWS_IDF_WEIGHTS_SQL = f"WITH {PARSED_CTE}, {TOKENS_CTE}, {TFIDF_CTE}\nSELECT bucket, df, idf FROM idf"

NEWS_TFIDF_VECTORS_SQL = f"WITH {PARSED_CTE}, {TOKENS_CTE}, {TFIDF_CTE}\nSELECT line_no, bucket, value FROM tfidf"

_MODEL = f"WITH {PARSED_CTE}, {TOKENS_CTE}, {TFIDF_CTE}, {bayes_model_cte()}"

NEWS_BAYES_MODEL_SQL = f"{_MODEL}\nSELECT label, bucket, log_prior, log_likelihood FROM model"

NEWS_BAYES_CLASS_SCORES_SQL = f"{_MODEL}, {SCORES_CTE}\nSELECT line_no, class AS label, score FROM scores"

NEWS_BAYES_PREDICTIONS_SQL = f"{_MODEL}, {SCORES_CTE}\nSELECT line_no, label, prediction FROM predictions"

NEWS_CLASS_MATCH_COUNTS_SQL = f"""{_MODEL}, {SCORES_CTE}
SELECT label, count(*)::BIGINT AS n, count(*) FILTER (WHERE prediction = label)::BIGINT AS n_match,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM predictions GROUP BY label"""

NEWS_BAYES_JOB_SQL = f"""{_MODEL}, {SCORES_CTE}
SELECT (SELECT count(*) FROM tokens WHERE in_train)::BIGINT AS n_train,
       count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE floor(label + 0.5) = floor(prediction + 0.5))::BIGINT AS n_match,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE floor(label + 0.5) = floor(prediction + 0.5)) / count(*) END AS accuracy,
       avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse
FROM predictions"""

NEWS_SMOOTHING_SWEEP_SQL = f"""WITH grid(lam) AS (VALUES (0.0001), (0.001), (0.01), (0.1), (1.0), (10.0)),
{PARSED_CTE}, {TOKENS_CTE}, {TFIDF_CTE}, {bayes_model_cte(lam_table='grid')}, {SCORES_CTE},
points AS (
  SELECT lam, label AS score, count(*) FILTER (WHERE prediction > 0.5) AS pos,
         count(*) FILTER (WHERE prediction <= 0.5) AS neg
  FROM predictions GROUP BY lam, label
),
cum AS (
  SELECT lam, score,
         sum(pos) OVER (PARTITION BY lam ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS ctp,
         sum(neg) OVER (PARTITION BY lam ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cfp,
         sum(pos) OVER (PARTITION BY lam) AS p, sum(neg) OVER (PARTITION BY lam) AS n
  FROM points
),
rates AS (
  SELECT lam, score, p, n,
         CASE WHEN p = 0 THEN 0.0 ELSE ctp / p END AS tpr, CASE WHEN n = 0 THEN 0.0 ELSE cfp / n END AS fpr
  FROM cum
),
segs AS (
  SELECT lam, p, n,
         (fpr - coalesce(lag(fpr) OVER (PARTITION BY lam ORDER BY score DESC), 0.0))
         * (tpr + coalesce(lag(tpr) OVER (PARTITION BY lam ORDER BY score DESC), 0.0)) / 2 AS a
  FROM rates
),
auc AS (
  SELECT lam, CASE WHEN max(p) = 0 THEN 0.0 WHEN max(n) = 0 THEN 1.0 ELSE sum(a) END AS legacy_auc
  FROM segs GROUP BY lam
),
acc AS (SELECT lam, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM predictions GROUP BY lam)
SELECT acc.lam::DOUBLE AS lambda, accuracy, legacy_auc FROM acc JOIN auc USING (lam)"""

HEADLINE_CLASSIFICATION_SQL = f"""{_MODEL},
probe_tokens AS (
  SELECT probe_id, title,
         list_transform({java_split('title', "' '")},
                        lambda t: replace(replace(lower(t), ',', ''), '''', '')) AS tokens
  FROM probe_headlines
),
probe_long AS (SELECT probe_id, unnest(tokens) AS tok FROM probe_tokens),
{murmur_bucket_cte('probe_buckets', 'probe_long')},
probe_values AS (
  SELECT probe_id, bucket, count(*)::DOUBLE * any_value(idf) AS value
  FROM probe_long JOIN probe_buckets USING (tok) JOIN idf USING (bucket) GROUP BY probe_id, bucket
),
priors AS (SELECT DISTINCT label AS class, log_prior FROM model),
contrib AS (
  SELECT v.probe_id, m.label AS class, sum(v.value * m.log_likelihood) AS s
  FROM probe_values v JOIN model m ON m.bucket = v.bucket GROUP BY v.probe_id, m.label
),
scores AS (
  SELECT p.probe_id, p.title, c.class, c.log_prior + coalesce(x.s, 0.0) AS score
  FROM probe_tokens p CROSS JOIN priors c LEFT JOIN contrib x ON x.probe_id = p.probe_id AND x.class = c.class
),
best AS (
  SELECT probe_id, title, class FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY score DESC, class ASC) AS rn FROM scores)
  WHERE rn = 1
)
SELECT probe_id, CASE WHEN title IS NULL THEN NULL ELSE class END AS prediction,
       CASE WHEN title IS NULL THEN NULL WHEN class = 0 THEN 'business' WHEN class = 1 THEN 'science and technology'
            WHEN class = 2 THEN 'entertainment' WHEN class = 3 THEN 'health' ELSE 'unknown' END AS category
FROM best"""

HEADLINE_SCORING_STREAM_SQL = f"""{_MODEL}, {SCORES_CTE.replace("WHERE NOT in_train", "")}
SELECT line_no, label, prediction,
       CASE WHEN prediction = 0 THEN 'business' WHEN prediction = 1 THEN 'science and technology'
            WHEN prediction = 2 THEN 'entertainment' WHEN prediction = 3 THEN 'health' ELSE 'unknown' END AS category
FROM predictions"""

NEWS_INGEST_STREAM_SQL = NEWS_LINE_FIELDS_SQL
