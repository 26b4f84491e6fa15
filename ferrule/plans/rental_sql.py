"""DuckDB SQL stating what the hourly-record parsing and encoding queries return.

Reads the raw ``rental_hours`` table registered as a view under its name.
"""

from __future__ import annotations

from ferrule.plans.descent_sql import descent_cte, dot_sql
from ferrule.plans.headlines_sql import holdout, java_split

CATEGORY_COLUMNS = ("season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit")
NUMERIC_COLUMNS = ("temp", "atemp", "hum", "windspeed")
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '')"


def _is_number(c: str) -> str:
    return f"coalesce(regexp_full_match({_trim(c)}, '{NUMBER_RE}'), false)"


_VALID_CONDITION = " AND ".join(
    [f"{c} IS NOT NULL" for c in CATEGORY_COLUMNS + NUMERIC_COLUMNS + ("cnt",)]
    + [_is_number(c) for c in NUMERIC_COLUMNS + ("cnt",)])

VALID_CTE = f"""
valid AS (
  SELECT instant, {", ".join(CATEGORY_COLUMNS)},
         {", ".join(f"{_trim(c)}::DOUBLE AS {c}" for c in NUMERIC_COLUMNS)},
         {_trim('cnt')}::DOUBLE AS label
  FROM rental_hours WHERE {_VALID_CONDITION}
),
dictionary AS (
  SELECT column_name AS "column", value,
         (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::BIGINT AS idx
  FROM (SELECT DISTINCT column_name, value FROM (
          UNPIVOT (SELECT {", ".join(CATEGORY_COLUMNS)} FROM valid)
          ON {", ".join(CATEGORY_COLUMNS)} INTO NAME column_name VALUE value))
),
positions(column_name, position) AS (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORY_COLUMNS))}),
offsets AS (
  SELECT p.column_name AS "column", p.position::INTEGER AS position,
         coalesce(d.cardinality, 0)::BIGINT AS cardinality,
         (coalesce(sum(coalesce(d.cardinality, 0)) OVER (ORDER BY p.position ROWS BETWEEN UNBOUNDED PRECEDING
                                                          AND 1 PRECEDING), 0))::BIGINT AS "offset",
         (sum(coalesce(d.cardinality, 0)) OVER ())::BIGINT AS width
  FROM positions p LEFT JOIN (SELECT "column", count(*) AS cardinality FROM dictionary GROUP BY "column") d
       ON d."column" = p.column_name
)"""


_JOINS = "\n".join(
    f"JOIN dictionary d_{c} ON d_{c}.\"column\" = '{c}' AND d_{c}.value = v.{c}" for c in CATEGORY_COLUMNS)

_CARDS = ", ".join(
    f"max(CASE WHEN \"column\" = '{c}' THEN cardinality END) AS card_{c}" for c in CATEGORY_COLUMNS)

_ONE_HOT = "list_concat(" + ", ".join(
    [f"list_transform(range(card_{c}), lambda i: CASE WHEN i = idx_{c} THEN 1.0 ELSE 0.0 END)"
     for c in CATEGORY_COLUMNS]
    + ["[" + ", ".join(NUMERIC_COLUMNS) + "]"]) + ")"

ENCODED_CTE = f"""
cards AS (SELECT {_CARDS} FROM offsets),
indexed AS (
  SELECT v.*, {", ".join(f"d_{c}.idx AS idx_{c}" for c in CATEGORY_COLUMNS)}
  FROM valid v
  {_JOINS}
),
encoded AS (SELECT instant, {_ONE_HOT} AS features, label FROM indexed CROSS JOIN cards)"""


RENTAL_VALID_ROWS_SQL = f"WITH {VALID_CTE}\nSELECT * FROM valid"

RENTAL_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY TRY_CAST(instant AS BIGINT) NULLS LAST, instant)::INTEGER AS rank,
       instant, dteday, hr, cnt, (SELECT count(*) FROM rental_hours)::BIGINT AS n_rows
FROM rental_hours ORDER BY TRY_CAST(instant AS BIGINT) NULLS LAST, instant LIMIT 5"""

RENTAL_CATEGORY_DICTIONARY_SQL = f"WITH {VALID_CTE}\nSELECT \"column\", value, idx FROM dictionary"

RENTAL_CATEGORY_OFFSETS_SQL = f"WITH {VALID_CTE}\nSELECT * FROM offsets"

RENTAL_ONE_HOT_VECTORS_SQL = f"WITH {VALID_CTE}, {ENCODED_CTE}\nSELECT instant, features, label FROM encoded"

RENTAL_ORDINAL_VECTORS_SQL = f"""WITH {VALID_CTE}
SELECT instant, [{", ".join(f"{_trim(c)}::DOUBLE" for c in CATEGORY_COLUMNS)},
                 {", ".join(NUMERIC_COLUMNS)}] AS features, label
FROM valid WHERE {" AND ".join(_is_number(c) for c in CATEGORY_COLUMNS)}"""

RENTAL_TRAIN_TEST_SPLIT_SQL = f"""WITH {VALID_CTE}
SELECT instant, {holdout('instant')} AS in_train FROM (SELECT DISTINCT instant FROM valid)"""


# ---- least-squares fit, predictions, metrics and record scoring -------------


FIT_CTE = f"""
split_points AS (SELECT e.*, {holdout('e.instant')} AS in_train FROM encoded e),
train AS (SELECT features AS x, label AS y FROM split_points WHERE in_train),
test AS (SELECT instant, features, label FROM split_points WHERE NOT in_train),
cands(cand, step, reg, iters) AS (VALUES ('linear', 0.01, 0.0, 100)),
{descent_cte('gd', 'train', 'cands', 'squared', 'tr.x', '(SELECT max(width) + 4 FROM offsets)')},
final_w AS (SELECT g.w, g.t FROM gd g JOIN gd_final f ON f.cand = g.cand AND f.t_final = g.t),
predictions AS (SELECT te.instant, te.label, {dot_sql('te.features', 'fw.w')} AS prediction FROM test te, final_w fw)"""

_FITTED = f"WITH RECURSIVE {VALID_CTE}, {ENCODED_CTE}, {FIT_CTE}"

RENTAL_LINEAR_WEIGHTS_SQL = f"""{_FITTED}
SELECT (j - 1)::INTEGER AS j, w[j] AS weight, t::INTEGER AS iterations FROM final_w, range(1, len(w) + 1) r(j)"""

RENTAL_LINEAR_PREDICTIONS_SQL = f"{_FITTED}\nSELECT instant, label, prediction FROM predictions"

RENTAL_MODEL_ROUNDTRIP_SQL = f"{_FITTED}\nSELECT instant, label, prediction, prediction AS reloaded_prediction FROM predictions"

RENTAL_LINEAR_JOB_SQL = f"""{_FITTED}
SELECT (SELECT count(*) FROM train)::BIGINT AS n_train, count(*)::BIGINT AS n_test,
       avg((label - prediction) ** 2) AS mse, sqrt(avg((label - prediction) ** 2)) AS rmse,
       avg(abs(label - prediction)) AS mae,
       CASE WHEN count(*) = 0 THEN NULL
            WHEN count(*) FILTER (WHERE prediction < -1) > 0 THEN 'NaN'::DOUBLE
            WHEN count(*) FILTER (WHERE prediction = -1) > 0 THEN 'Infinity'::DOUBLE
            ELSE sqrt(avg((ln(1.0 + label) - ln(1.0 + prediction)) ** 2)) END AS rmsle,
       count(*) FILTER (WHERE prediction <= -1)::BIGINT AS n_invalid
FROM predictions"""

_RECORD_JOINS = "\n".join(
    f"LEFT JOIN dictionary r_{c} ON r_{c}.\"column\" = '{c}' AND r_{c}.value = p.parts[{i + 3}]"
    for i, c in enumerate(CATEGORY_COLUMNS))

_RECORD_ONE_HOT = "list_concat(" + ", ".join(
    [f"list_transform(range(card_{c}), lambda i: CASE WHEN i = r_{c}.idx THEN 1.0 ELSE 0.0 END)"
     for c in CATEGORY_COLUMNS]
    + ["[" + ", ".join(f"TRY_CAST(p.parts[{11 + i}] AS DOUBLE)" for i in range(4)) + "]"]) + ")"

_RECORD_NUMBERS_OK = " AND ".join(
    f"coalesce(regexp_full_match(p.parts[{k}], '{NUMBER_RE}'), false)" for k in (11, 12, 13, 14, 17))

_RECORD_KNOWN = " AND ".join(f"r_{c}.idx IS NOT NULL" for c in CATEGORY_COLUMNS)

RECORDS_CTE = f"""
record_parts AS (SELECT record_id, line, {java_split('line', "','")} AS parts FROM probe_records),
record_status AS (
  SELECT p.record_id, p.line,
         CASE WHEN len(p.parts) <> 17 THEN 'field_count'
              WHEN NOT ({_RECORD_KNOWN}) THEN 'unseen_category'
              WHEN NOT ({_RECORD_NUMBERS_OK}) THEN 'bad_number'
              ELSE 'scored' END AS status,
         CASE WHEN len(p.parts) = 17 AND {_RECORD_KNOWN} THEN {_RECORD_ONE_HOT} END AS features,
         TRY_CAST(p.parts[17] AS DOUBLE) AS label_value
  FROM record_parts p CROSS JOIN cards
  {_RECORD_JOINS}
),
record_scores AS (
  SELECT s.record_id, s.status,
         CASE WHEN s.status = 'scored' THEN s.label_value END AS label,
         CASE WHEN s.status = 'scored' THEN {dot_sql('s.features', 'fw.w')} END AS prediction
  FROM record_status s, final_w fw
)"""

RENTAL_RECORD_SCORING_SQL = f"{_FITTED}, {RECORDS_CTE}\nSELECT record_id, status, label, prediction FROM record_scores"

RENTAL_RECORD_SCORING_STREAM_SQL = (f"{_FITTED}, {RECORDS_CTE}\n"
                                    "SELECT record_id, label, prediction FROM record_scores WHERE status = 'scored'")
