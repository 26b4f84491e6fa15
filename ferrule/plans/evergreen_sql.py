"""DuckDB SQL stating what the page parsing and statistics queries return.

Reads the raw ``page_lines`` table registered as a view under its name.
"""

from __future__ import annotations

from ferrule.plans.descent_sql import binary_metrics_select, descent_cte, dot_sql
from ferrule.plans.headlines_sql import holdout

NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

VALIDATED_CTE = f"""
trimmed AS (
  SELECT line_no, regexp_replace(regexp_replace(line, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '') AS s
  FROM page_lines
),
counted AS (
  SELECT line_no, s, CASE WHEN s = '' THEN 0 ELSE len(string_split(s, chr(9))) END AS n_fields FROM trimmed
),
fielded AS (
  SELECT line_no, n_fields,
         CASE WHEN n_fields = 27 THEN list_transform(string_split(s, chr(9)), lambda x: replace(x, '"', '')) END AS fields
  FROM counted
),
validated AS (
  SELECT line_no, n_fields::INTEGER AS n_fields, fields,
         CASE WHEN n_fields = 0 THEN 'blank'
              WHEN n_fields <> 27 THEN 'field_count'
              WHEN NOT (list_bool_and(list_transform(fields[5:26],
                          lambda x: x = '?' OR regexp_full_match(x, '{NUMBER_RE}')))
                        AND regexp_full_match(fields[27], '{NUMBER_RE}')) THEN 'bad_number'
              ELSE 'kept' END AS status
  FROM fielded
),
points AS (
  SELECT line_no, fields[27]::DOUBLE AS label,
         list_transform(fields[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE x::DOUBLE END) AS features,
         len(list_filter(fields[5:26], lambda x: x = '?'))::INTEGER AS n_missing,
         {holdout('line_no')} AS in_train
  FROM validated WHERE status = 'kept'
),
long AS (
  SELECT line_no, label, (j - 1)::INTEGER AS j, features[j] AS x
  FROM points, range(1, 23) r(j)
),
scaler AS (
  SELECT j, avg(x) AS mean, coalesce(stddev_samp(x), 0.0) AS std FROM long GROUP BY j
)"""

PAGE_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY line_no)::INTEGER AS rank, line_no, line,
       (SELECT count(*) FROM page_lines)::BIGINT AS n_lines
FROM page_lines ORDER BY line_no LIMIT 10"""

PAGE_LINE_VALIDATION_SQL = f"WITH {VALIDATED_CTE}\nSELECT line_no, n_fields, status FROM validated"

PAGE_FIELDS_SQL = f"WITH {VALIDATED_CTE}\nSELECT line_no, fields FROM validated WHERE status IN ('kept', 'bad_number')"

PAGE_LABELED_POINTS_SQL = f"WITH {VALIDATED_CTE}\nSELECT line_no, label, features, n_missing FROM points"

PAGE_FEATURE_STATS_SQL = f"""WITH {VALIDATED_CTE}
SELECT j, count(*)::BIGINT AS n, avg(x) AS mean, var_samp(x) AS variance, max(x) AS max, min(x) AS min,
       count(*) FILTER (WHERE x <> 0.0)::BIGINT AS nonzero
FROM long GROUP BY j"""

PAGE_SCALER_MODEL_SQL = f"WITH {VALIDATED_CTE}\nSELECT j, mean, std FROM scaler"

PAGE_SCALED_POINTS_SQL = f"""WITH {VALIDATED_CTE},
scaled AS (
  SELECT l.line_no, l.label, l.j, CASE WHEN s.std = 0.0 THEN 0.0 ELSE (l.x - s.mean) / s.std END AS v
  FROM long l JOIN scaler s USING (j)
)
SELECT line_no, any_value(label) AS label, list(v ORDER BY j) AS scaled FROM scaled GROUP BY line_no"""

PAGE_TRAIN_TEST_SPLIT_SQL = f"WITH {VALIDATED_CTE}\nSELECT line_no, in_train FROM points"


# ---- fitted models, predictions and hold-out metrics -----------------------


SCALED_CTE = """
scaled_points AS (
  SELECT l.line_no, any_value(l.label) AS label, any_value(p.in_train) AS in_train, any_value(p.features) AS features,
         list(CASE WHEN s.std = 0.0 THEN 0.0 ELSE (l.x - s.mean) / s.std END ORDER BY l.j) AS scaled
  FROM long l JOIN scaler s USING (j) JOIN points p USING (line_no) GROUP BY l.line_no
),
train AS (SELECT features AS x_raw, scaled AS x_scaled, label AS y FROM scaled_points WHERE in_train),
test AS (SELECT line_no, features AS x_raw, scaled AS x_scaled, label FROM scaled_points WHERE NOT in_train)"""

_FEATURES = "(CASE c.feat WHEN 'raw' THEN tr.x_raw ELSE tr.x_scaled END)"


def _fit(cands_values: str, loss: str = "logistic") -> str:
    return (f"WITH RECURSIVE {VALIDATED_CTE}, {SCALED_CTE},\n"
            f"cands(cand, feat, step, reg, iters) AS (VALUES {cands_values}),\n"
            f"{descent_cte('gd', 'train', 'cands', loss, _FEATURES, '22')}")


def _weights_rows(cand: str) -> str:
    return f"""
SELECT (j - 1)::INTEGER AS j, w[j] AS weight, t::INTEGER AS iterations
FROM (SELECT g.w, g.t FROM gd g JOIN gd_final f ON f.cand = g.cand AND f.t_final = g.t WHERE g.cand = '{cand}'),
     range(1, 23) r(j)"""


def _runs_metrics(runs_values: str) -> str:
    """Per run ``(run, cand, feat, iterations)``: counts over the test rows."""
    return f""",
runs(run, cand, feat, n_iter) AS (VALUES {runs_values}),
run_weights AS (
  SELECT r.run, r.feat, g.w FROM runs r JOIN gd_final f ON f.cand = r.cand
  JOIN gd g ON g.cand = r.cand AND g.t = least(r.n_iter, f.t_final)
),
run_preds AS (
  SELECT rw.run, te.label,
         CASE WHEN {dot_sql("(CASE rw.feat WHEN 'raw' THEN te.x_raw ELSE te.x_scaled END)", "rw.w")} > 0.0
              THEN 1.0 ELSE 0.0 END AS prediction
  FROM run_weights rw, test te
),
run_counts AS (
  SELECT r.run, count(p.run) AS n,
         count(*) FILTER (WHERE p.label > 0.5 AND p.prediction > 0.5) AS tp,
         count(*) FILTER (WHERE p.label <= 0.5 AND p.prediction > 0.5) AS fp,
         count(*) FILTER (WHERE p.label > 0.5 AND p.prediction <= 0.5) AS fn,
         count(*) FILTER (WHERE p.label <= 0.5 AND p.prediction <= 0.5) AS tn,
         count(*) FILTER (WHERE p.label = p.prediction) AS correct
  FROM runs r LEFT JOIN run_preds p ON p.run = r.run GROUP BY r.run
),
run_metrics AS ({binary_metrics_select('run_counts', 'run')})"""


PAGE_LOGISTIC_WEIGHTS_SQL = _fit("('raw', 'raw', 1.0, 0.0, 100)") + _weights_rows("raw")

PAGE_SVM_WEIGHTS_SQL = _fit("('raw', 'raw', 1.0, 0.01, 100)", "hinge") + _weights_rows("raw")

PAGE_BINARY_PREDICTIONS_SQL = _fit("('raw', 'raw', 1.0, 0.0, 100)") + f""",
final_w AS (SELECT g.w FROM gd g JOIN gd_final f ON f.cand = g.cand AND f.t_final = g.t)
SELECT line_no, label, margin, CASE WHEN margin > 0.0 THEN 1.0 ELSE 0.0 END AS prediction
FROM (SELECT te.line_no, te.label, {dot_sql('te.x_raw', 'fw.w')} AS margin FROM test te, final_w fw)"""


def _job(loss: str, reg: float) -> str:
    return (_fit(f"('raw', 'raw', 1.0, {reg}, 100)", loss) + _runs_metrics("('raw', 'raw', 'raw', 100)") + """
SELECT (SELECT count(*) FROM train)::BIGINT AS n_train, n_test, accuracy, area_under_pr, area_under_roc
FROM run_metrics""")


EVERGREEN_LOGISTIC_JOB_SQL = _job("logistic", 0.0)

EVERGREEN_SVM_JOB_SQL = _job("hinge", 0.01)

EVERGREEN_SCALING_COMPARISON_SQL = (
    _fit("('raw', 'raw', 1.0, 0.0, 100), ('scaled', 'scaled', 1.0, 0.0, 100)")
    + _runs_metrics("('raw', 'raw', 'raw', 100), ('scaled', 'scaled', 'scaled', 100)") + """
SELECT run AS features, (SELECT count(*) FROM train)::BIGINT AS n_train, n_test, accuracy, area_under_pr,
       area_under_roc
FROM run_metrics""")

_ITERATIONS = (10, 50, 100, 200, 500, 800, 1000)
_STEPS = ("0.001", "0.01", "0.1", "1.0", "10.0", "20.0")

EVERGREEN_ITERATION_SWEEP_SQL = (
    _fit("('s', 'scaled', 1.0, 0.0, 1000)")
    + _runs_metrics(", ".join(f"('{n}', 's', 'scaled', {n})" for n in _ITERATIONS)) + """
SELECT run::INTEGER AS iterations, area_under_pr, area_under_roc FROM run_metrics""")

EVERGREEN_STEP_SWEEP_SQL = (
    _fit(", ".join(f"('{s}', 'scaled', {s}, 0.0, 100)" for s in _STEPS))
    + _runs_metrics(", ".join(f"('{s}', '{s}', 'scaled', 100)" for s in _STEPS)) + """
SELECT run::DOUBLE AS step, area_under_pr, area_under_roc FROM run_metrics""")

_JOB_CANDS = ", ".join(["('raw', 'raw', 1.0, 0.0, 100)"]
                       + [f"('{s}', 'scaled', {s}, 0.0, {1000 if s == '1.0' else 100})" for s in _STEPS])
_JOB_RUNS = [("raw", "raw", "raw", 100, "raw", 100, 1.0), ("scaled", "1.0", "scaled", 100, "scaled", 100, 1.0)]
_JOB_RUNS += [(f"iterations_{n}", "1.0", "scaled", n, "scaled", n, 1.0) for n in _ITERATIONS]
_JOB_RUNS += [(f"step_{s}", s, "scaled", 100, "scaled", 100, float(s)) for s in _STEPS]

EVERGREEN_JOB_SQL = (
    _fit(_JOB_CANDS)
    + _runs_metrics(", ".join(f"('{r[0]}', '{r[1]}', '{r[2]}', {r[3]})" for r in _JOB_RUNS))
    + ",\nsettings(run, features, max_iterations, step) AS (VALUES "
    + ", ".join(f"('{r[0]}', '{r[4]}', {r[5]}, {r[6]})" for r in _JOB_RUNS) + """)
SELECT s.run, s.features, s.max_iterations::INTEGER AS max_iterations, s.step::DOUBLE AS step,
       m.accuracy, m.area_under_pr, m.area_under_roc
FROM settings s JOIN run_metrics m USING (run)""")
