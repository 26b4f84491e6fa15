"""DuckDB SQL for full-batch gradient descent, as a recursive CTE.

State rows are ``(cand, t, w, done)``: one trajectory per candidate, all
advanced by the same recursive step.  Each step averages ``r(w . x, y) x``
over the training rows, updates ``w <- w (1 - eta reg) - eta g`` with
``eta = step / sqrt(t)``, and marks the candidate done after its iteration
count or when ``|w_new - w| < 0.001 max(|w_new|, 1)`` (from t = 2).
"""

from __future__ import annotations


def residual_sql(loss: str, margin: str, label: str) -> str:
    if loss == "logistic":
        return f"(1.0 / (1.0 + exp(-({margin}))) - {label})"
    if loss == "hinge":
        z = f"(2.0 * {label} - 1.0)"
        return f"(CASE WHEN {z} * ({margin}) < 1.0 THEN -{z} ELSE 0.0 END)"
    if loss == "squared":
        return f"(({margin}) - {label})"
    raise ValueError(loss)


def dot_sql(x: str, w: str) -> str:
    """Left-to-right ``x . w`` starting from 0."""
    return f"list_reduce(list_transform(range(len({w})), lambda i: {x}[i + 1] * {w}[i + 1]), lambda a, b: a + b, 0.0::DOUBLE)"


def descent_cte(name: str, train: str, cands: str, loss: str, x_expr: str = "tr.x", width_sql: str | None = None) -> str:
    """CTE ``name(cand, t, w, done)`` over ``train`` (``x`` lists, ``y``).

    ``cands`` has ``cand, step, reg, iters`` (and whatever ``x_expr`` uses,
    e.g. a feature-set column).
    """
    width = width_sql or f"(SELECT max(len(x)) FROM {train})"
    r = residual_sql(loss, dot_sql(x_expr, "g.w"), "tr.y")
    return f"""
{name}_n AS (SELECT count(*) AS n FROM {train}),
{name}(cand, t, w, done) AS (
  SELECT c.cand, 0::BIGINT, list_transform(range({width}), lambda i: 0.0::DOUBLE),
         (SELECT n FROM {name}_n) = 0 OR c.iters <= 0
  FROM {cands} c
  UNION ALL
  SELECT cand, t, w_new,
         (t > 1 AND sqrt(list_sum(list_transform(range(len(w)), lambda i: (w_new[i + 1] - w[i + 1]) ** 2)))
              < 0.001 * greatest(sqrt(list_sum(list_transform(w_new, lambda v: v * v))), 1.0))
         OR t >= iters
  FROM (
    SELECT cand, t, w, iters,
           list_transform(range(len(w)),
             lambda j: w[j + 1] * (1.0 - (step / sqrt(t)) * reg) - (step / sqrt(t)) * (gs[j + 1] / n)) AS w_new
    FROM (
      SELECT cand, t + 1 AS t, any_value(w) AS w, any_value(step) AS step, any_value(reg) AS reg,
             any_value(iters) AS iters, list(s ORDER BY j) AS gs, any_value(n) AS n
      FROM (
        SELECT rr.cand, rr.t, any_value(rr.w) AS w, jj.j, sum(rr.r * rr.x[jj.j + 1]) AS s,
               any_value(rr.step) AS step, any_value(rr.reg) AS reg, any_value(rr.iters) AS iters,
               any_value(nn.n) AS n
        FROM (SELECT g.cand, g.t, g.w, c.step, c.reg, c.iters, {x_expr} AS x, {r} AS r
              FROM {name} g JOIN {cands} c ON c.cand = g.cand, {train} tr
              WHERE NOT g.done) rr, range(len(rr.w)) jj(j), {name}_n nn
        GROUP BY rr.cand, rr.t, jj.j)
      GROUP BY cand, t)
  )
),
{name}_final AS (SELECT cand, max(t) AS t_final FROM {name} GROUP BY cand)"""


def weights_at(name: str, cand_sql: str, iterations_sql: str) -> str:
    """SQL of the weights of ``cand`` after ``iterations`` steps (or its stop)."""
    return (f"(SELECT g.w FROM {name} g JOIN {name}_final f USING (cand) "
            f"WHERE g.cand = {cand_sql} AND g.t = least({iterations_sql}, f.t_final))")


def binary_metrics_select(counts: str, key: str) -> str:
    """Accuracy, PR and ROC area of hard predictions from per-key counts.

    ``counts`` has ``key, n, tp, fp, fn, tn, correct``.
    """
    return f"""
SELECT {key}, n::BIGINT AS n_test,
       CASE WHEN n = 0 THEN NULL ELSE correct / n END AS accuracy,
       CASE WHEN n = 0 THEN NULL ELSE
            tpr * (1.0 + prec) / 2.0 + (1.0 - tpr) * (prec + (tp + fn) / n) / 2.0 END AS area_under_pr,
       CASE WHEN n = 0 THEN NULL WHEN tp + fn = 0 THEN 0.0 WHEN fp + tn = 0 THEN 1.0
            ELSE (tpr + tnr) / 2.0 END AS area_under_roc
FROM (
  SELECT *, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS tpr,
            CASE WHEN fp + tn = 0 THEN 0.0 ELSE tn / (fp + tn) END AS tnr,
            CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / (tp + fp) END AS prec
  FROM (SELECT {key}, n::DOUBLE AS n, tp::DOUBLE AS tp, fp::DOUBLE AS fp, fn::DOUBLE AS fn, tn::DOUBLE AS tn,
               correct::DOUBLE AS correct FROM {counts}))"""
