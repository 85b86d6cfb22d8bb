"""DuckDB reference queries for ``reelmill.plans.evaluation``."""

_SCORES = (
    "(SELECT DISTINCT * FROM classifier_log WHERE isfinite(score) AND label IN (0, 1))"
)

_ESTIMATES = "(SELECT DISTINCT * FROM regressor_log WHERE isfinite(estimate) AND isfinite(target))"

_THRESHOLDS = f"""(
    SELECT *, row_number() OVER down AS step,
           (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           (sum(pos) OVER whole)::BIGINT AS all_pos, (sum(neg) OVER whole)::BIGINT AS all_neg
    FROM (SELECT model, score, sum(label) AS pos, sum(1 - label) AS neg FROM {_SCORES} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY model), down AS (PARTITION BY model ORDER BY score DESC))"""

_PAIRED_PREDICTIONS = f"""(
    SELECT case_id, a.estimate AS linear, b.estimate AS boosted, a.target AS label
    FROM {_ESTIMATES} a JOIN {_ESTIMATES} b USING (case_id) WHERE a.model = 'linear' AND b.model = 'boosted')"""

CLASSIFIER_METRICS = f"""
SELECT *, 1.04 * "precision" * recall / nullif(0.04 * "precision" + recall, 0) AS f_beta
FROM (SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
      FROM (SELECT model,
                   count(*) FILTER (score > 0.5 AND label = 1) AS tp,
                   count(*) FILTER (score > 0.5 AND label = 0) AS fp,
                   count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
                   count(*) FILTER (score <= 0.5 AND label = 1) AS fn
            FROM {_SCORES} GROUP BY model))
"""

ROC_CURVE = f"""
WITH steps AS (SELECT * FROM {_THRESHOLDS} WHERE all_pos > 0 AND all_neg > 0),
curve AS (
    SELECT *, lag(fpr) OVER along AS old_fpr, lag(tpr) OVER along AS old_tpr
    FROM (SELECT model, step, fp / all_neg AS fpr, tp / all_pos AS tpr FROM steps
          UNION ALL SELECT DISTINCT model, 0, 0, 0 FROM steps)
    WINDOW along AS (PARTITION BY model ORDER BY step))
SELECT model, 'linear' AS ties, step AS seq, fpr, tpr FROM curve
UNION ALL SELECT model, unnest(['pessimistic', 'optimistic']), 2 * step, fpr, tpr FROM curve
UNION ALL SELECT model, 'pessimistic', 2 * step - 1, fpr, old_tpr FROM curve WHERE step > 0
UNION ALL SELECT model, 'optimistic', 2 * step - 1, old_fpr, tpr FROM curve WHERE step > 0
"""

ROC_AUC = f"""
SELECT model, ties, sum(pos * (all_neg - fp + credit * neg))::DOUBLE / nullif(max(all_pos * all_neg), 0) AS auc
FROM (SELECT *, unnest(['pessimistic', 'linear', 'optimistic']) AS ties, unnest([0, 0.5, 1]::DOUBLE[]) AS credit
      FROM {_THRESHOLDS})
GROUP BY model, ties
"""

BEST_THRESHOLD = f"""
SELECT model, score AS threshold, tp, fp, all_pos - tp AS fn, 26 * tp / (26 * tp + 25 * fp + fn) AS f_beta
FROM {_THRESHOLDS} WHERE all_pos > 0
QUALIFY row_number() OVER (PARTITION BY model ORDER BY f_beta DESC, score DESC) = 1
"""

COMPARE_MODELS = f"""
SELECT *, row_number() OVER (ORDER BY rmse, model)::INT AS rank
FROM (SELECT model, count(*) AS n, sqrt(avg(pow(estimate - target, 2))) AS rmse,
             1 - avg(pow(estimate - target, 2)) / nullif(var_pop(target), 0) AS r2
      FROM {_ESTIMATES} GROUP BY model)
"""

BLEND_PREDICTIONS = f"SELECT case_id, (linear + 2 * boosted) / 3 AS prediction, label FROM {_PAIRED_PREDICTIONS}"

BLEND_SWEEP = f"""
SELECT w::INT AS weight, count(case_id) AS n, sqrt(avg(pow((linear + w * boosted) / (1 + w) - label, 2))) AS rmse
FROM range(15) weights(w) LEFT JOIN {_PAIRED_PREDICTIONS} ON true GROUP BY w
"""
