"""DuckDB reference queries for model evaluation."""

from roadsignal.plans.inputs_sql import SCORED_CTE, percent_sql, round_sql

PREDICTION_ERRORS = f"""
WITH {SCORED_CTE}
SELECT score_id, folio, model_name, tipo_entrada, is_real, prediction, is_real <> prediction AS is_error,
    is_real = 1 AND prediction = 0 AS is_false_negative
FROM scored
"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTE}
SELECT model_name, actual, predicted, count(*) FILTER (is_real = actual AND prediction = predicted) AS n
FROM scored, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted) GROUP BY model_name, actual, predicted
"""

_CLASS_METRICS_CTE = f"""{SCORED_CTE},
classes AS (
    SELECT model_name, class, count(*) FILTER (is_real = class) AS support,
        count(*) FILTER (prediction = class) AS called,
        count(*) FILTER (is_real = class AND prediction = class) AS correct,
        correct / greatest(called, 1) AS p, correct / greatest(support, 1) AS r, 2 * correct / (support + called) AS f
    FROM scored, (VALUES (0), (1)) c(class) GROUP BY model_name, class HAVING support + called > 0)"""

CLASSIFICATION_REPORT = f"""
WITH {_CLASS_METRICS_CTE},
entries AS (
    SELECT model_name, class::VARCHAR AS entry, p, r, f, support FROM classes
    UNION ALL SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(support) FROM classes GROUP BY model_name
    UNION ALL SELECT model_name, 'weighted', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support) FROM classes GROUP BY model_name)
SELECT model_name, entry, {round_sql("p", 4)} AS precision_value, {round_sql("r", 4)} AS recall_value,
    {round_sql("f", 4)} AS f1, support::BIGINT AS support
FROM entries
"""

_ROC_STEPS_CTE = """steps AS (
    SELECT model_name, p_real AS threshold, sum(is_real) AS up, sum(1 - is_real) AS across,
        sum(up) OVER falling AS tp, sum(across) OVER falling AS fp,
        sum(up) OVER (PARTITION BY model_name) AS n_real, sum(across) OVER (PARTITION BY model_name) AS n_other
    FROM scored GROUP BY model_name, p_real WINDOW falling AS (PARTITION BY model_name ORDER BY p_real DESC))"""

ROC_CURVE = f"""
WITH {SCORED_CTE}, {_ROC_STEPS_CTE},
points AS (
    SELECT model_name, threshold, tp, fp, n_real, n_other FROM steps
    WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY lag(up) OVER w IS NULL OR lead(up) OVER w IS DISTINCT FROM up OR lead(across) OVER w <> across
    UNION SELECT model_name, NULL, 0, 0, n_real, n_other FROM steps)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY tp + fp) - 1 AS point_no, threshold,
    tp::BIGINT AS tp, fp::BIGINT AS fp, tp / nullif(n_real, 0) AS tpr, fp / nullif(n_other, 0) AS fpr
FROM points
"""

MODEL_COMPARISON = f"""
WITH {_CLASS_METRICS_CTE}, {_ROC_STEPS_CTE}
SELECT * FROM (
    SELECT model_name, sum(support)::BIGINT AS n, sum(correct) / sum(support) AS accuracy, avg(f) AS f1_macro,
        weighted_avg(f, support) AS f1_weighted
    FROM classes GROUP BY model_name)
JOIN (
    SELECT model_name, sum(up * (n_other - fp + across / 2) / nullif(n_real * n_other, 0)) AS auc
    FROM steps GROUP BY model_name) USING (model_name)
"""

ERROR_RATE_BY_CHANNEL = f"""
WITH {SCORED_CTE}
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY n_errors / n DESC, tipo_entrada)::INT AS position,
    tipo_entrada, n, n_errors, {percent_sql("n_errors", "n", 1)} AS pct_error
FROM (SELECT model_name, tipo_entrada, count(*) AS n, count(*) FILTER (is_real <> prediction) AS n_errors
    FROM scored WHERE tipo_entrada IS NOT NULL GROUP BY model_name, tipo_entrada HAVING n >= 100)
"""

FALSE_NEGATIVES_BY_CHANNEL = f"""
WITH {SCORED_CTE},
missed AS (SELECT *, count(*) OVER (PARTITION BY model_name) AS total FROM scored WHERE is_real = 1 AND prediction = 0)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY count(*) DESC, tipo_entrada)::INT AS position,
    tipo_entrada, count(*) AS n_missed, max(total) AS total_missed
FROM missed WHERE tipo_entrada IS NOT NULL GROUP BY model_name, tipo_entrada QUALIFY position <= 6
"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_CTE},
calls AS (SELECT model_name, is_real, i::INT AS threshold_pct, p_real > i / 100 AS called FROM scored, range(101) t(i))
SELECT model_name, threshold_pct,
    count(*) FILTER (called AND is_real = 1) AS tp, count(*) FILTER (called AND is_real = 0) AS fp,
    count(*) FILTER (NOT called AND is_real = 1) AS fn, count(*) FILTER (NOT called AND is_real = 0) AS tn,
    list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)]) AS f1_macro
FROM calls GROUP BY model_name, threshold_pct
"""

DISPATCH_PRIORITY = f"""
SELECT score_id, folio, model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY p_real DESC, score_id) AS priority,
    {round_sql("p_real", 3)} AS p_rounded, CASE prediction WHEN 1 THEN 'REAL' ELSE 'falso/inform.' END AS predicted_class
FROM model_scores WHERE isfinite(p_real) AND prediction IN (0, 1)
"""

DISPATCH_THRESHOLD = f"""
SELECT model_name, miss_cost, threshold_pct, fn, fp, (fn * miss_cost + fp) / (tp + fp + fn + tn) AS mean_cost
FROM ({THRESHOLD_SWEEP}), (VALUES (1), (2), (5), (10)) c(miss_cost)
QUALIFY row_number() OVER (PARTITION BY model_name, miss_cost ORDER BY mean_cost, threshold_pct) = 1
"""

ABSTENTION_BAND = f"""
WITH {SCORED_CTE},
calls AS (
    SELECT model_name, is_real, m::INT AS margin_pct,
        CASE WHEN p_real > (50 + m) / 100 THEN 1 WHEN p_real <= (50 - m) / 100 THEN 0 END AS called
    FROM scored, range(0, 45, 5) t(m))
SELECT model_name, margin_pct, count(*) - count(called) AS n_referred, n_referred / count(*) AS referred_share,
    avg((called = is_real)::INT) AS accuracy,
    count(*) FILTER (called < is_real) AS fn, count(*) FILTER (called > is_real) AS fp
FROM calls GROUP BY model_name, margin_pct
"""
