"""DuckDB reference query for the majority-class baseline, the only classifier here expressible in SQL."""

from roadsignal.plans.features_sql import CLASS_QUOTAS_CTE

MAJORITY_BASELINE = f"""
WITH {CLASS_QUOTAS_CTE},
chosen AS (
    SELECT is_real::INT AS predicted_class, (sum(m - test) OVER ())::BIGINT AS n_train,
        (sum(test) OVER ())::BIGINT AS n_test, test / n_test AS accuracy, 2 * accuracy / (1 + accuracy) AS f1
    FROM quotas QUALIFY row_number() OVER (ORDER BY m - test DESC, is_real) = 1)
SELECT predicted_class, n_train, n_test, accuracy, CASE WHEN accuracy = 1 THEN f1 ELSE f1 / 2 END AS f1_macro,
    f1 * accuracy AS f1_weighted, CASE WHEN accuracy > 0 AND accuracy < 1 THEN 0.5::DOUBLE END AS auc
FROM chosen
"""
