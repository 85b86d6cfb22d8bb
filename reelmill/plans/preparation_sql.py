"""DuckDB reference queries for ``reelmill.plans.preparation``."""

from reelmill.plans.inputs_sql import (
    CATEGORICAL_ROWS,
    FINITE_FEATURES,
    NUMERIC_ROWS,
    POINTS,
    format_per_column,
)
from reelmill.sources.tables import CATEGORIES, MEASURES, TARGET

_OUTLIER_TEMPLATE = "coalesce(abs({c} - avg({c}) OVER ()) > 5 * nullif(stddev_samp({c}) OVER (), 0), false)"

_CATEGORY_CODE_TEMPLATE = """coalesce((SELECT code FROM codes WHERE feature = 'c{c}' AND category = c{c}),
                    (SELECT count(*) FROM codes WHERE feature = 'c{c}'))::INT AS ft{c}"""

_FEATURE_STATS_TEMPLATE = "SELECT '{c}' AS feature, count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev FROM used"

DROP_INCOMPLETE = f"""
SELECT * FROM regress_train WHERE {format_per_column("(isfinite({c}) OR isinf({c}))", [*MEASURES, TARGET], " AND ")}
"""

LABELLED_EXAMPLES = f"SELECT c0 AS id, {format_per_column('{c}', CATEGORIES)}, c23::INT AS label FROM {CATEGORICAL_ROWS}"

CATEGORY_INDEX = f"""
SELECT feature, category, count(*) AS n,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS code
FROM (UNPIVOT {CATEGORICAL_ROWS} ON {format_per_column("{c}", CATEGORIES)} INTO NAME feature VALUE category)
GROUP BY feature, category
"""

ENCODE_CATEGORIES = f"""
WITH codes AS MATERIALIZED ({CATEGORY_INDEX}) SELECT c0 AS id, {format_per_column(_CATEGORY_CODE_TEMPLATE, range(1, 23))} FROM class_predict
"""

SCALE_FEATURES = f"""
WITH used AS {NUMERIC_ROWS}
SELECT c0 AS id,
       {format_per_column("coalesce(c{c} / (SELECT nullif(stddev_samp(used.c{c}), 0) FROM used), 0) AS s{c}", range(1, 8))}
FROM regress_predict WHERE {FINITE_FEATURES}
"""

SIGMA_BOUNDS = f"""
WITH used AS {NUMERIC_ROWS}
SELECT *, mean - 5 * stddev AS lower_bound, mean + 5 * stddev AS upper_bound
FROM ({format_per_column(_FEATURE_STATS_TEMPLATE, MEASURES, " UNION ALL ")})
"""

FLAG_OUTLIERS = f"SELECT c0 AS id, {format_per_column(_OUTLIER_TEMPLATE + '::INT AS is_outlier_{c}', MEASURES)} FROM {NUMERIC_ROWS}"

REMOVE_OUTLIERS = f"SELECT * FROM {NUMERIC_ROWS} QUALIFY NOT ({format_per_column(_OUTLIER_TEMPLATE, MEASURES, ' OR ')})"

CLASS_OUTLIERS = f"""
SELECT *, (value - avg(value) OVER own) / nullif(stddev_samp(value) OVER own, 0) AS z
FROM (SELECT point_id, generate_subscripts(x, 1)::INT AS dim, truth, unnest(x) AS value
      FROM {POINTS} WHERE truth IS NOT NULL)
WINDOW own AS (PARTITION BY truth, dim) QUALIFY abs(z) > 5
"""
