"""DuckDB reference queries for ``reelmill.plans.exploration``."""

from reelmill.plans.inputs_sql import CATEGORICAL_ROWS, NUMERIC_ROWS

_UNPIVOTED_VALUES = (
    f"(UNPIVOT {NUMERIC_ROWS} ON COLUMNS(* EXCLUDE (c0)) INTO NAME col VALUE v)"
)

PREVIEW_RATINGS = """
SELECT row_number() OVER (
           ORDER BY rated_at NULLS LAST, user_id NULLS LAST, movie_id NULLS LAST, rating NULLS LAST)::INT AS seq,
       user_id, movie_id, rating, rated_at
FROM ratings QUALIFY seq <= 10
"""

CLASS_DISTRIBUTION = f"""
SELECT *, floor(10000 * n / total + 0.5) / 100 AS pct
FROM (SELECT c23::INT AS label, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
      FROM {CATEGORICAL_ROWS} GROUP BY c23)
"""

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT 'c' || i AS col FROM range(1, 9) t(i)),
measured AS (
    SELECT x.col AS col_x, y.col AS col_y, count(*) AS n,
           if(min(x.v) < max(x.v) AND min(y.v) < max(y.v), corr(x.v, y.v), NULL) AS correlation
    FROM {_UNPIVOTED_VALUES} x JOIN {_UNPIVOTED_VALUES} y ON x.c0 = y.c0 AND x.col < y.col GROUP BY x.col, y.col)
SELECT x.col AS col_x, y.col AS col_y, coalesce(n, 0) AS n, correlation
FROM names x JOIN names y ON x.col < y.col LEFT JOIN measured ON measured.col_x = x.col AND measured.col_y = y.col
"""

PAIR_HISTOGRAMS = f"""
WITH binned AS (
    SELECT c0, col, if(low = high, 1, least(floor(10 * (v - low) / (high - low)) + 1, 10))::INT AS bin
    FROM (SELECT *, min(v) OVER (PARTITION BY col) AS low, max(v) OVER (PARTITION BY col) AS high FROM {_UNPIVOTED_VALUES}))
SELECT x.col AS col_x, y.col AS col_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS n
FROM binned x JOIN binned y ON x.c0 = y.c0 AND x.col <= y.col GROUP BY ALL
"""

CUBE_DIGITS = """
WITH sizes AS (SELECT 3000::BIGINT AS n UNION SELECT count(*) FROM ratings),
cubes AS (SELECT n, i::HUGEINT * i * i AS cube FROM (SELECT n, unnest(range(n)) AS i FROM sizes))
SELECT n, digit::INT AS digit, count(*) FILTER (cube % 10 = digit) AS n_last,
       sum(len(string_split(cube::VARCHAR, digit::VARCHAR)) - 1)::BIGINT AS n_all,
       sum(cube)::DECIMAL(38, 0) AS cube_sum
FROM (SELECT *, unnest(range(10)) AS digit FROM cubes) GROUP BY n, digit
"""
