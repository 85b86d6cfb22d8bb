"""DuckDB SQL equivalents of the queries in ``reelmill.plans.streams`` that have no batch counterpart."""

from reelmill.plans.inputs_sql import DELIVERY, HISTORY, movie_scores_sql

DISTINCT_DELIVERED_RATINGS = (
    f"SELECT DISTINCT user_id, movie_id, rating, rated_at FROM {DELIVERY}"
)

SCORES_WITH_LAST_RATING = f"""
SELECT * FROM {movie_scores_sql(HISTORY)}
JOIN (SELECT movie_id, max(rated_at) AS last_rated_at FROM {HISTORY} GROUP BY ALL) USING (movie_id)
"""

MONTHLY_TOP_MOVIES = f"""
WITH scores AS (
    SELECT strftime(rated_at, '%Y-%m') AS month, movie_id, count(*) AS n, avg(rating) * ln(count(*) + 1) AS score
    FROM {HISTORY} WHERE rated_at IS NOT NULL GROUP BY ALL),
charts AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(score, 9) DESC, movie_id)::INT AS rank
    FROM scores QUALIFY rank <= 10)
SELECT month, rank, movie_id, title, n, score FROM charts JOIN movies USING (movie_id)
"""
