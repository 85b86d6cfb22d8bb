"""DuckDB SQL equivalents of the queries in ``reelmill.plans.rankings``."""

from reelmill.plans.inputs_sql import ALL_RATINGS, DELIVERY, HISTORY, movie_scores_sql

MOVIE_SCORES = f"SELECT * FROM {movie_scores_sql(HISTORY)}"

RANKED_TITLES = f"""
SELECT movie_id, title, mean_rank, damped_rank, popularity_rank
FROM (SELECT movie_id,
             row_number() OVER (ORDER BY round(mean_rating, 9) DESC, movie_id) AS mean_rank,
             row_number() OVER (ORDER BY round(damped, 9) DESC, movie_id) AS damped_rank,
             row_number() OVER (ORDER BY round(popularity, 9) DESC, movie_id) AS popularity_rank
      FROM {movie_scores_sql(HISTORY)})
JOIN movies USING (movie_id)
"""

TOP_MOVIES_PER_GENRE = f"""
WITH listed AS (SELECT DISTINCT movie_id, title, trim(unnest(string_split(genres, '|')), ' ') AS genre FROM movies)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(damped, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, damped AS score
FROM listed JOIN {movie_scores_sql(HISTORY)} USING (movie_id) WHERE genre <> '' QUALIFY rank <= 10
"""

DELIVERY_MEANS = f"SELECT movie_id, mean_rating FROM {movie_scores_sql(DELIVERY)}"

_CHARTS_TEMPLATE = """
WITH scores AS (
    UNPIVOT (SELECT movie_id, mean_rating AS mean, damped, popularity FROM {scores})
    ON mean, damped, popularity INTO NAME metric VALUE score),
charts AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY round(score, 9) DESC, movie_id)::INT AS rank
    FROM scores QUALIFY rank <= 10)
SELECT metric, rank, movie_id, title, score FROM charts JOIN movies USING (movie_id)
"""

HISTORY_CHARTS = _CHARTS_TEMPLATE.format(scores=movie_scores_sql(HISTORY))

DELIVERY_CHARTS = _CHARTS_TEMPLATE.format(scores=movie_scores_sql(DELIVERY))

REFRESH_MOVIE_SCORES = f"""
SELECT movie_id, coalesce(earlier.n, 0) AS n_before, later.* EXCLUDE (movie_id)
FROM {movie_scores_sql(ALL_RATINGS)} later LEFT JOIN {movie_scores_sql(HISTORY)} earlier USING (movie_id)
"""
