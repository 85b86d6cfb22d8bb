"""DuckDB SQL equivalents of the queries in ``reelmill.plans.recommendations``."""

from reelmill.plans.ingestion_sql import MERGE_RATING_DELIVERY
from reelmill.plans.inputs_sql import (
    ALL_RATINGS,
    DELIVERY,
    HISTORY,
    co_like_ctes,
    partner_ctes,
)

_HISTORY_CTES = f"WITH {co_like_ctes(HISTORY)}"

LIKED_MOVIES = f"{_HISTORY_CTES} SELECT * FROM likes"

USER_BASKETS = f"""{_HISTORY_CTES}
SELECT user_id, count(*) AS n_movies, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids
FROM likes GROUP BY user_id
"""

CO_LIKE_COUNTS = f"{_HISTORY_CTES} SELECT * FROM pairs"

BEST_PARTNERS = f"""{_HISTORY_CTES}
SELECT best.movie_id, own.title, partner_id, other.title AS partner_title, n_users
FROM best LEFT JOIN movies own USING (movie_id) LEFT JOIN movies other ON other.movie_id = partner_id
"""

TOP_PARTNERS = f"""{_HISTORY_CTES}
SELECT shelves.*, n_users / audience AS share
FROM shelves JOIN (SELECT movie_id, count(*) AS audience FROM likes GROUP BY ALL) USING (movie_id)
WHERE rank <= 10
"""

USER_RECOMMENDATIONS = f"""{_HISTORY_CTES},
proposed AS (
    SELECT user_id, partner_id AS movie_id, sum(n_users)::BIGINT AS score
    FROM likes JOIN best USING (movie_id) GROUP BY user_id, partner_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank, movie_id, score
FROM proposed ANTI JOIN {HISTORY} USING (user_id, movie_id) QUALIFY rank <= 10
"""

RECOMMENDATION_HIT_RATE = f"""
WITH dated AS (
    SELECT user_id, movie_id, min(rated_at) AS liked_at
    FROM {HISTORY} WHERE rating > 3 AND rated_at IS NOT NULL GROUP BY ALL),
held AS (
    SELECT user_id, movie_id FROM dated
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
        AND row_number() OVER (PARTITION BY user_id ORDER BY liked_at DESC, movie_id DESC) = 1),
remaining AS (SELECT * FROM dated ANTI JOIN held USING (user_id, movie_id)),
{partner_ctes("remaining")},
proposed AS (SELECT user_id, partner_id AS movie_id FROM remaining JOIN best USING (movie_id))
SELECT *, n_hits / nullif(n_users, 0) AS hit_rate
FROM (SELECT (SELECT count(*) FROM held) AS n_users,
             (SELECT count(*) FROM held SEMI JOIN proposed USING (user_id, movie_id)) AS n_hits)
"""

FREQUENT_PAIRS = f"""{_HISTORY_CTES}
SELECT movie_id, other_id, n_users AS est_users FROM pairs
WHERE movie_id < other_id AND 1000 * n_users >= (SELECT count(DISTINCT user_id) FROM likes)
"""

DELIVERY_PARTNERS = f"WITH {co_like_ctes(DELIVERY)} SELECT * FROM best"

HISTORY_PARTNERS = f"{_HISTORY_CTES} SELECT * FROM best"

REFRESH_CO_LIKE_COUNTS = f"""
SELECT movie_id, other_id, coalesce(earlier.n_users, 0) AS n_before, later.n_users AS n_after
FROM (WITH {co_like_ctes(ALL_RATINGS)} SELECT * FROM pairs) later
LEFT JOIN ({CO_LIKE_COUNTS}) earlier USING (movie_id, other_id)
WHERE n_after > n_before
"""

CURRENT_MOVIE_FIGURES = f"""
WITH current_ratings AS ({MERGE_RATING_DELIVERY}), {co_like_ctes("current_ratings")}
SELECT movie_id, n, mean_rating, partner_id, coalesce(n_users, 0) AS n_users
FROM (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM current_ratings GROUP BY movie_id)
LEFT JOIN best USING (movie_id)
"""
