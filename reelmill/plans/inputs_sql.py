"""DuckDB queries for valid input rows, shared by the other ``_sql`` modules.

All reference queries favour clarity and correctness over performance.
"""

from collections.abc import Iterable

from reelmill.sources.tables import CATEGORIES, MEASURES, TARGET


def format_per_column(
    template: str, columns: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each column for ``{c}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(c=column) for column in columns)


def movie_scores_sql(ratings: str) -> str:
    """Build a subquery for each movie's rating count and mean, damped and popularity scores."""
    return f"""(
        SELECT movie_id, count(*) AS n, sum(rating) / count(*) AS mean_rating,
               sum(rating) / (count(*) + 1) AS damped, sum(rating) / count(*) * ln(count(*) + 1) AS popularity
        FROM {ratings} GROUP BY movie_id)"""


def partner_ctes(likes: str) -> str:
    """Build the co-occurrence CTEs ``pairs``, ``shelves`` and ``best`` from deduplicated likes."""
    return f"""
    pairs AS (
        SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_users
        FROM {likes} a JOIN {likes} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
    shelves AS (
        SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, other_id)::INT AS rank,
               other_id AS partner_id, n_users
        FROM pairs),
    best AS (SELECT movie_id, partner_id, n_users FROM shelves WHERE rank = 1)"""


def co_like_ctes(ratings: str) -> str:
    """Build the ``likes`` CTE followed by the CTEs from :func:`partner_ctes`."""
    return f"likes AS (SELECT DISTINCT user_id, movie_id FROM {ratings} WHERE rating > 3), {partner_ctes('likes')}"


HISTORY = "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"

RATING_LINE_STATUS = r"""(
    SELECT *, CASE WHEN trim(line, ' ') = '' THEN 'blank'
                   WHEN f[1] IN ('userId', 'movieId') THEN 'header'
                   WHEN len(f) <> 4 THEN 'field_count'
                   WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_user'
                   WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'bad_movie'
                   WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
                   ELSE 'valid' END AS status
    FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f FROM rating_lines))"""

DELIVERY = f"""(
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating,
           CASE WHEN regexp_full_match(f[4], '[0-9]{{1,10}}') THEN make_timestamp(f[4]::BIGINT * 1000000) END
               AS rated_at
    FROM {RATING_LINE_STATUS} WHERE status = 'valid')"""

ALL_RATINGS = f"""(
    SELECT user_id, movie_id, rating, rated_at, 'stored' AS source FROM {HISTORY}
    UNION ALL SELECT user_id, movie_id, rating, rated_at, 'delivered' FROM {DELIVERY})"""

POINTS = "(SELECT * FROM points WHERE len(x) = 10 AND len([v FOR v IN x IF isfinite(v)]) = 10)"

FINITE_FEATURES = format_per_column("isfinite({c})", MEASURES, " AND ")

NUMERIC_ROWS = (
    f"(SELECT * FROM regress_train WHERE {FINITE_FEATURES} AND isfinite({TARGET}))"
)

CATEGORICAL_ROWS = f"""(
    SELECT * FROM class_train WHERE {format_per_column("{c} IS NOT NULL", CATEGORIES, " AND ")} AND c23 IN ('0', '1'))"""
