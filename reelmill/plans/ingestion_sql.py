"""DuckDB reference queries for ``reelmill.plans.ingestion``."""

from reelmill.plans.inputs_sql import (
    ALL_RATINGS,
    DELIVERY,
    RATING_LINE_STATUS,
    format_per_column,
)

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_CLASS_LABEL_PATTERN = " *[0-9]{1,9} *"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

AUDIT_RATING_FILES = f"""
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM {RATING_LINE_STATUS} GROUP BY ALL
"""

INGEST_RATINGS = f"SELECT * FROM {DELIVERY}"

INGEST_MOVIES = f"""
WITH split AS (
    SELECT line_id, regexp_extract(line, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', ['a', 'b', 'c']) AS raw
    FROM upload_lines WHERE kind = 'movies'),
unquoted AS (
    SELECT line_id,
           [nullif(if(starts_with(v, '"'), replace(v[2:-2], '""', '"'), v), '') FOR v IN [raw.a, raw.b, raw.c]] AS f
    FROM split)
SELECT line_id, f[1]::BIGINT AS movie_id, f[2] AS title, f[3] AS genres
FROM unquoted WHERE regexp_full_match(f[1], '[0-9]{{1,18}}')
"""

INGEST_POINTS = f"""
WITH split AS (SELECT line_id, string_split(line, chr(9)) AS f FROM upload_lines WHERE kind = 'points'),
typed AS (
    SELECT line_id, len(f) - 1 AS width, f[-1] AS class,
           [v::DOUBLE FOR v IN f[:-2] IF regexp_full_match(v, '{_NUMBER_PATTERN}') AND isfinite(try_cast(v AS DOUBLE))] AS x
    FROM split)
SELECT line_id, generate_subscripts(x, 1)::INT AS dim, unnest(x) AS value, width::INT AS width, class::INT AS truth
FROM typed WHERE width > 0 AND len(x) = width AND regexp_full_match(class, '{_CLASS_LABEL_PATTERN}')
"""

INGEST_MEASURES = f"""
WITH split AS (
    SELECT line_id, string_split(line, ',') AS f
    FROM upload_lines WHERE kind = 'measures' AND trim(line, ' ') <> ''),
typed AS (
    SELECT *, [if(regexp_full_match(v, '{_NUMBER_PATTERN}') AND isfinite(try_cast(v AS DOUBLE)), v::DOUBLE, NULL)
               FOR v IN f[2:]] AS numbers
    FROM split)
SELECT line_id, nullif(f[1], '') AS c0, {format_per_column("numbers[{c}] AS c{c}", range(1, 9))} FROM typed
"""

INGEST_CATEGORIES = f"""
SELECT line_id, nullif(f[1], '') AS id, {format_per_column("nullif(f[{c} + 1], '') AS c{c}", range(1, 23))},
       CASE WHEN regexp_full_match(f[24], '{_CLASS_LABEL_PATTERN}') THEN f[24]::INT END AS label
FROM (SELECT line_id, string_split(line, ',') AS f
      FROM upload_lines WHERE kind = 'categories' AND trim(line, ' ') <> '')
"""

MERGE_RATING_DELIVERY = f"""
SELECT * FROM {ALL_RATINGS}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, source = 'delivered' DESC, rating DESC) = 1
"""

UPSERT_CATALOGUE = f"""
WITH upload AS (
    SELECT * FROM ({INGEST_MOVIES}) QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)
SELECT movie_id, title, genres, if(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted') AS action
FROM upload
UNION ALL SELECT movie_id, title, genres, 'kept' FROM movies ANTI JOIN upload USING (movie_id)
"""
