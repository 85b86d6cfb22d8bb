"""DuckDB reference queries for the ``reelmill.plans.clustering`` plans with fixed initial centres."""

from reelmill.plans.inputs_sql import POINTS, format_per_column

_DIMS = range(1, 11)
_MEAN = f"[{format_per_column('avg(x[{c}])', _DIMS)}]"


def _squared_distance_sql(a: str, b: str) -> str:
    return f"({format_per_column(f'pow({a}[{{c}}] - {b}[{{c}}], 2)', _DIMS, ' + ')})"


def _nearest(centres: str) -> str:
    """Build a subquery assigning each point in ``used`` to its nearest centre, per ``round_no``."""
    return f"""(
        SELECT round_no, point_id, x, truth, best.cluster, best.dist2
        FROM (SELECT round_no, point_id, x, truth,
                     min({{'dist2': {_squared_distance_sql("x", "centre")}, 'cluster': cluster}}) AS best
              FROM used, {centres} GROUP BY ALL))"""


def _lloyd_step_sql(centres: str) -> str:
    """Build a subquery returning each centre with its cluster's size, mean and cost."""
    return f"""(
        SELECT round_no, cluster, centre, count(point_id) AS n, sum(dist2) AS cost,
               if(count(point_id) = 0, centre, {_MEAN}) AS mean
        FROM {centres} LEFT JOIN {_nearest(centres)} USING (round_no, cluster) GROUP BY round_no, cluster, centre)"""


_KMEANS_CTES = f"""
WITH RECURSIVE used AS MATERIALIZED {POINTS},
start AS (
    SELECT 0 AS round_no, (row_number() OVER (ORDER BY point_id) - 1)::INT AS cluster, x AS centre
    FROM used QUALIFY cluster < 7),
history AS (
    SELECT * FROM start
    UNION ALL SELECT round_no + 1, cluster, mean FROM {_lloyd_step_sql("history")} WHERE round_no < 100),
final AS (SELECT * FROM history WHERE round_no = 100)
"""

ASSIGN_NEAREST = f"""
WITH used AS {POINTS},
classes AS (SELECT 0 AS round_no, truth AS cluster, {_MEAN} AS centre FROM used WHERE truth IS NOT NULL GROUP BY truth)
SELECT point_id, cluster, dist2 FROM {_nearest("classes")}
"""

UPDATE_CENTROIDS = f"""{_KMEANS_CTES}
SELECT *, if(n = 0, mean_value, mean_value * ln(n + 1)) AS log_weighted
FROM (SELECT cluster, generate_subscripts(mean, 1)::INT AS dim, n, unnest(mean) AS mean_value FROM {_lloyd_step_sql("start")})
"""

CLUSTER_DRIFT = f"""{_KMEANS_CTES}
SELECT cluster, n, cost, sqrt({_squared_distance_sql("mean", "centre")}) AS drift FROM {_lloyd_step_sql("start")} WHERE n > 0
"""

LLOYD_KMEANS = f"""{_KMEANS_CTES}
SELECT cluster, generate_subscripts(centre, 1)::INT AS dim, unnest(centre) AS value, n FROM {_lloyd_step_sql("final")}
"""

KMEANS_COST_BY_ROUND = f"""{_KMEANS_CTES}
SELECT round_no, sum(dist2) AS cost, sum(moved::INT)::BIGINT AS n_moved
FROM (SELECT *, cluster <> lag(cluster) OVER (PARTITION BY point_id ORDER BY round_no) AS moved
      FROM {_nearest("history")})
GROUP BY round_no
"""

ALIGN_CLUSTERS = f"""{_KMEANS_CTES},
assigned AS MATERIALIZED {_nearest("final")},
majority AS (
    SELECT cluster, truth AS aligned FROM assigned WHERE truth IS NOT NULL GROUP BY cluster, truth
    QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, truth) = 1)
SELECT point_id, cluster, truth, aligned FROM assigned LEFT JOIN majority USING (cluster)
"""

CLUSTER_CONFUSION = f"""
WITH labelled AS MATERIALIZED ({ALIGN_CLUSTERS}),
classes AS (SELECT DISTINCT truth AS class FROM labelled WHERE truth IS NOT NULL)
SELECT p.class AS predicted, t.class AS truth,
       (SELECT count(*) FROM labelled WHERE aligned = p.class AND labelled.truth = t.class) AS n
FROM classes p, classes t
"""
