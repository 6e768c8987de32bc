"""DuckDB SQL equivalents of the dense vector queries that have exact results."""

from tallyfit.plans.vector_files_sql import DENSE_ENTRIES_SQL

_EMBEDDINGS_CTE = """
vectors AS (
    SELECT label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
cells AS (SELECT label, generate_subscripts(vector, 1)::INTEGER AS dim, unnest(vector) AS value FROM vectors),
described AS (
    SELECT label, dim, count(*) AS n_vectors, avg(value) AS mean_value, min(value) AS min_value,
           max(value) AS max_value
    FROM cells GROUP BY label, dim
)"""

VECTOR_MEANS_SQL = f"WITH {_EMBEDDINGS_CTE} SELECT * FROM described"

LABEL_CENTROID_COST_SQL = f"""
WITH {_EMBEDDINGS_CTE},
centres AS (
    SELECT label, list(mean_value ORDER BY dim) AS centre FROM described WHERE label IS NOT NULL GROUP BY label
),
assigned AS (
    SELECT (SELECT min({{cost: list_distance(vector, centre) ** 2, label: centres.label}}) FROM centres) AS best
    FROM vectors
)
SELECT centres.label, count(best) AS n_vectors, coalesce(sum(best.cost), 0) AS cost,
       sum(sum(best.cost)) OVER () AS total_cost
FROM centres LEFT JOIN assigned ON best.label = centres.label GROUP BY centres.label
"""

VECTOR_MOMENTS_SQL = f"""
WITH entries AS ({DENSE_ENTRIES_SQL})
SELECT i.dim AS dim_i, j.dim AS dim_j, count(*) AS n_vectors, avg(i.value) AS mean_i,
       covar_pop(i.value, j.value) AS covariance
FROM entries AS i JOIN entries AS j USING (line_id) GROUP BY ALL
"""
