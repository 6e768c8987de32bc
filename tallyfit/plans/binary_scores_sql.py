"""DuckDB reference SQL for the exact ROC queries."""

from tallyfit.plans.vector_files_sql import sparse_lines_sql

# AUC is computed from the sum of the positive examples' mid-ranks (Mann-Whitney U).
FEATURE_AREAS_SQL = f"""
WITH points AS (SELECT * FROM {sparse_lines_sql("svm_forest")} WHERE verdict = 'valid' AND label IN (0, 1)),
features AS (SELECT list(DISTINCT feature) FROM (SELECT unnest(indices) AS feature FROM points)),
scores AS (
    SELECT feature, label, coalesce(amounts[list_position(indices, feature)], 0) AS score
    FROM (SELECT *, unnest((FROM features)) AS feature FROM points)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY score)
              + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT feature, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked GROUP BY feature
"""

FARE_ROC_CURVE_SQL = """
SELECT DISTINCT fare AS threshold,
       count(*) FILTER (survived = 1) OVER reaching AS true_positives,
       count(*) FILTER (survived = 0) OVER reaching AS false_positives,
       true_positives / nullif(count(*) FILTER (survived = 1) OVER (), 0) AS tpr,
       false_positives / nullif(count(*) FILTER (survived = 0) OVER (), 0) AS fpr
FROM passengers_train WHERE isfinite(fare) AND survived IN (0, 1)
WINDOW reaching AS (ORDER BY fare DESC)
"""
