"""DuckDB SQL equivalents of the naive Bayes queries that have exact results."""

from tallyfit.plans.vector_files_sql import sparse_lines_sql

_POINTS_CTE = f"""
points AS (
    SELECT *, ((line_id % 10 + 10) % 10)::INTEGER AS fold FROM {sparse_lines_sql("svm_counts")}
    WHERE verdict = 'valid' AND coalesce(list_min(amounts), 0) >= 0
),
entries AS (SELECT line_id, fold, label, unnest(indices) AS feature, unnest(amounts) AS value FROM points),
width AS (SELECT max(feature) FROM entries)"""

# Fit one model per row of "runs", excluding its held-out fold. If held_out is null, train on all folds.
_MODELS_CTE = """
classes AS (
    SELECT run, label, count(*) AS n_lines,
           ln((count(*) + run.smoothing) / sum(count(*) + run.smoothing) OVER (PARTITION BY run)) AS log_prior
    FROM points JOIN runs ON fold IS DISTINCT FROM run.held_out GROUP BY run, label
),
cells AS (SELECT *, unnest(generate_series(1, (FROM width)))::INTEGER AS feature FROM classes),
sums AS (
    SELECT run, label, feature, sum(value) AS total
    FROM entries JOIN runs ON fold IS DISTINCT FROM run.held_out GROUP BY ALL
),
models AS (
    SELECT *, coalesce(total, 0) + run.smoothing AS amount,
           ln(amount / sum(amount) OVER (PARTITION BY run, label)) AS log_prob
    FROM cells LEFT JOIN sums USING (run, label, feature)
),
evidence AS (
    SELECT run, line_id, models.label AS class, sum(value * log_prob) AS log_likelihood
    FROM entries JOIN models USING (feature) WHERE fold = coalesce(run.held_out, fold) GROUP BY ALL
),
candidates AS (
    SELECT run, line_id, points.label, classes.label AS class, log_prior
    FROM points JOIN classes ON fold = coalesce(run.held_out, fold)
),
scores AS (
    SELECT *, log_prior + coalesce(log_likelihood, 0) AS score,
           score - max(score) OVER (PARTITION BY run, line_id) AS lag
    FROM candidates LEFT JOIN evidence USING (run, line_id, class)
),
predictions AS (
    SELECT run, line_id, label, min(class) FILTER (lag > -1e-11) AS prediction, 1 / sum(exp(lag)) AS probability
    FROM scores GROUP BY run, line_id, label
)"""

_TRAINING_PREDICTIONS_CTE = f"WITH {_POINTS_CTE}, runs AS (SELECT {{smoothing: 1, held_out: NULL::INTEGER}} AS run), {_MODELS_CTE}"

NAIVE_BAYES_MODEL_SQL = f"{_TRAINING_PREDICTIONS_CTE} SELECT label, feature, n_lines, log_prior, log_prob FROM models"

PREDICTIONS_SQL = f"{_TRAINING_PREDICTIONS_CTE} SELECT * EXCLUDE (run) FROM predictions"

RELOADED_PREDICTIONS_SQL = f"""
{_TRAINING_PREDICTIONS_CTE} SELECT line_id, label, prediction, prediction AS reloaded_prediction FROM predictions
"""

CORRECT_PREDICTIONS_SQL = f"{_TRAINING_PREDICTIONS_CTE} SELECT line_id, label FROM predictions WHERE prediction = label"

LABEL_PAIRS_SQL = f"{_TRAINING_PREDICTIONS_CTE} SELECT '(' || label || ',' || prediction || ')' AS line FROM predictions"

ACCURACY_SQL = f"""
{_TRAINING_PREDICTIONS_CTE}
SELECT count(*) AS n_lines, count(*) FILTER (prediction = label) AS n_right,
       n_right / nullif(n_lines, 0) AS accuracy
FROM predictions
"""

CONFUSION_SQL = f"""
{_TRAINING_PREDICTIONS_CTE},
marked AS (
    SELECT label, prediction, avg((label = prediction)::INTEGER) OVER (PARTITION BY label) AS class_accuracy,
           avg((label = prediction)::INTEGER) OVER () AS accuracy
    FROM predictions
)
SELECT label, prediction, count(*) AS n_lines, class_accuracy, accuracy FROM marked GROUP BY ALL
"""

SMOOTHING_SEARCH_SQL = f"""
WITH {_POINTS_CTE},
runs AS (
    SELECT {{smoothing: unnest([0.1, 1, 10]::DOUBLE[]), held_out: fold}} AS run FROM (SELECT DISTINCT fold FROM points)
),
{_MODELS_CTE},
outcomes AS (
    SELECT run.smoothing, run.held_out AS fold, count(*) AS n_held_out, count(*) FILTER (prediction = label) AS n_right,
           avg(n_right / n_held_out) OVER (PARTITION BY run.smoothing) AS mean_accuracy
    FROM predictions GROUP BY run
),
leaders AS (SELECT smoothing FROM outcomes QUALIFY mean_accuracy >= max(mean_accuracy) OVER () - 1e-12)
SELECT *, smoothing = (SELECT min(smoothing) FROM leaders) AS is_best FROM outcomes
"""
