"""DuckDB SQL for the exact regression queries. Gradient descent rescans the rows on every iteration."""

_PLANE_ROWS_CTE = "plane_rows AS (SELECT * FROM observations WHERE isfinite(x1) AND isfinite(x2) AND isfinite(y))"

_LINE_FIT_CTE = """
line_rows AS (
    SELECT x1, y, (x1 - min(x1) OVER ()) / nullif(max(x1) OVER () - min(x1) OVER (), 0) AS z
    FROM observations WHERE isfinite(x1) AND isfinite(y)
),
line_steps (step, intercept, slope) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, intercept - 0.1 * (SELECT avg(intercept + slope * z - y) FROM line_rows),
           slope - 0.1 * (SELECT avg((intercept + slope * z - y) * z) FROM line_rows)
    FROM line_steps WHERE step < 1500
),
line AS (
    SELECT count(*) AS n_rows, min(x1) AS x_min, max(x1) AS x_max,
           (SELECT intercept FROM line_steps WHERE step = 1500) AS intercept,
           (SELECT slope FROM line_steps WHERE step = 1500) AS slope
    FROM line_rows
)"""
_LINE_PREDICTION_EXPR = (
    "(SELECT intercept + slope * (x1 - x_min) / (x_max - x_min) FROM line)"
)

_MINI_BATCH_STEPS_CTE = f"""
{_PLANE_ROWS_CTE},
steps (step, theta1, theta2, sse) AS (
    SELECT -1, 0::DOUBLE, 0::DOUBLE, 'infinity'::DOUBLE WHERE EXISTS (FROM plane_rows)
    UNION ALL
    SELECT *, (SELECT sum((y - next1 * x1 - next2 * x2) ** 2) FROM plane_rows) FROM (
        SELECT step + 1,
               theta1 + 0.001 * coalesce((SELECT avg((y - theta1 * x1 - theta2 * x2) * x1) FROM plane_rows
                                          WHERE (obs_id - step - 1) % 4 = 0), 0) AS next1,
               theta2 + 0.001 * coalesce((SELECT avg((y - theta1 * x1 - theta2 * x2) * x2) FROM plane_rows
                                          WHERE (obs_id - step - 1) % 4 = 0), 0) AS next2
        FROM steps WHERE step < 999 AND sse > 0.01
    )
)"""


def _scaled(column: str) -> str:
    low, high = (
        f"{agg_func}({column}) FILTER (isfinite({column})) OVER ()"
        for agg_func in ("min", "max")
    )
    return f"if(isfinite({column}), ({column} - {low}) / nullif({high} - {low}, 0), NULL) AS {column}_scaled"


SCALED_FEATURES_SQL = (
    f"SELECT obs_id, {_scaled('x1')}, {_scaled('x2')} FROM observations"
)

BATCH_DESCENT_SQL = f"""
WITH RECURSIVE {_LINE_FIT_CTE}
SELECT *, intercept + slope * (20 - x_min) / (x_max - x_min) AS prediction_at_20 FROM line
"""

LINE_PREDICTIONS_SQL = f"""
WITH RECURSIVE {_LINE_FIT_CTE} SELECT obs_id, if(isfinite(x1), {_LINE_PREDICTION_EXPR}, NULL) AS prediction FROM observations
"""

MINI_BATCH_DESCENT_SQL = f"""
WITH RECURSIVE {_MINI_BATCH_STEPS_CTE}
SELECT *, sse / (SELECT count(*) FROM plane_rows) AS mse FROM steps WHERE step >= 0
"""

MODEL_LOSSES_SQL = f"""
WITH RECURSIVE {_LINE_FIT_CTE}, {_MINI_BATCH_STEPS_CTE},
last_step AS (SELECT * FROM steps ORDER BY step DESC LIMIT 1),
totals AS (
    SELECT count(*) AS n_rows, [
        sum(({_LINE_PREDICTION_EXPR} - y) ** 2),
        sum(((SELECT theta1 * x1 + theta2 * x2 FROM last_step) - y) ** 2),
        var_pop(y) * count(*)
    ] AS losses
    FROM plane_rows
)
SELECT unnest(['batch', 'sgd', 'mean']) AS model, n_rows, unnest(losses) AS sse, unnest(losses) / n_rows AS mse
FROM totals
"""

LEAST_SQUARES_PLANE_SQL = f"""
WITH {_PLANE_ROWS_CTE},
moments AS (
    SELECT count(*) AS n_rows, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS v1, var_pop(x2) AS v2,
           covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y
    FROM plane_rows
),
plane AS (
    SELECT n_rows, if(c12 * c12 < (1 - 1e-12) * v1 * v2, v1 * v2 - c12 * c12, NULL) AS determinant,
           (c1y * v2 - c2y * c12) / determinant AS theta1, (c2y * v1 - c1y * c12) / determinant AS theta2,
           my - theta1 * m1 - theta2 * m2 AS intercept
    FROM moments
)
SELECT *, sse / n_rows AS mse FROM (
    SELECT n_rows, intercept, theta1, theta2,
           (SELECT sum((intercept + theta1 * x1 + theta2 * x2 - y) ** 2) FROM plane_rows) AS sse
    FROM plane
)
"""
