"""DuckDB SQL for the vector file queries."""

NUMBER_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _is_number_sql(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{NUMBER_REGEX}') AND isfinite(try_cast({expr} AS DOUBLE)), false)"


def sparse_lines_sql(table: str) -> str:
    """Build a subquery that parses LIBSVM lines into ``label``, ``indices``, ``amounts`` and ``verdict``."""
    return f"""(
    WITH cut AS (SELECT *, regexp_extract_all(line, '[^ ]+') AS items FROM {table}),
    typed AS (
        SELECT *, try_cast(items[1] AS DOUBLE) + 0.0 AS label,
               [try_cast(split_part(item, ':', 1) AS INTEGER) FOR item IN items[2:]] AS indices,
               [try_cast(split_part(item, ':', 2) AS DOUBLE) FOR item IN items[2:]] AS amounts
        FROM cut
    )
    SELECT *, CASE
        WHEN len(items) = 0 OR items[1][1] = '#' THEN 'skipped'
        WHEN NOT {_is_number_sql("items[1]")} THEN 'bad_label'
        WHEN false IN [regexp_full_match(item, '[0-9]+:[^:]*') AND {_is_number_sql("split_part(item, ':', 2)")}
                       FOR item IN items[2:]] THEN 'bad_entry'
        WHEN false IN [coalesce(indices[place] > if(place = 1, 0, indices[place - 1]), false)
                       FOR place IN range(1, len(items))] THEN 'bad_index'
        ELSE 'valid' END AS verdict
    FROM typed)"""


def dense_lines_sql(table: str, width: int) -> str:
    """Build a subquery that parses dense vector lines into ``vector`` and ``verdict``."""
    return f"""(
    SELECT line_id, [try_cast(piece AS DOUBLE) FOR piece IN pieces] AS vector, CASE
        WHEN pieces = [''] THEN 'skipped'
        WHEN false IN [{_is_number_sql("piece")} FOR piece IN pieces] THEN 'bad_number'
        WHEN len(pieces) <> {width} THEN 'bad_width'
        ELSE 'valid' END AS verdict
    FROM (SELECT line_id, string_split(trim(line, ' '), ' ') AS pieces FROM {table}))"""


SPARSE_ENTRIES_SQL = f"""
WITH points AS (SELECT * FROM {sparse_lines_sql("svm_forest")} WHERE verdict = 'valid'),
entries AS (SELECT line_id, dataset, unnest(indices) AS feature, unnest(amounts) AS value FROM points),
training AS (SELECT coalesce(max(feature), 0) AS width FROM entries WHERE dataset = 'train'),
kept AS (SELECT line_id, feature, value FROM entries WHERE value <> 0 AND feature <= (FROM training))
SELECT line_id, feature, dataset, label, value, (FROM training) AS width FROM points LEFT JOIN kept USING (line_id)
"""

DENSE_ENTRIES_SQL = f"""
SELECT line_id, generate_subscripts(vector, 1)::INTEGER AS dim, unnest(vector) AS value
FROM {dense_lines_sql("token_matrix", 16)} WHERE verdict = 'valid'
"""

LINE_VERDICTS_SQL = f"""
SELECT table_name, verdict, count(*) AS n_lines, min(line_id) AS first_line_id FROM (
    SELECT 'svm_counts' AS table_name, line_id, verdict FROM {sparse_lines_sql("svm_counts")}
    UNION ALL SELECT 'svm_forest', line_id, verdict FROM {sparse_lines_sql("svm_forest")}
    UNION ALL SELECT 'token_matrix', line_id, verdict FROM {dense_lines_sql("token_matrix", 16)}
    UNION ALL SELECT 'mixture_points', line_id, verdict FROM {dense_lines_sql("mixture_points", 3)}
) GROUP BY ALL
"""
