"""DuckDB SQL for the exact text queries."""

_TERMS_CTE = r"""
labelled AS (SELECT * FROM short_texts WHERE body IS NOT NULL AND class_label IN (0, 1)),
terms AS (
    SELECT text_id, class_label, unnest(regexp_extract_all(lower(body), '[^ \t\n\v\f\r]+')) AS term FROM short_texts
)"""

TOKENS_SQL = r"""
WITH pieces AS (
    SELECT text_id,
           string_split(rtrim(regexp_replace(lower(body), '[\t\n\v\f\r]', ' ', 'g'), ' '), ' ') AS tokens
    FROM short_texts WHERE NOT regexp_full_match(body, '[ \t\n\v\f\r]+')
)
SELECT text_id, generate_subscripts(tokens, 1)::INTEGER AS pos, unnest(tokens) AS token FROM pieces
"""

TERM_COUNT_LINES_SQL = f"""
WITH {_TERMS_CTE},
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) AS term_index
    FROM terms WHERE class_label IN (0, 1) GROUP BY term
),
counts AS (SELECT text_id, term_index, count(*) AS n FROM terms JOIN vocabulary USING (term) GROUP BY ALL)
SELECT text_id,
       concat_ws(' ', class_label::INTEGER, string_agg(term_index || ':' || n, ' ' ORDER BY term_index)) AS line
FROM labelled LEFT JOIN counts USING (text_id) GROUP BY text_id, class_label
"""

VOCABULARY_PREDICTIONS_SQL = f"""
WITH {_TERMS_CTE},
counts AS (
    SELECT term, 1 + count(*) FILTER (class_label = 0) AS in_0, 1 + count(*) FILTER (class_label = 1) AS in_1
    FROM terms WHERE class_label IN (0, 1) GROUP BY term
),
model AS (SELECT term, ln(in_1 / sum(in_1) OVER ()) - ln(in_0 / sum(in_0) OVER ()) AS weight FROM counts),
prior AS (
    SELECT ln((1 + count(*) FILTER (class_label = 1)) / (1 + count(*) FILTER (class_label = 0))) FROM labelled
),
evidence AS (SELECT text_id, sum(weight) AS weight FROM terms JOIN model USING (term) GROUP BY text_id),
scored AS (
    SELECT text_id, if(body IS NULL, NULL, (FROM prior) + coalesce(weight, 0)) AS log_odds
    FROM short_texts LEFT JOIN evidence USING (text_id) WHERE class_label IS NULL
)
SELECT text_id, (log_odds > 1e-11)::DOUBLE AS prediction, 1 / (1 + exp(-abs(log_odds))) AS probability FROM scored
"""
