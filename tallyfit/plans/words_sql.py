"""DuckDB SQL for the exact word queries."""

SPLIT_TOKENS_SQL = """
WITH pieces AS (
    SELECT line_id, string_split(rtrim(line, ' '), ' ') AS words
    FROM text_lines WHERE NOT regexp_full_match(line, ' +')
)
SELECT line_id, generate_subscripts(words, 1)::INTEGER AS pos, unnest(words) AS word FROM pieces
"""

WORD_COUNT_SQL = (
    f"SELECT word, 2 * count(*) AS total FROM ({SPLIT_TOKENS_SQL}) GROUP BY word"
)

WORD_FREQUENCY_RANK_SQL = r"""
WITH words AS (SELECT unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents),
counts AS (SELECT word, count(*) AS n_occurrences FROM words GROUP BY word)
SELECT word, n_occurrences, row_number() OVER by_frequency AS pos,
       sum(n_occurrences) OVER by_frequency / sum(n_occurrences) OVER () AS coverage
FROM counts WINDOW by_frequency AS (ORDER BY n_occurrences DESC, word)
"""
