"""DuckDB SQL equivalents of the key-value aggregation queries."""

SUM_BY_KEY_SQL = "SELECT pair_key, coalesce(sum(pair_value), 0)::BIGINT AS total FROM keyed_pairs GROUP BY pair_key"

SUM_OF_ALL_SQL = "SELECT coalesce(sum(pair_value), 0)::BIGINT AS total FROM keyed_pairs"
