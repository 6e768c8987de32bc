"""DuckDB SQL equivalents of the passenger CSV queries."""

from tallyfit.plans.passenger_files import TRAIN_SCHEMA
from tallyfit.plans.vector_files_sql import NUMBER_REGEX


def _cast_sql(name: str, sql_type: str) -> str:
    if sql_type == "string":
        return name
    pattern = NUMBER_REGEX if sql_type == "float" else "[+-]?[0-9]+"
    cast_expr = f"try_cast({name} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_CAST_EXPRS = {
    field.name: _cast_sql(field.name, field.dataType.simpleString())
    for field in TRAIN_SCHEMA
}
_QUOTE = '"'

_CELLS_CTE = f"""
pieces AS (
    SELECT dataset, [if(piece[1] = '{_QUOTE}', replace(piece[2:-2], '{_QUOTE * 2}', '{_QUOTE}'), piece)
                     FOR piece IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS texts
    FROM passenger_csv WHERE line_no <> 1 AND NOT regexp_full_match(line, ' *')
),
aligned AS (SELECT dataset, if(dataset = 'test', [texts[1], NULL] || texts[2:], texts) AS texts FROM pieces),
cells AS (
    SELECT dataset, {", ".join(f"nullif(texts[{idx}], '') AS {name}" for idx, name in enumerate(_CAST_EXPRS, 1))}
    FROM aligned
)"""

TYPED_PASSENGERS_SQL = f"""
WITH {_CELLS_CTE} SELECT dataset, {", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRS.items())} FROM cells
"""

CELL_AUDIT_SQL = f"WITH {_CELLS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT dataset, '{name}' AS column_name, count(*) AS n_lines, count(*) - count({name}) AS n_missing,
           count({name}) - count({expr}) AS n_malformed, count({expr}) AS n_good
    FROM cells WHERE dataset = 'train' OR '{name}' <> 'survived' GROUP BY dataset"""
    for name, expr in _CAST_EXPRS.items()
)

EXPORTED_PASSENGERS_SQL = """
SELECT passenger_id, survived, pclass, nullif(full_name, '') AS full_name, nullif(sex, '') AS sex,
       if(isfinite(age), age, NULL) AS age, sibsp, parch, nullif(ticket, '') AS ticket,
       if(isfinite(fare), fare, NULL) AS fare, nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
FROM passengers_train
"""
