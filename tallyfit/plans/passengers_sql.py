"""DuckDB SQL equivalents of the passenger preprocessing queries that have exact results."""

_UNIONED_CTE = """
stacked AS (
    SELECT 'train' AS dataset, * FROM passengers_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM passengers_test
)"""

_DERIVED_CTE = rf"""
{_UNIONED_CTE},
named AS (
    SELECT *, CASE WHEN regexp_matches(full_name, ', .*\.')
                        AND NOT regexp_matches(full_name, '[\n\r\x{{85}}\x{{2028}}\x{{2029}}]')
                   THEN regexp_extract(full_name, '.*, ([^.]*)\.', 1) END AS raw_title
    FROM stacked
),
derived AS (
    SELECT * REPLACE (
               if(isfinite(age), age, coalesce(avg(age) FILTER (isfinite(age)) OVER (), 0)) AS age,
               if(isfinite(fare), fare, coalesce(avg(fare) FILTER (isfinite(fare)) OVER (), 0)) AS fare,
               if(embarked <> '', embarked, 'S') AS embarked),
           sibsp::BIGINT + parch + 1 AS family_size,
           CASE WHEN raw_title IN ('Mrs', 'Lady', 'Mme') THEN 'Mrs'
                WHEN raw_title IN ('Miss', 'Mlle') THEN 'Miss'
                WHEN raw_title IN ('Col', 'Capt', 'Major') THEN 'Col'
                WHEN raw_title IN ('Ms', 'Master', 'Rev', 'Sir', 'Dr') THEN raw_title
                WHEN raw_title IS NULL OR raw_title = 'Don' OR sex = 'male' THEN 'Mr'
                ELSE 'Mrs' END AS title
    FROM named
)"""

_INDEXED_CTE = f"""
{_DERIVED_CTE},
cells AS (
    SELECT unnest(['pclass', 'sex', 'embarked', 'title', 'survived']) AS column_name,
           unnest([pclass::VARCHAR, sex, embarked, title, survived::VARCHAR]) AS category
    FROM derived
),
dictionary AS (
    SELECT column_name, category, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS idx
    FROM cells WHERE category IS NOT NULL GROUP BY column_name, category
)"""


def _category_index_sql(name: str) -> str:
    return f"(SELECT idx FROM dictionary WHERE column_name = '{name}' AND category = {name}::VARCHAR)"


PROJECTED_PASSENGERS_SQL = """
SELECT passenger_id, pclass AS travel_class, survived::VARCHAR AS survived_text, 'train' AS dataset
FROM passengers_train
"""

UNIONED_PASSENGERS_SQL = f"""
WITH {_UNIONED_CTE}
SELECT dataset, if(dataset = 'test', '0', survived::VARCHAR) AS survived_text,
       passenger_id, pclass, sex, age, sibsp, parch, fare, embarked
FROM stacked
"""

PASSENGER_STATS_SQL = f"""
WITH {_UNIONED_CTE}
SELECT count(*) AS n_rows,
       count(*) FILTER (isfinite(age)) AS n_age, avg(age) FILTER (isfinite(age)) AS mean_age,
       count(*) FILTER (isfinite(fare)) AS n_fare, avg(fare) FILTER (isfinite(fare)) AS mean_fare
FROM stacked
"""

FILLED_PORTS_SQL = (
    f"WITH {_DERIVED_CTE} SELECT dataset, passenger_id, embarked FROM derived"
)

FILLED_PASSENGERS_SQL = f"WITH {_DERIVED_CTE} SELECT dataset, passenger_id, age, fare, embarked FROM derived"

TITLES_SQL = f"WITH {_DERIVED_CTE} SELECT dataset, passenger_id, full_name, sex, title FROM derived"

FAMILY_SIZES_SQL = f"WITH {_DERIVED_CTE} SELECT dataset, passenger_id, sibsp, parch, family_size FROM derived"

TITLES_AND_FAMILY_SIZES_SQL = (
    f"WITH {_DERIVED_CTE} SELECT dataset, passenger_id, title, family_size FROM derived"
)

SURVIVAL_RATES_SQL = f"""
WITH {_DERIVED_CTE}
SELECT title, pclass, family_size, count(*) AS n_passengers, count(*) FILTER (survived = 1) AS n_survived,
       n_survived / n_passengers AS survival_rate
FROM derived WHERE survived IN (0, 1) GROUP BY title, pclass, family_size
"""

CATEGORY_DICTIONARY_SQL = f"WITH {_INDEXED_CTE} SELECT * FROM dictionary"

LABEL_INDEXES_SQL = f"""
WITH {_INDEXED_CTE}
SELECT passenger_id,
       coalesce({_category_index_sql("survived")},
                (SELECT count(DISTINCT survived) FROM passengers_train))::INTEGER AS survived_idx,
       survived::VARCHAR AS survived_text
FROM passengers_train
"""

PASSENGER_FEATURES_SQL = f"""
WITH {_INDEXED_CTE}
SELECT dataset, passenger_id, age, sibsp::DOUBLE AS sibsp, parch::DOUBLE AS parch, fare,
       family_size::DOUBLE AS family_size,
       {_category_index_sql("pclass")}::DOUBLE AS pclass_idx, {_category_index_sql("sex")}::DOUBLE AS sex_idx,
       {_category_index_sql("embarked")}::DOUBLE AS embarked_idx, {_category_index_sql("title")}::DOUBLE AS title_idx
FROM derived WHERE pclass IS NOT NULL AND sex IS NOT NULL AND family_size IS NOT NULL
"""
