"""DuckDB reference SQL for the record queries. Each constant is named after the query it verifies."""

from tallymill.functions.sql import integer_sql

CLUBS_FLATTEN = """
SELECT clubs_name, trophies_won.ucl, trophies_won.premier, trophies_won.europa,
       list_sum([trophies_won.ucl, trophies_won.premier, trophies_won.europa])::BIGINT
           AS total_trophies,
       len(players_famous)::INT AS player_count, position_this_season
FROM clubs
"""

CLUBS_PLAYERS = """
SELECT clubs_name, position_this_season, generate_subscripts(players_famous, 1)::INT AS player_no,
       unnest(players_famous) AS player
FROM clubs
"""

PLAYER_CLUBS = f"""
SELECT player, count(*) AS mentions,
       coalesce(list_sort(list(DISTINCT clubs_name) FILTER (clubs_name IS NOT NULL)), []) AS club_names,
       min(position_this_season) AS best_position
FROM ({CLUBS_PLAYERS})
WHERE player IS NOT NULL
GROUP BY 1
"""

PEOPLE_NEST_NAMES = """
SELECT id, struct_pack(firstname, middlename, lastname) AS person_name, gender, salary FROM people
"""

PEOPLE_FLATTEN_NAMES = "SELECT person_name.*, id, gender, salary FROM people_nested"

LANGUAGE_USERS_TABLE = (
    "SELECT field_1 AS language, field_2 AS users_count FROM language_pairs"
)

_FIELDS = [
    ("people", "id", 1, "string"),
    ("people", "firstname", 2, "string"),
    ("people", "middlename", 3, "string"),
    ("people", "lastname", 4, "string"),
    ("people", "dob", 5, "string"),
    ("people", "gender", 6, "string"),
    ("people", "salary", 7, "bigint"),
    ("people_nested", "id", 1, "string"),
    ("people_nested", "person_name", 2, "struct"),
    ("people_nested", "person_name.firstname", 1, "string"),
    ("people_nested", "person_name.middlename", 2, "string"),
    ("people_nested", "person_name.lastname", 3, "string"),
    ("people_nested", "gender", 3, "string"),
    ("people_nested", "salary", 4, "int"),
    ("clubs", "clubs_name", 1, "string"),
    ("clubs", "trophies_won", 2, "struct"),
    ("clubs", "trophies_won.ucl", 1, "int"),
    ("clubs", "trophies_won.premier", 2, "int"),
    ("clubs", "trophies_won.europa", 3, "int"),
    ("clubs", "players_famous", 3, "array<string>"),
    ("clubs", "position_this_season", 4, "int"),
]

SCHEMA_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{path}' AS field_path, {position} AS field_no,
               '{data_type}' AS data_type, count(*) AS total_rows, count(*) - count({path}) AS null_rows
        FROM {table}""" for table, path, position, data_type in _FIELDS
)

PEOPLE_SALARY_PROFILE = r"""
SELECT gender, (nullif(greatest(year(born), 0), 0) // 10 * 10)::INT AS birth_decade,
       count(*) AS records, count(known) AS known_salaries,
       avg(known) AS mean_salary, max(known) AS max_salary
FROM (SELECT gender, if(salary >= 0, salary, NULL) AS known,
             CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d|\d{8}')
                  THEN try_strptime(replace(dob, '-', ''), '%Y%m%d') END AS born
      FROM people)
GROUP BY 1, 2
"""

LANGUAGE_USERS_SUMMARY = f"""
SELECT language, count(*) AS reports, count(*) - count(users) AS unreadable_reports,
       min(users) AS min_users, max(users) AS max_users, avg(users) AS mean_users
FROM (SELECT field_1 AS language, {integer_sql("field_2", "BIGINT")} AS users FROM language_pairs)
GROUP BY 1
"""
