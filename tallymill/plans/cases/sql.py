"""DuckDB reference SQL for the case reports, each named after the query it verifies in tests."""

from tallymill.functions.sql import decimal_sql, integer_sql, spelling_variants_sql

_CASES = f"""(
    SELECT province, city, is_group, infection_case AS infection_source,
           {integer_sql("confirmed", "INT")} AS confirmed,
           {decimal_sql("latitude")} AS latitude, {decimal_sql("longitude")} AS longitude
    FROM case_reports)"""


def _top_two_sql(group_cols: str) -> str:
    return f"""
SELECT {group_cols}, sum(confirmed)::BIGINT AS total_confirmed,
       (dense_rank() OVER (ORDER BY sum(confirmed) DESC NULLS LAST))::INT AS case_rank
FROM {_CASES}
GROUP BY {group_cols}
QUALIFY case_rank <= 2
"""


CASES_SOURCE_VIEW = f"SELECT province, city, infection_source, confirmed FROM {_CASES}"

CASES_TRIMMED = (
    f"SELECT province, city, is_group, infection_source, confirmed FROM {_CASES}"
)

CASES_FOCUS_ROWS = f"{CASES_TRIMMED} WHERE province = 'Daegu' AND confirmed > 10"

CASES_CITY_TOTALS = f"""
SELECT province, city, sum(confirmed)::BIGINT AS total_confirmed,
       max(confirmed) AS max_from_one_confirmed_case
FROM {_CASES}
GROUP BY 1, 2
ORDER BY total_confirmed NULLS FIRST
"""

CASES_TOP_PLACES = _top_two_sql("province, city")

CASES_TOP_PROVINCES = _top_two_sql("province")

CASES_FOCUS_CITIES = f"""
SELECT province, city, sum(confirmed)::BIGINT AS total_confirmed
FROM {_CASES}
WHERE province = 'Daegu'
GROUP BY 1, 2 HAVING sum(confirmed) > 10
"""

CASES_TOP_SOURCES = f"""
SELECT *, (dense_rank() OVER (PARTITION BY province ORDER BY total_confirmed DESC))::INT AS source_rank,
       total_confirmed / nullif(sum(total_confirmed) OVER (PARTITION BY province), 0) AS province_share
FROM (SELECT province, infection_source, sum(confirmed)::BIGINT AS total_confirmed
      FROM {_CASES} WHERE confirmed IS NOT NULL GROUP BY 1, 2)
QUALIFY source_rank <= 2
"""

CASES_PROVINCE_PROFILE = f"""
SELECT province, count(*) AS reports, coalesce(sum(confirmed), 0)::BIGINT AS total_confirmed,
       coalesce(sum(confirmed) FILTER (is_group), 0)::BIGINT AS group_confirmed,
       count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS located_reports,
       avg(latitude) FILTER (longitude IS NOT NULL) AS mean_latitude,
       avg(longitude) FILTER (latitude IS NOT NULL) AS mean_longitude
FROM {_CASES}
GROUP BY 1
"""

CASES_UNREADABLE_COUNTS = f"""
SELECT province, confirmed AS confirmed_text, count(*) AS reports
FROM case_reports
WHERE confirmed IS NOT NULL AND {integer_sql("confirmed", "INT")} IS NULL
GROUP BY 1, 2
"""

CASES_SPELLING_VARIANTS = spelling_variants_sql(
    _CASES, "province", "city", "infection_source"
)
