"""DuckDB reference SQL for the postal code reports, named after the queries they validate in tests."""

from tallymill.functions.sql import decimal_sql, integer_sql
from tallymill.sources.schemas import ZIPCODES


def cells_sql() -> str:
    """Build a subquery that parses non-blank `zipcode_lines` rows into a list of unquoted `cells`."""
    return r"""(
        SELECT *, list_transform(
                      regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), ''))
                      AS cells
        FROM zipcode_lines
        WHERE regexp_matches(line, '\S'))"""


def typed_cell_sql(cell: str, data_type: str) -> str:
    """Build SQL that casts the string `cell` to the Spark type `data_type`, or null if invalid."""
    return {
        "string": cell,
        "int": integer_sql(cell, "INT", padding=""),
        "bigint": integer_sql(cell, "BIGINT", padding=""),
        "double": decimal_sql(cell, padding=""),
        "boolean": f"CASE lower({cell}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    }[data_type]


_CELLS = {
    name: f"cells[{position}]" for position, name in enumerate(ZIPCODES.names, start=1)
}
_TYPED = {
    f.name: typed_cell_sql(_CELLS[f.name], f.dataType.simpleString()) for f in ZIPCODES
}
_INVALID_COLUMNS = ", ".join(
    f"CASE WHEN {_CELLS[name]} IS NOT NULL AND {cast_expr} IS NULL THEN '{name}' END"
    for name, cast_expr in _TYPED.items()
)

CSV_MALFORMED_LINES = f"""
SELECT *
FROM (SELECT file_name, line_no, line, len(cells)::INT AS cell_count,
             list_filter([{_INVALID_COLUMNS}], lambda name: name IS NOT NULL) AS bad_columns
      FROM {cells_sql()} WHERE line_no <> 1)
WHERE cell_count <> 20 OR len(bad_columns) > 0
"""

ZIPCODES_STATE_SUMMARY = f"""
SELECT {_TYPED["state"]} AS state, count(*) AS records,
       count(DISTINCT {_TYPED["zipcode"]}) AS zipcodes,
       count(*) FILTER ({_TYPED["decommisioned"]}) AS retired_records,
       sum({_TYPED["estimated_population"]})::BIGINT AS population,
       sum({_TYPED["total_wages"]})::BIGINT AS wages
FROM {cells_sql()}
WHERE line_no <> 1
GROUP BY 1
"""

ZIPCODES_DIRECTORY = f"""
SELECT zipcode, state, city, avg(north) FILTER (east IS NOT NULL) AS lat,
       avg(east) FILTER (north IS NOT NULL) AS long,
       (sum(count(*)) OVER code)::BIGINT AS records, count(*) OVER code AS places
FROM (SELECT lpad(nullif(regexp_extract({_CELLS["zipcode"]}, '^ *([0-9]{{1,5}}) *$', 1), ''), 5, '0')
                 AS zipcode,
             nullif(upper(trim({_CELLS["state"]}, ' ')), '') AS state,
             nullif(trim({_CELLS["city"]}, ' '), '') AS city,
             {_TYPED["lat"]} AS north, {_TYPED["long"]} AS east
      FROM {cells_sql()} WHERE line_no <> 1)
WHERE zipcode IS NOT NULL
GROUP BY 1, 2, 3
WINDOW code AS (PARTITION BY zipcode)
QUALIFY row_number() OVER (code ORDER BY count(*) DESC, state NULLS FIRST, city NULLS FIRST) = 1
"""
