"""DuckDB SQL equivalents of the shared column expressions, used by the reference queries in tests."""


def time_sql(text: str) -> str:
    """Build SQL that parses `text` as a timestamp, yielding null unless the value round-trips."""
    time_format = "'%Y-%m-%d %H:%M:%S'"
    parsed = f"try_strptime({text}, {time_format})"
    return f"CASE WHEN strftime({parsed}, {time_format}) = {text} AND year({parsed}) > 0 THEN {parsed} END"


def integer_sql(text: str, data_type: str, padding: str = r"\s*") -> str:
    """Build SQL that parses `text` as an integer of `data_type`, yielding null if invalid."""
    pattern = rf"^{padding}([+-]?[0-9]+){padding}$"
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS {data_type})"


def decimal_sql(text: str, padding: str = r"\s*") -> str:
    """Build SQL that parses `text` as a finite double, yielding null if invalid."""
    pattern = (
        rf"^{padding}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){padding}$"
    )
    parsed = f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def exact_decimal_sql(amount: str) -> str:
    """Build SQL that casts a double to decimal via its string form, so sums and rounding are exact."""
    return f"{amount}::VARCHAR::DECIMAL(28, 8)"


def spelling_variants_sql(relation: str, *columns: str) -> str:
    """Build SQL that pairs each spelling variant in `columns` with the most frequent spelling.

    `relation` is a table name or subquery.
    """
    unpivot_sql = " UNION ALL ".join(
        f"SELECT '{name}', {name} FROM {relation}" for name in columns
    )
    return f"""
SELECT column_name, spelling, count(*) AS spelling_rows,
       first_value(spelling) OVER usual AS usual_spelling,
       first_value(count(*)) OVER usual AS usual_rows
FROM ({unpivot_sql}) cells(column_name, spelling)
GROUP BY 1, 2
WINDOW usual AS (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
QUALIFY spelling <> usual_spelling
"""
