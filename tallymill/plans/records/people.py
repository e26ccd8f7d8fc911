"""Convert staff records between flat and nested schemas, and summarize their salaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tallymill.functions.times import parse_date
from tallymill.operators.nested import flatten, nest_columns
from tallymill.sources.schemas import PEOPLE, PEOPLE_NESTED, PERSON_NAME, require_schema


def nest_names(people: DataFrame) -> DataFrame:
    """Nest the name columns of flat records in a `person_name` struct and drop the date of birth."""
    return nest_columns(
        require_schema(people, PEOPLE).drop("dob"), "person_name", PERSON_NAME.names
    )


def flatten_names(people: DataFrame) -> DataFrame:
    """Flatten the `person_name` struct into top-level columns and place them first."""
    flattened = flatten(require_schema(people, PEOPLE_NESTED), "person_name")
    return flattened.select(*PERSON_NAME.names, "id", "gender", "salary")


def summarize_salaries(people: DataFrame) -> DataFrame:
    """Summarize record counts and salaries by gender and birth decade, treating negative salaries as null."""
    valid_salary = when(col("salary") >= 0, col("salary"))
    stats_by_dob = people.groupBy("gender", "dob").agg(
        count("*").alias("records"),
        count(valid_salary).alias("known"),
        F.sum(valid_salary).alias("payroll"),
        F.max(valid_salary).alias("highest"),
    )
    # Parse dates after pre-aggregating, so parsing runs once per group instead of once per row.
    year = F.year(parse_date(col("dob")))
    return stats_by_dob.groupBy("gender", (year - year % 10).alias("birth_decade")).agg(
        F.sum("records").alias("records"),
        F.sum("known").alias("known_salaries"),
        try_divide(F.sum("payroll"), F.sum("known")).alias("mean_salary"),
        F.max("highest").alias("max_salary"),
    )
