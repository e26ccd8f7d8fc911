"""Parse transaction text lines into a typed table and five derived views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallymill.jobs.publishing import Tables, publish, summarise
from tallymill.plans.transactions import reports


def run_transactions(lines: DataFrame, output: str) -> Tables:
    """Write valid lines to `typed` and invalid lines to `rejected`, plus the views derived from `typed`."""
    parsed, rejected = reports.split_lines(lines)
    views = {
        "high_quantity": reports.high_quantity(parsed),
        "product_names": reports.product_names(parsed),
        "electronics": reports.filter_by_category(parsed),
        "with_points": reports.with_points(parsed),
        "price_label": reports.with_price_label(parsed),
    }
    return publish({"typed": parsed, "rejected": rejected, **views}, output)


def summarise_quantities(tables: Tables) -> DataFrame:
    """Return each table's row count and total quantity (null if it has no `quantity` column)."""

    def build_quantity_metrics(table: DataFrame) -> list[Column]:
        total = (
            F.sum("quantity")
            if "quantity" in table.columns
            else lit(None).cast("bigint")
        )
        return [total.alias("total_quantity")]

    return summarise(tables, "report", build_quantity_metrics)
