"""Input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import schemas
from tallymill.sources.files import read_files, stream_files
from tallymill.storage import join_path, path_exists

TABLE_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "order_updates": schemas.ORDER_UPDATES,
    "transaction_lines": schemas.TRANSACTION_LINES,
    "case_reports": schemas.CASE_REPORTS,
    "zipcode_lines": schemas.FILE_LINES,
    "text_lines": schemas.FILE_LINES,
    "people": schemas.PEOPLE,
    "people_nested": schemas.PEOPLE_NESTED,
    "clubs": schemas.CLUBS,
    "language_pairs": schemas.LANGUAGE_PAIRS,
    "documents": schemas.DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table lazily with its declared schema. No file is opened until an action runs."""
    return read_files(spark, table_path(data_dir, name), schema=TABLE_SCHEMAS[name])


def load_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with the schema stored in its files, for validation against the declared one."""
    return read_files(spark, table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    if not path_exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    # File streams require a directory or a glob, so use a glob to support single-file tables too.
    return stream_files(spark, table_path(data_dir, f"{{{name}}}"), TABLE_SCHEMAS[name])
