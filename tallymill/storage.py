"""Path utilities and shared storage for intermediate results.

Intermediate results must survive executor loss, so they are stored under `spark.checkpoint.dir`.
This module never deletes files, so configure a retention policy for that directory.
"""

import tempfile
import uuid
from pathlib import PurePosixPath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    """Join `parts` onto `base_dir`, which may be a local path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def require_plain_path(path: str) -> str:
    """Return `path`, rejecting glob characters, which Spark writes literally but expands on read."""
    if glob_chars := sorted(set(str(path)) & set("*?[]{}\\")):
        raise ValueError(
            f"a table at {path} could not be read back; avoid {' '.join(glob_chars)}"
        )
    return str(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`, on any file system Spark supports."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def is_read_from_path(df: DataFrame, path: str) -> bool:
    """Check whether any input file of `df` is at or under `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if not file_system.exists(hadoop_path):
        return False
    base_uri = urlsplit(file_system.makeQualified(hadoop_path).toUri().toString())
    return any(
        file_uri[:2] == base_uri[:2]
        and PurePosixPath(file_uri.path).is_relative_to(base_uri.path)
        for file_uri in map(urlsplit, df.inputFiles())
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`, since PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique staging path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so all downstream actions see the same rows."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared directory.

    Unlike `checkpoint_dataframe`, this allows downstream column pruning and gives Spark accurate
    size statistics for join planning.
    """
    path = new_staging_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
