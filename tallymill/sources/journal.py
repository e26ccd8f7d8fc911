"""Parquet tables with atomic writes, each committed as a numbered step directory.

A step is committed once Spark writes its `_SUCCESS` marker, and is immutable afterwards. Readers
therefore never see a partial write, and a rerun retries only the uncommitted step. Concurrent
writers are not supported.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tallymill.operators.membership import fits_broadcast, semi_join
from tallymill.operators.versions import get_latest_per_key, upsert_by_key
from tallymill.storage import join_path, matching_paths, path_exists, require_plain_path

STEP_COLUMN = "step"
MAX_CHANGES = 50
# Column metadata field that identifies the key columns in a keyed table's files.
_KEY_METADATA_FIELD = "tallymill.key"
# Regardless of cluster defaults, write the `_SUCCESS` marker and fully overwrite any earlier attempt.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

_log = logging.getLogger(__name__)


class Journal:
    """An append-only table made up of all committed `step=N` directories under `path`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        # Spark reads all file columns as nullable, so relax the schema to allow writing them back.
        self.spark = spark
        self.path = require_plain_path(path)
        self.schema = schema.toNullable()

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        markers = matching_paths(self.spark, join_path(self._folder("*"), "_SUCCESS"))
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{STEP_COLUMN}="))
            for marker in markers
        )

    def has(self, step: int) -> bool:
        """Check whether `step` is committed. Unlike `steps`, the cost is independent of the step count."""
        return path_exists(self.spark, join_path(self._folder(step), "_SUCCESS"))

    def write(self, df: DataFrame, step: int, partition_by: Sequence[str] = ()) -> None:
        """Commit `df` as a new step, overwriting any partial output from an interrupted attempt."""
        if self.has(step):
            raise ValueError(f"step {step} of {self.path} is already finished")
        _log.info("writing step %d of %s", step, self.path)
        writer = (
            df.to(self.schema)
            .write.partitionBy(*partition_by)
            .options(**_WRITE_OPTIONS)
        )
        writer.parquet(self._folder(step), mode="overwrite")

    def partitions(self, column: str) -> set[str]:
        """Return the first partition column's committed values, as encoded in directory names."""
        committed_dirs = {f"{STEP_COLUMN}={step}" for step in self.steps()}
        partition_paths = matching_paths(
            self.spark, join_path(self._folder("*"), f"{column}=*")
        )
        dir_names = [path.split("/")[-2:] for path in partition_paths]
        return {
            name.removeprefix(f"{column}=")
            for step_dir, name in dir_names
            if step_dir in committed_dirs
        }

    def read_steps(self, steps: Sequence[int]) -> DataFrame:
        """Read the given steps, with each row's step number in the `step` column."""
        schema = StructType([*self.schema, StructField(STEP_COLUMN, LongType())])
        reader = self.spark.read.schema(schema)
        if steps:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*[self._folder(step) for step in steps])

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_steps(self.steps()).select(*self.schema.names)

    def _folder(self, step: int | str) -> str:
        return join_path(self.path, f"{STEP_COLUMN}={step}")


class KeyedTable:
    """A merge-on-read table in which an upserted row replaces all earlier rows with the same key.

    Write cost scales with the batch rather than the table: writes go to `changes/`, and readers
    merge them with the latest snapshot in `snapshots/`. Every `max_changes` writes, the changes are
    compacted into a new snapshot. Steps before that snapshot are not needed to read the current state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = MAX_CHANGES,
    ):
        self.keys = list(keys)
        self.max_changes = max_changes
        self._snapshots = Journal(spark, join_path(path, "snapshots"), schema)
        self._changes = Journal(spark, join_path(path, "changes"), schema)

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return sorted({*self._snapshots.steps(), *self._changes.steps()})

    def has(self, step: int) -> bool:
        """Check whether `step` is committed."""
        return self._changes.has(step) or self._snapshots.has(step)

    def create(self, df: DataFrame) -> None:
        """Initialize the table from `df`, which may have duplicate keys. No-op if the table exists."""
        if not self.steps():
            self._snapshots.write(self._with_marked_keys(df), 0)

    def write(self, df: DataFrame, step: int) -> None:
        """Upsert `df`, which must have unique keys, as the step after the last committed one."""
        if self.has(step):
            raise ValueError(f"step {step} is not later than the finished steps")
        if step > 0 and not self.has(step - 1):
            raise ValueError(f"step {step} doesn't follow a finished step")
        self._changes.write(self._with_marked_keys(df), step)
        if step > 0 and step % self.max_changes == 0:
            self._snapshots.write(self._with_marked_keys(self.read()), step)

    def fold_large_changes(self) -> None:
        """Compact into a snapshot if the changed keys cannot be broadcast, avoiding a shuffle on read."""
        _, change_steps = self._live_steps()
        if change_steps and not fits_broadcast(
            self._changes.read_steps(change_steps).select(*self.keys)
        ):
            self._snapshots.write(self._with_marked_keys(self.read()), change_steps[-1])

    def read(
        self, keys: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current state, or the state prior to step `before`, optionally filtered to `keys`."""
        snapshot_steps, change_steps = self._live_steps(before)
        base = self._snapshots.read_steps(snapshot_steps)
        updates = self._changes.read_steps(change_steps)
        if keys is not None:
            base = semi_join(base, keys)
            updates = semi_join(updates, keys)
        if not change_steps:
            return base.drop(STEP_COLUMN)
        if len(change_steps) > 1:
            updates = get_latest_per_key(updates, self.keys, [STEP_COLUMN])
        return (
            upsert_by_key(base, updates, self.keys) if snapshot_steps else updates
        ).drop(STEP_COLUMN)

    def written_in(self, step: int) -> DataFrame:
        """Return the rows upserted by `write` in `step`. Empty for the step written by `create`."""
        return self._changes.read_steps([step] if self._changes.has(step) else []).drop(
            STEP_COLUMN
        )

    def _live_steps(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the latest snapshot step, if any, and the change steps after it."""
        snapshot_steps = [step for step in self._snapshots.steps() if step < before][
            -1:
        ]
        last_compacted = max(snapshot_steps, default=-1)
        return snapshot_steps, [
            step for step in self._changes.steps() if last_compacted < step < before
        ]

    def _with_marked_keys(self, df: DataFrame) -> DataFrame:
        for key in self.keys:
            df = df.withMetadata(key, {_KEY_METADATA_FIELD: True})
        return df


def open_table(spark: SparkSession, path: str) -> Journal | KeyedTable:
    """Open the table at `path`, reading its schema and key columns from the Parquet metadata."""
    path = require_plain_path(path)
    marker_glob = f"{STEP_COLUMN}=*/_SUCCESS"
    keyed_markers = matching_paths(
        spark, join_path(path, "{snapshots,changes}", marker_glob)
    )
    markers = keyed_markers or matching_paths(spark, join_path(path, marker_glob))
    if not markers:
        raise FileNotFoundError(f"no table has a finished step in {path}")
    schema = spark.read.parquet(markers[0].removesuffix("_SUCCESS")).schema
    keys = [field.name for field in schema if field.metadata.get(_KEY_METADATA_FIELD)]
    schema = StructType([StructField(field.name, field.dataType) for field in schema])
    return (
        KeyedTable(spark, path, schema, keys)
        if keyed_markers
        else Journal(spark, path, schema)
    )
