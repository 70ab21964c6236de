"""Snapshots of Parquet tables, committed atomically so that an interrupted job can resume."""

import json
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farspan.sources.files import read_small_text_file, write_note
from farspan.sources.sinks import replace_table

# Slots for the current snapshot, the previous one (for active readers) and the one being written.
_N_SLOTS = 3


@dataclass
class Snapshot:
    """One version of a job's tables. Version -1 means no snapshot has been committed yet."""

    spark: SparkSession
    path: str
    version: int = -1
    schemas: dict[str, dict] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        """Whether any run has been committed."""
        return self.version >= 0

    def table(self, name: str) -> DataFrame:
        """Read a snapshot table. It stays readable until two more snapshots are committed."""
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(
            f"{_slot_path(self.path, self.version)}/{name}"
        )

    def plus(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the matching columns of table ``name``, if that table exists."""
        if name not in self.schemas:
            return rows
        return self.table(name).select(*rows.columns).unionByName(rows)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to this uncommitted snapshot and return the written table."""
        written_df = replace_table(df, f"{_slot_path(self.path, self.version)}/{name}")
        self.schemas[name] = written_df.schema.jsonValue()
        return written_df


def get_latest_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Return the latest committed snapshot under ``path``."""
    snapshots = [Snapshot(spark, path)]
    for slot in range(_N_SLOTS):
        # A manifest is missing or truncated if its snapshot was never committed.
        with suppress(json.JSONDecodeError):
            manifest = json.loads(
                read_small_text_file(spark, _manifest_path(path, slot))
            )
            snapshots.append(Snapshot(spark, path, **manifest))
    return max(snapshots, key=lambda snapshot: snapshot.version)


@contextmanager
def write_next_snapshot(current: Snapshot) -> Iterator[Snapshot]:
    """Yield the snapshot after ``current`` and commit it only if the block exits without error.

    Snapshots rotate through a fixed number of directories, so old versions do not accumulate.
    Concurrent writers to the same path are not supported.
    """
    pending = Snapshot(current.spark, current.path, current.version + 1)
    yield pending
    manifest = json.dumps({"version": pending.version, "schemas": pending.schemas})
    write_note(pending.spark, _manifest_path(pending.path, pending.version), manifest)


def _slot_path(path: str, version: int) -> str:
    return f"{path}/slot-{version % _N_SLOTS}"


def _manifest_path(path: str, version: int) -> str:
    return f"{_slot_path(path, version)}/manifest.json"
