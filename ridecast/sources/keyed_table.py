"""Parquet table upserts whose cost scales with the size of the changes rather than the table."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridecast.sources import workspace
from ridecast.sources.tables import read_or_empty

_COMPACTED = "settled"


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` per key. Rows with the same key and version must be identical.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    latest_values = [
        F.max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


class KeyedTable:
    """A merge-on-read table under ``folder`` that returns the highest version of each key.

    Upserts only append changes, and reads merge them with the compacted rows. Compaction runs once the changes are
    larger than the compacted data, which limits total write amplification to a small factor.

    The table has two generations. Compaction writes the inactive one and then switches a flag, so the active one is
    always complete, even after an interruption. Upserts are idempotent and order-independent, but must not run
    concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        version: str,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.version = version
        self._flag = posixpath.join(folder, "generation")

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        compacted, changes = (
            read_or_empty(self.spark, self._part(flag), self.schema)
            for flag in (True, False)
        )
        if not workspace.exists(self.spark, self._part(settled=False)):
            return compacted
        return latest_per_key(compacted.unionByName(changes), self.keys, self.version)

    def upsert(self, changes: DataFrame) -> None:
        """Insert new keys and update rows that have a higher version in ``changes``."""
        changes.select(*self.schema.names).write.mode("append").parquet(
            self._part(settled=False)
        )
        compacted_bytes, pending_bytes = (
            workspace.get_size_bytes(self.spark, self._part(flag))
            for flag in (True, False)
        )
        if pending_bytes > compacted_bytes:
            self.compact()

    def compact(self) -> None:
        """Merge all pending changes so that reads avoid a shuffle and open few files."""
        inactive = not workspace.is_flag_set(self.spark, self._flag)
        writer = (
            self.read()
            .withColumn(_COMPACTED, F.lit(True))
            .write.partitionBy(_COMPACTED)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._generation(inactive)
        )
        workspace.set_flag(self.spark, self._flag, inactive)

    def _generation(self, is_second: bool) -> str:
        return posixpath.join(self.folder, f"generation-{int(is_second)}")

    def _part(self, settled: bool) -> str:
        active_dir = self._generation(workspace.is_flag_set(self.spark, self._flag))
        return posixpath.join(active_dir, f"{_COMPACTED}={str(settled).lower()}")
