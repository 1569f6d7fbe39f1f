"""The stored state in buckets by key, so that a diff shuffles the snapshot and leaves the state where it lies.

Each version of the state is a folder, declared to the session as a bucketed table. A join
on the key reads the buckets as they are. The next version is written bucket by bucket in
the tasks that read the last one, so the state is never shuffled again after the first load.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from titlewave.schema import FLAG, KEY, PAYLOAD, TYPED_STATE_SCHEMA


class BucketedStates:
    """Versions of the typed state in ``buckets`` hash buckets each; a ``SnapshotReconciler`` takes it as ``states``.

    Choose as many buckets as keep one within about 200 MB. All versions of a state must
    have the same number. The tables are only names for folders: dropping one leaves its
    files, and a new session declares the folders that it reads.
    """

    def __init__(self, spark: SparkSession, buckets: int = 200):
        self.spark = spark
        self.buckets = buckets

    def _table(self, path: str) -> str:
        return f"titlewave_state_{sha256(path.encode()).hexdigest()[:24]}"

    def read(self, path: str) -> DataFrame:
        table = self._table(path)
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TYPED_STATE_SCHEMA)
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({KEY}) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{place}'")
        return self.spark.table(table)

    def _save(self, state: DataFrame, path: str) -> None:
        state.select(KEY, *PAYLOAD, FLAG).write.format("parquet").bucketBy(self.buckets, KEY).option(
            "path", path).saveAsTable(self._table(path))

    def write_first(self, state: DataFrame, path: str) -> None:
        # The buckets use the same hash as this shuffle, so each becomes one file.
        self._save(state.repartition(self.buckets, KEY), path)

    def write_next(self, state: DataFrame, previous: str, path: str) -> None:
        """Write the state that follows the one at ``previous``; rows kept from that one stay in their tasks."""
        self._save(state, path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table(previous)}")
