"""A versioned Parquet table with atomic commits.

Every write goes to a new directory. A numbered manifest, written last, lists the directories that
make up the table, so a failure at any point leaves the previous version readable. A table can be
partitioned, in which case an update rewrites only the affected partitions. Concurrent writers are
not supported.
"""

import json
from collections import deque
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from landloom.distributed.joins import join_dimension
from landloom.sources.folders import Location, TempFolder

_PARTITION_COLUMN = "table_part"
_SINGLE_PARTITION_VALUE = "all"

# Retain recent versions so that in-flight reads can finish while new versions are committed.
_RETAINED_VERSIONS = 5


class StoredTable:
    """A versioned table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._records = self._root / "_versions"
        self._own_folders: list[TempFolder] = []
        self._own_records: deque[dict] = deque(maxlen=_RETAINED_VERSIONS)

    def exists(self) -> bool:
        return self._latest()["version"] > 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when replayed after a restart."""
        last_batch_id = self._latest()["batch_id"]
        return last_batch_id is not None and last_batch_id >= batch_id

    def note(self) -> dict | None:
        """Return the custom metadata last committed with the table, such as its lineage."""
        return self._latest().get("note")

    def part_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each partition."""
        return {
            name: sum(
                (self._root / data_dir / f"{_PARTITION_COLUMN}={name}").size()
                for data_dir in data_dirs
            )
            for name, data_dirs in self._latest()["parts"].items()
        }

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to the given ``partitions``."""
        manifest = self._latest()
        if not manifest["version"]:
            raise FileNotFoundError(f"no table has been stored at {self._root.path}")
        partition_names = (
            manifest["parts"] if partitions is None else map(str, partitions)
        )
        paths = [
            f"{self._root.path}/{data_dir}/{_PARTITION_COLUMN}={name}"
            for name in partition_names
            for data_dir in manifest["parts"].get(name, [])
        ]
        schema = StructType.fromJson(manifest["schema"])
        if not paths:
            return self._spark.createDataFrame([], schema).filter(lit(False))
        return self._spark.read.schema(schema).parquet(*paths)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not yet in the table, for idempotent appends."""
        if not self.exists():
            return df
        return join_dimension(df, self.read().select(key).distinct(), [key], "anti")

    def replace(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        only: Iterable[object] | None = None,
        batch_id: int | None = None,
        note: dict | None = None,
    ) -> None:
        """Overwrite the whole table, or just the partitions in ``only``, with ``df``."""
        manifest = self._latest()
        replaced = set(manifest["parts"] if only is None else map(str, only))
        retained = {
            name: data_dirs
            for name, data_dirs in manifest["parts"].items()
            if name not in replaced
        }
        if partition_expr is not None:
            # Rebalance so that small partitions get one file and large ones are split across tasks.
            df = df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
                "rebalance", _PARTITION_COLUMN
            )
        self._commit(
            df,
            retained,
            manifest | {"batch_id": batch_id} | ({"note": note} if note else {}),
        )

    def add_part(
        self, partition_name: object, df: DataFrame, replaced: list[str], batch_id: int
    ) -> None:
        """Write ``df``, without repartitioning, as one table partition superseding those in ``replaced``."""
        manifest = self._latest()
        retained = {
            name: data_dirs
            for name, data_dirs in manifest["parts"].items()
            if name not in replaced
        }
        self._commit(df, retained, manifest | {"batch_id": batch_id}, partition_name)

    def append(self, df: DataFrame, partition_expr: Column | None = None) -> None:
        """Append ``df`` to the table."""
        manifest = self._latest()
        if partition_expr is not None:
            df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        self._commit(df, manifest["parts"], manifest)

    def _latest(self) -> dict:
        if self._own_records:
            return self._own_records[-1]
        manifest_names = [
            name for name in self._records.names() if name.endswith(".json")
        ]
        if not manifest_names:
            return {"version": 0, "batch_id": None, "parts": {}}
        return json.loads((self._records / manifest_names[-1]).read_text())

    def _commit(
        self,
        df: DataFrame,
        retained: dict,
        base_manifest: dict,
        default_partition: object = _SINGLE_PARTITION_VALUE,
    ) -> None:
        version = base_manifest["version"] + 1
        data_dir = TempFolder(self._root, f"v{version}")
        if _PARTITION_COLUMN in df.columns:
            df.write.partitionBy(_PARTITION_COLUMN).parquet(data_dir.path)
        else:
            df.write.parquet(f"{data_dir.path}/{_PARTITION_COLUMN}={default_partition}")
        partitions = dict(retained)
        for entry in data_dir.names():
            if entry.startswith(f"{_PARTITION_COLUMN}="):
                name = entry.removeprefix(f"{_PARTITION_COLUMN}=")
                partitions[name] = [*partitions.get(name, []), data_dir.name]
        manifest = base_manifest | {
            "version": version,
            "parts": partitions,
            "schema": df.drop(_PARTITION_COLUMN).schema.jsonValue(),
        }
        (self._records / f"{version:012d}.json").create_text(json.dumps(manifest))
        self._own_records.append(manifest)
        self._own_folders.append(data_dir)
        self._discard_superseded()

    def _discard_superseded(self) -> None:
        """Delete directories written by this instance that no retained version references."""
        referenced_dirs = {
            name
            for manifest in self._own_records
            for data_dirs in manifest["parts"].values()
            for name in data_dirs
        }
        for data_dir in [
            data_dir
            for data_dir in self._own_folders
            if data_dir.name not in referenced_dirs
        ]:
            data_dir.discard()
            self._own_folders.remove(data_dir)
