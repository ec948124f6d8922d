"""Versioned Parquet tables with atomic writes.

Spark's built-in overwrite deletes before it writes, and its append exposes files one at a time, so an
interrupted job leaves the table inconsistent. Here, each write goes to a new directory and is committed by
renaming a small, numbered manifest of the table's directories into place::

    <path>/write_id=<random>/snapshot_date=2025-04-01/part-....parquet
    <path>/_versions/0000000007.json

Files are never deleted, so a previously read DataFrame keeps its snapshot, and a job can write to a table
that it also reads from. Each table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetrail.session import enable_concurrent_writers

# Maps partition columns to their string values, such as {"snapshot_date": "2025-04-01"}.
Partition = dict[str, str]
PartitionFilter = Callable[[Partition], bool]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``mark`` is writer-supplied metadata identifying the input that the snapshot reflects."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    mark: str | None = None


class Table:
    """A versioned Parquet table. With a declared ``schema``, reads before the first write return no rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = tuple(partition_by)
        self._schema = schema
        self._known: int | None = None
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 before any write. Only the first call lists the manifests."""
        if self._known is None:
            manifests = self._glob("_versions/*.json")
            self._known = (
                int(manifests[-1].getPath().getName().removesuffix(".json"))
                if manifests
                else 0
            )
        while self._files.exists(self._version_file(self._known + 1)):
            self._known += 1
        if not self._known:
            return TableVersion()
        stream = self._files.open(self._version_file(self._known))
        try:
            return TableVersion(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def exists(self) -> bool:
        return self.version().number > 0

    def partitions(self) -> list[Partition]:
        """List the non-empty partitions from the manifest, without scanning any data."""
        return [_parse_partition_path(folder) for folder in self.version().folders]

    def read(self, predicate: PartitionFilter | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to the partitions that match ``predicate``."""
        version = self.version()
        if not (version.schema or self._schema):
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = (
            StructType.fromJson(version.schema)
            if version.schema
            else StructType.fromDDL(self._schema)
        )
        folders = [
            folder
            for folder in version.folders
            if predicate is None or predicate(_parse_partition_path(folder))
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def overwrite(
        self, df: DataFrame, mark: str | None = None, clustered: bool = False
    ) -> None:
        self.replace_partitions(df, lambda partition: True, mark, clustered)

    def append(
        self, df: DataFrame, mark: str | None = None, clustered: bool = False
    ) -> None:
        self.replace_partitions(df, lambda partition: False, mark, clustered)

    def replace_partitions(
        self,
        df: DataFrame,
        predicate: PartitionFilter,
        mark: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the partitions that match ``predicate`` with ``df``, including those that receive no new rows.

        If ``df`` is already ``clustered`` by partition, it is written as is, without a shuffle or a sort.
        """
        base_version = self.version()
        retained_folders = [
            folder
            for folder in base_version.folders
            if not predicate(_parse_partition_path(folder))
        ]
        self._publish(
            TableVersion(
                base_version.number + 1,
                retained_folders + self._write(df, clustered),
                df.schema.jsonValue(),
                mark,
            )
        )

    def compact(self) -> None:
        """Rewrite the partitions that appends have fragmented across multiple directories."""
        version = self.version()
        folder_counts = Counter(
            tuple(_parse_partition_path(folder).values()) for folder in version.folders
        )

        def is_fragmented(partition: Partition) -> bool:
            return folder_counts[tuple(partition.values())] > 1

        if len(folder_counts) < len(version.folders):
            self.replace_partitions(
                self.read(is_fragmented), is_fragmented, version.mark
            )

    def unused_folders(self) -> list[str]:
        """List the directories not referenced by the latest version, so the owner can apply a retention policy."""
        unreferenced_folders = set(self._folders_of("write_id=*")) - set(
            self.version().folders
        )
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced_folders)]

    def _write(self, df: DataFrame, clustered: bool) -> list[str]:
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        if clustered:
            enable_concurrent_writers(df.sparkSession)
        elif self.partition_by:
            # Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(
            f"{self.path}/{write_dir}",
            partitionBy=list(self.partition_by),
            compression="zstd",
        )
        return self._folders_of(write_dir)

    def _publish(self, version: TableVersion) -> None:
        temp_path = self._locate(f"_versions/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(version)).encode())
        finally:
            stream.close()
        manifest_path = self._version_file(version.number)
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise RuntimeError(
                f"Another job wrote {self.path} meanwhile; this write was left out."
            )

    def _folders_of(self, write_dir: str) -> list[str]:
        glob_parts = [write_dir, *(f"{column}=*" for column in self.partition_by)]
        paths = (
            status.getPath().toString() for status in self._glob("/".join(glob_parts))
        )
        return ["/".join(path.split("/")[-len(glob_parts) :]) for path in paths]

    def _glob(self, pattern: str) -> Sequence:
        """Return the Hadoop file statuses that match ``pattern``, sorted by name."""
        return self._files.globStatus(self._locate(pattern)) or []

    def _version_file(self, version_number: int):
        return self._locate(f"_versions/{version_number:010d}.json")

    def _locate(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")


def build_partition_filter(df: DataFrame, column: str) -> PartitionFilter:
    """Build a filter for the partitions present in ``df``. Only distinct partition values are collected."""
    partition_values = {
        row[0]
        for row in df.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    }
    return lambda partition: partition[column] in partition_values


def build_start_date_filter(column: str, start_date: object) -> PartitionFilter:
    """Build a filter for date partitions on or after ``start_date``."""
    return lambda partition: partition[column] >= str(start_date)


def _parse_partition_path(folder: str) -> Partition:
    return dict(part.split("=", 1) for part in folder.split("/")[1:])
