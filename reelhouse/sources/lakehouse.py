"""Tables with declared schemas, stored under ``<root>/<layer>/<table>``.

Replacing a table alternates between two subdirectories, ``odd`` and ``even``. Each new version overwrites the
inactive one and gets its version marker only after the write completes. Readers use the highest version,
so a failed job leaves the previous version intact and no renames are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reelhouse.operators.schemas import enforce_schema, create_empty_df
from reelhouse.sources.files import Location
from reelhouse.sources.scratch import create_persistent_folder

FORMAT_SETTING = "spark.reelhouse.tableFormat"

_SLOTS = ("even", "odd")


@dataclass(frozen=True)
class Table:
    """A table definition: its layer, name, DDL schema and partition columns."""

    layer: str
    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"


class Lakehouse:
    """Reads and writes tables under one root, enforcing the declared schema on every write.

    If ``root`` is omitted, a new directory is created under the session's checkpoint directory. Tables are
    stored as Parquet unless ``spark.reelhouse.tableFormat`` specifies another file format.

    Attempts with the same ``rebuild_id`` resume the same rebuild, so they must all read the same input.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        rebuild_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.rebuild_id = rebuild_id
        self.root = (
            Location(spark, root)
            if root
            else create_persistent_folder(spark, "lakehouse")
        )
        self.format = spark.conf.get(FORMAT_SETTING, "parquet")

    def folder(self, table: Table) -> Location:
        """Return the directory containing all versions of the table."""
        return self.root / table.layer / table.name

    def location(self, table: Table) -> Location:
        """Return the directory containing the table's current version."""
        version = self._version(table)
        return (
            self.folder(table) / _SLOTS[version % 2] if version else self.folder(table)
        )

    def create_layer(self, layer: str) -> None:
        (self.root / layer / "_LAYER").write_text()

    def has_layer(self, layer: str) -> bool:
        """Return whether the layer was explicitly created. Logs or reports stored under its name do not count."""
        return (self.root / layer / "_LAYER").exists()

    def has(self, table: Table) -> bool:
        """Return whether at least one write to the table has completed."""
        return _contains_data(self.location(table))

    def seal(self, tables: Iterable[Table]) -> None:
        """Mark the tables' current versions as built together. Replacing a table invalidates its marker."""
        for table in tables:
            (self.location(table) / "_SEALED").write_text()

    def is_sealed(self, tables: Iterable[Table]) -> bool:
        """Return whether all the tables were sealed and none has been replaced since."""
        return all((self.location(table) / "_SEALED").exists() for table in tables)

    def read(self, table: Table) -> DataFrame:
        df = self.spark.read.schema(table.schema).load(
            self.location(table).uri, self.format
        )
        return df.select(table.schema.names) if table.partition_by else df

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else create_empty_df(self.spark, table.schema)
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may read from the same table, and return the stored result."""
        version = self._version(table) + 1
        version_dir = self.folder(table) / _SLOTS[version % 2]
        self._writer(table, df).option("partitionOverwriteMode", "static").save(
            version_dir.uri, mode="overwrite"
        )
        (version_dir / "_VERSION").write_text(str(version))
        if (prefix := self.published_prefix()) is not None:
            self.create_view(table, prefix)
        return self.read(table)

    def build(self, table: Table, df_factory: Callable[[], DataFrame]) -> DataFrame:
        """Replace the table, unless an earlier attempt of this rebuild already wrote its current version."""
        if self.rebuild_id is None:
            return self.replace(table, df_factory())
        marker = f"_REBUILD-{self.rebuild_id}"
        if not (self.location(table) / marker).exists():
            self.replace(table, df_factory())
            (self.location(table) / marker).write_text()
        return self.read(table)

    def put_partitions(self, table: Table, df: DataFrame) -> None:
        """Idempotently write ``df`` using dynamic partition overwrite, leaving other partitions unchanged."""
        if not table.partition_by:
            raise ValueError(f"{table.full_name} has no partitions")
        writer = self._writer(table, df).option("partitionOverwriteMode", "dynamic")
        writer.save(self.location(table).uri, mode="overwrite")

    def append(self, table: Table, df: DataFrame) -> None:
        self._writer(table, df).save(self.location(table).uri, mode="append")

    def keep_published(self, prefix: str) -> None:
        """Enable automatic publishing, so a table's view is updated as soon as each new version is complete."""
        (self.root / "_published").write_text(prefix)

    def published_prefix(self) -> str | None:
        marker = self.root / "_published"
        return marker.read_text() if marker.exists() else None

    def create_view(
        self,
        table: Table,
        prefix: str,
        format_by_location: Mapping[Location, str] | None = None,
        condition: str = "true",
    ) -> str:
        """Create or replace the view ``<prefix><layer>.<table>`` and return its name.

        The view reads the directories in ``format_by_location``, defaulting to the table's current version.
        """
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in table.schema
        )
        columns = ", ".join(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in table.schema
        )
        subqueries = [
            f"SELECT {columns} FROM {file_format}.`{folder.absolute_uri().replace('`', '``')}` WHERE {condition}"
            for folder, file_format in (
                format_by_location or {self.location(table): self.format}
            ).items()
            if _contains_data(folder)
        ]
        query = " UNION ALL ".join([f"SELECT {null_columns} WHERE false", *subqueries])
        database = f"`{(prefix + table.layer).replace('`', '``')}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.`{table.name}` AS {query}")
        return prefix + table.full_name

    def _version(self, table: Table) -> int:
        markers = [self.folder(table) / slot / "_VERSION" for slot in _SLOTS]
        return max(
            (int(marker.read_text() or 0) for marker in markers if marker.exists()),
            default=0,
        )

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = enforce_schema(df, table.schema).write.format(self.format)
        if self.format == "parquet":
            writer = writer.option(
                "compression",
                self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd"),
            )
        return writer.partitionBy(*table.partition_by) if table.partition_by else writer


def _contains_data(folder: Location) -> bool:
    return folder.has_entry(
        lambda name: not name.startswith(("_", ".")) and name not in _SLOTS
    )
