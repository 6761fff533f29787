"""A directory of Parquet tables and the Spark database they are registered in."""

import hashlib
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.functions.missing import quote_identifier
from farelake.runtime import storage
from farelake.runtime.scratch import create_scratch_folder
from farelake.sources.tables import table_path

# Placeholder for the database name in persisted definitions, since it may differ between sessions.
DATABASE_PLACEHOLDER = "<database>"

_DEFINITIONS_FILE = "_definitions.json"


class Warehouse:
    """Tables under `root`, registered as external tables of one database.

    The files are the source of truth: a session with an empty catalog registers tables from them.
    Each table supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, str(root))
        root_hash = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        self.database = database or f"farelake_{root_hash}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {_quote_sql_string(self.root)}"
        )
        location = spark.catalog.getDatabase(
            quote_identifier(self.database)
        ).locationUri
        if self.root not in (
            storage.qualify_path(spark, uri) for uri in (location, unquote(location))
        ):
            raise ValueError(
                f"the database {self.database} belongs to {location}, not {self.root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"

    def table(self, name: str) -> DataFrame:
        """Read a table by name, registering it in the catalog if needed."""
        if not self._is_registered(name):
            self._undo_broken_swap(name)
            self.spark.catalog.createTable(
                self.full_name(name), self.path(name), "parquet"
            )
            self.recover_partitions(name)
        return self.spark.table(self.full_name(name))

    def ensure_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table, or refresh an existing one to pick up other sessions' writes."""
        if self._is_registered(name):
            self.refresh(name)
            return
        storage.make_folder(self.spark, self.path(name))
        self._register(name, _build_table_ddl(schema, partition_by, self.path(name)))

    def publish_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's definition and contents with `df`, and return the published table.

        A failed write leaves the table unchanged, and `df` may read from the table it replaces.
        """
        self._write_spare(name, df, partition_by)
        self._swap_in(name, df.schema, partition_by)
        return self.spark.table(self.full_name(name))

    @contextmanager
    def next_edition(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Iterator[str]:
        """Like `publish_table`, but yield the staging path before publishing the new version."""
        yield self._write_spare(name, df, partition_by)
        self._swap_in(name, df.schema, partition_by)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. Later sessions can restore it with `restore_definitions`."""
        self._define(name, f"AS {query}")
        return self.table(name)

    def link_table(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Register an external table at `path`. `partition_by` is ignored for unpartitioned data."""
        location = storage.qualify_path(self.spark, path)
        is_partitioned = any(
            "=" in entry for entry in storage.list_names(self.spark, location)
        )
        self._define(
            name,
            _build_table_ddl(schema, partition_by if is_partitioned else (), location),
        )

    def restore_definitions(self) -> None:
        """Register the views and linked tables that earlier sessions defined."""
        for name, definition in self._definitions().items():
            self._register(name, definition)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        df.select(*self.table(name).columns).write.insertInto(self.full_name(name))

    def has_files(self, name: str) -> bool:
        self._undo_broken_swap(name)
        return bool(storage.list_names(self.spark, self.path(name)))

    def refresh(self, name: str) -> None:
        """Refresh cached metadata to pick up files written directly to registered locations."""
        self.spark.catalog.refreshTable(self.full_name(name))

    def recover_partitions(self, name: str) -> None:
        """Update the catalog with all partitions in the table's directory and their files."""
        if any(
            "=" in entry for entry in storage.list_names(self.spark, self.path(name))
        ):
            self.spark.catalog.recoverPartitions(self.full_name(name))

    def _is_registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def _register(self, name: str, definition: str) -> None:
        full_name = self.full_name(name)
        if definition.startswith("AS "):
            query = definition.replace(
                DATABASE_PLACEHOLDER, quote_identifier(self.database)
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {full_name} {query}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        self.spark.sql(f"CREATE TABLE {full_name} {definition}")
        if " PARTITIONED BY " in definition:
            self.spark.catalog.recoverPartitions(full_name)

    def _define(self, name: str, definition: str) -> None:
        """Register and persist a definition. Tables come first, then views in creation order."""
        self._register(name, definition)
        definitions = self._definitions() | {name: definition}
        sorted_definitions = dict(
            sorted(definitions.items(), key=lambda item: item[1].startswith("AS "))
        )
        content = json.dumps(sorted_definitions, indent=2).encode()
        storage.write_bytes(self.spark, f"{self.root}/{_DEFINITIONS_FILE}", content)

    def _definitions(self) -> dict[str, str]:
        path = f"{self.root}/{_DEFINITIONS_FILE}"
        if not storage.exists(self.spark, path):
            return {}
        return json.loads(storage.read_bytes(self.spark, path))

    def _folders(self, name: str) -> tuple[str, str, str]:
        return (
            self.path(name),
            f"{self.root}/_spare/{name}",
            f"{self.root}/_passing/{name}",
        )

    def _write_spare(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> str:
        _, staging_path, _ = self._folders(name)
        self._undo_broken_swap(name)
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(staging_path, "overwrite", list(partition_by))
        return staging_path

    def _swap_in(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Swap in the staged data. The previous version stays in staging until the next publish."""
        live_path, staging_path, temp_path = self._folders(name)
        renames = [
            (live_path, temp_path),
            (staging_path, live_path),
            (temp_path, staging_path),
        ]
        for source, target in (
            renames if storage.exists(self.spark, live_path) else renames[1:2]
        ):
            storage.rename(self.spark, source, target)
        self._register(name, _build_table_ddl(schema, partition_by, live_path))

    def _undo_broken_swap(self, name: str) -> None:
        """Recover from a swap that was interrupted between renames.

        The previous version moves back to the live path if that is missing, otherwise to staging.
        """
        live_path, staging_path, temp_path = self._folders(name)
        if storage.exists(self.spark, temp_path):
            is_swapped = storage.exists(self.spark, live_path)
            storage.rename(
                self.spark, temp_path, staging_path if is_swapped else live_path
            )


def _build_table_ddl(
    schema: StructType, partition_by: Sequence[str], location: str
) -> str:
    partition_clause = (
        f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    columns = schema.toNullable().toDDL()
    return f"({columns}) USING parquet{partition_clause} LOCATION {_quote_sql_string(location)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
