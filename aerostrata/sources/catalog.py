"""Publishing tables and views in the session's catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerostrata import glossary
from aerostrata.functions.sql_text import literal, quoted
from aerostrata.sources.datasets import VersionedFolder
from aerostrata.sources.folders import Folder
from aerostrata.sources.tables import SchemaError

_NEXT, _DRAFT = "__next", "__draft"


class Namespace:
    """A catalog namespace of external tables backed by versioned folders under ``root``.

    ``name`` is used without any prefix; ``None`` selects the session's current namespace.
    A table is replaced by writing a new version and then switching its location, so readers
    see either the old or the new data and a failed job leaves the table unchanged. Table and
    column comments are populated from the glossary where available.
    """

    def __init__(self, spark: SparkSession, name: str | None, root: str):
        self.spark = spark
        self.name = name.strip() if name else spark.catalog.currentDatabase()
        self.root = root

    def qualify(self, table: str) -> str:
        """Return the quoted, namespace-qualified table name."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists, completing any interrupted schema change."""
        qualified_name = self.qualify(table)
        replacement = self.qualify(table + _NEXT)
        if self.spark.catalog.tableExists(qualified_name):
            return True
        if replacement_exists := self.spark.catalog.tableExists(replacement):
            self.spark.sql(f"ALTER TABLE {replacement} RENAME TO {qualified_name}")
        return replacement_exists

    def read(self, table: str) -> DataFrame:
        """Read a table or view, raising :class:`SchemaError` if it does not exist."""
        if not self.has(table):
            raise SchemaError(f"The table {self.qualify(table)} does not exist")
        return self.spark.table(self.qualify(table))

    def tables(self) -> list[str]:
        """List the namespace's tables and views."""
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            return []
        catalog_tables = self.spark.catalog.listTables(quoted(self.name))
        return [table.name for table in catalog_tables if not table.isTemporary]

    def kind(self, table: str) -> str:
        """Return ``"view"`` or ``"table"``."""
        return "view" if self._table_type(table) == "VIEW" else "table"

    def versions(self, table: str) -> VersionedFolder:
        """Return the versioned folder containing the table's data files."""
        return VersionedFolder(self.spark, f"{self.root}/{table}")

    def location(self, table: str) -> str | None:
        """Return the table's location as a path or glob pattern, or ``None`` for a view."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualify(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}.get("Location")

    def replace_view(self, view: str, query: str) -> None:
        """Create or replace a view defined by ``query``."""
        self._create()
        columns = ", ".join(
            f"{quoted(name)} {_comment_clause(glossary.COLUMN_DESCRIPTIONS.get(name))}"
            for name in self.spark.sql(query).columns
        )
        view_spec = f"{self.qualify(view)} ({columns}) {_comment_clause(glossary.TABLE_DESCRIPTIONS.get(view))}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def replace_table(
        self, table: str, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Overwrite the table with ``df``, optionally in independently updatable partitions."""
        versions = self.versions(table)
        if partition_expr is None:
            versions.write(df)
        else:
            versions.write_parts(df, partition_expr)
        self.attach(table, versions.location(), df.schema)

    def replace_tables(
        self,
        folder: str,
        df: DataFrame,
        destination_expr: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        batch: str | None = None,
    ) -> DataFrame:
        """Route rows of ``df`` to the tables in ``columns_by_table`` and return the stored data.

        Each table is a partition of a single write, so each row is computed once and goes to
        exactly one table. If ``batch`` was already written, the tables are only repointed.
        """
        routed_df = df.withColumn("destination", destination_expr)
        versions = self.versions(folder)
        path = versions.write(routed_df, ["destination"], batch)
        for table, columns in columns_by_table.items():
            partition_path = f"{path}/destination={table}"
            Folder(self.spark, partition_path).create()
            self.attach(
                table, partition_path, StructType([df.schema[name] for name in columns])
            )
        return versions.read(routed_df.schema).drop("destination")

    def attach(
        self, table: str, path: str, schema: StructType, tags: Sequence[str] = ()
    ) -> None:
        """Point the table at all Parquet files under a path or glob, creating it if missing.

        The files may contain columns not in ``schema``. The location is updated in one statement.
        If the schema changes, a replacement is created under a temporary name before the old
        table is dropped.
        """
        qualified_name = self.qualify(table)
        location_clause = self._location(path)
        self._create()
        exists = self.has(table)
        # Dropping a managed table also deletes its files, so only modify external tables.
        if exists and self._table_type(table) != "EXTERNAL":
            raise SchemaError(
                f"{qualified_name} is a view or a managed table; drop it first"
            )
        if not exists and "{" in path.removeprefix(self.root):
            # On CREATE TABLE, a Hive metastore would create a directory named after the glob.
            for draft_path in (self.root, path):
                self.attach(table + _DRAFT, draft_path, schema)
            self.spark.sql(
                f"ALTER TABLE {self.qualify(table + _DRAFT)} RENAME TO {qualified_name}"
            )
        elif not exists:
            using_clause = "USING parquet OPTIONS (recursiveFileLookup true)"
            clauses = f"{location_clause} {_comment_clause(glossary.TABLE_DESCRIPTIONS.get(table.partition('__')[0]))}"
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({_columns_ddl(schema)}) {using_clause} {clauses}"
            )
        elif self._has_schema(table, schema):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET {location_clause}")
        else:
            self.attach(table + _NEXT, path, schema)
            self.spark.sql(f"DROP TABLE {qualified_name}")
            self.has(table)
        if tags:
            properties = f"('tags' = {literal(','.join(tags))})"
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET TBLPROPERTIES {properties}"
            )

    def _create(self) -> None:
        location_clause = self._location(self.root)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.name)} {location_clause}"
        )

    def _has_schema(self, table: str, schema: StructType) -> bool:
        return self.read(table).schema.simpleString() == schema.simpleString()

    def _table_type(self, table: str) -> str:
        return self.spark.catalog.getTable(self.qualify(table)).tableType

    def _location(self, path: str) -> str:
        return f"LOCATION {literal(Folder(self.spark, path).uri)}"


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}"
        f" {_comment_clause(glossary.COLUMN_DESCRIPTIONS.get(field.name))}"
        for field in schema
    )


def _comment_clause(description: str | None) -> str:
    return f"COMMENT {literal(description)}" if description else ""
