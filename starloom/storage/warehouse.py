"""A target schema, stored as a folder of tables and registered in the Spark catalog for SQL."""

import re
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.functions.values import to_sql_literal
from starloom.storage import files
from starloom.storage.scratch import new_scratch_path
from starloom.storage.tables import Table, Version

DEFAULT_SCHEMA = "main"
IDENTIFIER_PATTERN = re.compile(r"\w+", re.ASCII)

# Parquet falls back to plain encoding once a column's dictionary is full. The default 1 MB holds
# only 29,000 dimension keys. The cardinality of order_id is too high for dictionary encoding.
PARQUET_OPTIONS = {
    "fact_sales": {
        "parquet.dictionary.page.size": 16 * 1024 * 1024,
        "parquet.enable.dictionary#order_id": False,
    }
}


def resolve_target_schema(
    custom_schema: str | None, default_schema: str = DEFAULT_SCHEMA
) -> str:
    """Return the trimmed custom schema name, or else the default. They are never concatenated."""
    return _validate_identifier((custom_schema or "").strip() or default_schema)


class Warehouse:
    """The tables under `<root>/<schema>`. The folder is the source of truth for what is committed.

    Fully overwritten tables are also registered in the catalog as `<schema>.<name>`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        default_schema: str = DEFAULT_SCHEMA,
    ):
        self.spark = spark
        self.schema = resolve_target_schema(schema, default_schema)
        self.root = files.qualify_path(spark, root)
        self.folder = f"{self.root}/{self.schema}"

    @staticmethod
    def scratch(spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for a trial run, discarded when the application ends."""
        root = new_scratch_path(spark, "warehouse")
        return SessionWarehouse(spark, root, f"trial_{uuid4().hex[:12]}")

    def beside(self, schema: str) -> "Warehouse":
        """Return the warehouse for another schema under the same root."""
        return type(self)(self.spark, self.root, schema)

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this schema."""
        return f"`{self.schema}`.`{name}`"

    def state_folder(self, name: str) -> str:
        """Return the checkpoint folder that a job resumes from after a restart."""
        return f"{self.folder}/_state/{name}"

    def table_names(self) -> list[str]:
        """List the names of the published tables."""
        names = files.list_folder(self.spark, self.folder)
        return [
            name
            for name in names
            if IDENTIFIER_PATTERN.fullmatch(name) and self.table(name).exists()
        ]

    def table(
        self, name: str, key: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> Table:
        folder = f"{self.folder}/{_validate_identifier(name)}"
        return Table(self.spark, folder, key, bucket_by, PARQUET_OPTIONS.get(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stage(self, name: str, df: DataFrame, notes: Mapping | None = None) -> Version:
        """Write the next version of a table without publishing it."""
        return self.table(name).stage(df, notes)

    def publish(self, name: str, version: Version) -> DataFrame:
        """Publish and register a staged version, and return its rows."""
        table = self.table(name)
        table.publish(version)
        self.register(name, version)
        return table.read(version)

    def replace(
        self, name: str, df: DataFrame, notes: Mapping | None = None
    ) -> DataFrame:
        """Overwrite a table and return the rows as written."""
        return self.publish(name, self.stage(name, df, notes))

    def register(self, name: str, version: Version | None = None) -> None:
        """Register the published version of a table in the session catalog."""
        table = self.table(name)
        version = version or table.published()
        (folder,) = version.folders
        self.attach(name, table.path(folder), version.struct)

    def attach(self, name: str, location: str, schema: StructType) -> None:
        """Create or update the external table `name` over the Parquet files at `location`."""
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        location = files.qualify_path(self.spark, location)
        self._create_schema()
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and does not belong to this warehouse"
                )
            if (
                self.spark.table(qualified_name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {to_sql_literal(location)}"
                )
                return
            # Dropping an external table removes only its catalog entry, not its files.
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(
            qualified_name, path=location, source="parquet", schema=schema
        )

    def create_view(self, name: str, query: str) -> None:
        self._create_schema()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _create_schema(self) -> None:
        location = to_sql_literal(self.folder)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {location}"
        )


class SessionWarehouse(Warehouse):
    """Exposes tables as temporary views named `<schema>_<name>`, leaving the catalog untouched."""

    def qualified(self, name: str) -> str:
        return f"`{self.schema}_{name}`"

    def attach(self, name: str, location: str, schema: StructType) -> None:
        df = self.spark.read.schema(schema).parquet(location)
        df.createOrReplaceTempView(self.qualified(name))

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {self.qualified(name)} AS {query}"
        )


def _validate_identifier(name: str) -> str:
    """Validate and return a schema or table name, which is interpolated into paths and SQL."""
    if not IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"a name holds only letters, digits and underscores: {name!r}")
    return name
