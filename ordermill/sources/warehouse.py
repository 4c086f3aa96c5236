"""Access to a deployment's tables, stored under a single root location."""

from typing import Self

from pyspark.sql import SparkSession

from ordermill.sources.catalog import quoted, ensure_schema_location
from ordermill.sources.files import Folder
from ordermill.sources.metrics import RunMetrics
from ordermill.sources.order_table import OrderTable
from ordermill.sources.tables import Table

# Tables registered in the catalog.
PUBLISHED = ("bronze_orders", "silver_orders", "gold_orders", "customer_segments")


class Warehouse:
    """Provides the tables shared between jobs. Each table is created by its first commit."""

    def __init__(
        self, spark: SparkSession, location: str, schema_name: str | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema_name = schema_name
        self.metrics = RunMetrics(spark, f"{self.location}/run_metrics")

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, catalog: str, schema: str, root: str | None = None
    ) -> Self:
        """Open the warehouse for a catalog schema, exposing its four main tables to SQL by name.

        Tables are stored in the schema's location. A new schema is created under `root` if given,
        or in the catalog's default location. Views left stale by a failed job are refreshed.
        """
        qualified_name = quoted(catalog, schema)
        location = ensure_schema_location(
            spark, qualified_name, root and f"{root}/{catalog}/{schema}"
        )
        warehouse = cls(spark, location, qualified_name)
        for table_name in PUBLISHED:
            warehouse.table(table_name).update_catalog()
        return warehouse

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        table_cls = OrderTable if name == "bronze_orders" else Table
        sql_name = (
            f"{self.schema_name}.{name}"
            if self.schema_name and name in PUBLISHED
            else None
        )
        return table_cls(self.spark, f"{self.location}/{name}", sql_name)

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view for SQL queries."""
        for name in Folder(self.spark, self.location).names():
            table = self.table(name)
            if version := table.latest():
                table.read(version).createOrReplaceTempView(f"`{name}`")

    @property
    def bronze(self) -> OrderTable:
        """Raw orders as delivered."""
        return self.table("bronze_orders")

    @property
    def quarantine(self) -> Table:
        """CSV lines rejected from bronze, with the rejection reason."""
        return self.table("quarantined_lines")

    @property
    def refused_orders(self) -> Table:
        """Typed orders rejected from bronze, with the rejection reason."""
        return self.table("quarantined_orders")

    @property
    def silver(self) -> Table:
        """Deduplicated orders, one row per purchase."""
        return self.table("silver_orders")

    @property
    def gold(self) -> Table:
        """Spend, recency, value band and ranks per customer and city."""
        return self.table("gold_orders")

    @property
    def gold_history(self) -> Table:
        """Historical snapshots of the gold table by date."""
        return self.table("gold_history")

    @property
    def segments(self) -> Table:
        """Gold rows with cluster assignments, read by downstream applications."""
        return self.table("customer_segments")

    @property
    def models(self) -> Table:
        """Every registered version of the segmentation model."""
        return self.table("segment_models")
