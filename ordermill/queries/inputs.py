"""Input table readers and initial warehouse setup for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.ml.features import select_feature_rows
from ordermill.ml.model import SegmentModel
from ordermill.ml.registry import load_latest_model
from ordermill.operators.dedup import to_silver
from ordermill.operators.gold import compute_customer_metrics, to_gold
from ordermill.operators.merge import upsert_orders
from ordermill.plans.transform import write_customer_table
from ordermill.sources import schemas
from ordermill.sources.landing import write_landing_files
from ordermill.sources.scratch import (
    SizedDataFrame,
    measure_size,
    scratch_path,
    stage_dataframe,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import read_order_stream

# Fixed reference date that the queries use as the current date.
AS_OF = date(2026, 4, 1)

FIRST_RUN = "first"
NEXT_RUN = "next"


class Inputs:
    """Query inputs read from a directory that stores each table as <name>.parquet."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def bronze(self) -> DataFrame:
        return self._read("bronze_orders", schemas.ORDERS)

    def incoming(self) -> DataFrame:
        return self._read("incoming_orders", schemas.INCOMING_ORDERS)

    def incoming_stream(self) -> DataFrame:
        return read_order_stream(self.spark, self._path("incoming_orders"))

    def lines(self) -> DataFrame:
        return self._read("order_file_lines", schemas.FILE_LINES)

    def requests(self) -> DataFrame:
        return self._read("api_requests", schemas.API_REQUESTS)

    def questions(self) -> DataFrame:
        return self._read("stakeholder_questions", schemas.QUESTIONS)

    def models(self) -> DataFrame:
        return self._read("segment_models", schemas.SEGMENT_MODELS)

    def model(self) -> SegmentModel:
        return load_latest_model(self.models())

    def merge_source(self) -> SizedDataFrame:
        """Return all incoming orders as a single merge source."""
        return measure_size(self.incoming().select(*schemas.ORDER_COLUMNS, "row_id"))

    def merged_bronze(self) -> DataFrame:
        """Return the bronze rows with the incoming orders upserted."""
        merged_df = upsert_orders(self.bronze(), self.merge_source(), ["row_id"])
        return merged_df.select(*schemas.ORDER_COLUMNS)

    def silver(self) -> DataFrame:
        return to_silver(self.bronze())

    def customers(self) -> DataFrame:
        """Return gold customer metrics without ranks."""
        return compute_customer_metrics(self.silver(), AS_OF)

    def later_customers(self) -> DataFrame:
        """Return gold customer metrics without ranks, after merging the incoming orders."""
        return compute_customer_metrics(
            to_silver(stage_dataframe(self.merged_bronze())), AS_OF
        )

    def features(self) -> DataFrame:
        """Return the gold rows eligible for clustering, staged for repeated reads."""
        return stage_dataframe(select_feature_rows(self.customers()))

    def landing(self) -> str:
        """Write the input lines as CSV files to a new landing directory and return its path."""
        landing_dir = scratch_path(self.spark, "landing")
        write_landing_files(self.lines(), landing_dir)
        return landing_dir

    def empty_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, scratch_path(self.spark, "warehouse"))

    def warehouse_with_bronze(self) -> Warehouse:
        return self.with_bronze(self.empty_warehouse())

    def with_bronze(self, warehouse: Warehouse) -> Warehouse:
        warehouse.bronze.adopt(self._path("bronze_orders"), schemas.ORDERS)
        return warehouse

    def warehouse_with_gold(self) -> Warehouse:
        """Create a warehouse with bronze and the gold table a first run would produce."""
        warehouse = self.warehouse_with_bronze()
        write_customer_table(
            warehouse.gold, to_gold(self.silver(), AS_OF), FIRST_RUN, bronze_version=1
        )
        return warehouse

    def with_models(self, warehouse: Warehouse) -> Warehouse:
        """Seed the warehouse's model registry with the existing models."""
        warehouse.models.adopt(self._path("segment_models"), schemas.SEGMENT_MODELS)
        return warehouse

    def _path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))
