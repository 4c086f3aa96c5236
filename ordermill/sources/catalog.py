"""Register tables in the session catalog so they can be queried with plain SQL.

Each table is exposed as a permanent view over the Parquet folders of one version. Switching to the
next version is a single catalog operation that updates rows and schema together and copies no data.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quoted(*names: str) -> str:
    """Return a backtick-quoted multipart SQL identifier."""
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def ensure_schema_location(
    spark: SparkSession, name: str, if_new: str | None = None
) -> str:
    """Create the schema if it does not exist (at `if_new`, if given) and return its location."""
    escaped_location = (if_new or "").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name}"
        + (f" LOCATION '{escaped_location}'" if if_new else "")
    )
    return (
        spark.sql(f"DESCRIBE SCHEMA {name}")
        .where("info_name = 'Location'")
        .first()
        .info_value
    )


def point_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. CREATE OR REPLACE would briefly leave the view missing."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def select_from_folders(paths: Sequence[str], columns: StructType) -> str:
    """Build a SQL query that selects `columns` from the union of the given Parquet folders."""
    if not paths:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in columns
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    select_list = ", ".join(map(quoted, columns.names))
    return " UNION ALL ".join(
        f"SELECT {select_list} FROM parquet.{quoted(path)}" for path in paths
    )
