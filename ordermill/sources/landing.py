"""Read and write CSV files in the landing folder as numbered lines.

CSV files are discovered recursively and identified by relative path; large files are split across
tasks. `write_landing_files` splits a large export into part files that each repeat the header.
Their folder names encode the original file name and the line offset for the reader.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.sources.files import Folder
from ordermill.sources.scratch import stage_dataframe

LINES_PER_PART = 250_000

# Each part file is stored in a folder named export=<file name>.<data lines in earlier parts>.
_PART_FOLDER_PATTERN = r"(?:^|/)export=([^/]*)\.(\d+)/[^/]+$"
_BLOCK_KEY = ("path", "block_start")


def write_landing_files(
    lines: DataFrame, landing_path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append (file_name, line_no, line_text) rows to a landing folder as text files."""
    line_offset = F.expr(
        f"greatest(line_no - 2, 0) DIV {lines_per_part} * {lines_per_part}"
    )
    lines_with_offset = lines.withColumn("skipped", line_offset)
    parts = lines_with_offset.select("file_name", "skipped").distinct()
    headers = parts.join(lines.where("line_no = 1"), "file_name", "left").fillna(
        {"line_no": 1, "line_text": ""}
    )
    (
        lines_with_offset.where("line_no <> 1")
        .unionByName(headers)
        .withColumn("export", F.concat_ws(".", F.url_encode("file_name"), "skipped"))
        .repartition("export")
        .sortWithinPartitions("export", "line_no")
        .select("export", "line_text")
        .write.mode("append")
        .partitionBy("export")
        .text(landing_path)
    )


def read_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all files in the landing folder as (file_name, line_no, line_text) rows."""
    raw_lines = spark.read.text(landing_path, lineSep="\n", recursiveFileLookup=True)
    return number_lines(_with_file_metadata(raw_lines), landing_path)


def read_lines_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from new landing files. Pass each micro-batch to `number_lines`."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return _with_file_metadata(
        reader.text(landing_path, lineSep="\n", recursiveFileLookup=True)
    )


def number_lines(raw_lines: DataFrame, landing_path: str) -> DataFrame:
    """Assign a file name and line number to each line read directly from a file source.

    Each task reads its file block in order, so a line number is the position within the block
    plus the line count of the preceding blocks. This avoids shuffling the lines.
    """
    staged = stage_dataframe(
        raw_lines.withColumn("serial", F.monotonically_increasing_id())
    )
    blocks = staged.groupBy(*_BLOCK_KEY).agg(
        F.min("serial").alias("first"), F.count("*").alias("lines")
    )

    root = Folder(raw_lines.sparkSession, landing_path).location
    relative_path = F.substr(_unescape(F.col("path")), F.lit(len(root) + 2))
    is_part = relative_path.rlike(_PART_FOLDER_PATTERN)
    export_name = F.url_decode(
        _unescape(F.regexp_extract(relative_path, _PART_FOLDER_PATTERN, 1))
    )
    line_offset = F.regexp_extract(relative_path, _PART_FOLDER_PATTERN, 2).cast(
        "bigint"
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("path").orderBy("block_start")
    )
    block_offsets = blocks.select(
        *_BLOCK_KEY,
        F.when(is_part, export_name).otherwise(relative_path).alias("file_name"),
        F.when(is_part, line_offset).otherwise(0).alias("skipped"),
        (cumulative_lines - F.col("lines") + 1 - F.col("first")).alias("shift"),
    )
    return lookup_join(staged, block_offsets, _BLOCK_KEY).selectExpr(
        "file_name",
        "if(serial + shift = 1, 1, serial + shift + skipped) AS line_no",
        "line_text",
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
        r"trim(TRAILING '\r' FROM value) AS line_text",
    )


def _unescape(path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
