"""Run metrics recorded by tasks: statuses, row counts, parameters and model scores."""

import json
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.files import Folder

_SCHEMA = "run_id string, task string, key string, value string, recorded_at timestamp"


class RunMetrics:
    """An append-only JSON Lines log with one folder per run. Reads use each key's latest value."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def record(self, run_id: str, task: str, /, **values: Any) -> None:
        """Atomically record metric values for a task."""
        entry = {
            "run_id": run_id,
            "task": task,
            "recorded_at": datetime.now(UTC).isoformat(),
        }
        lines = [
            json.dumps({**entry, "key": key, "value": value})
            for key, value in values.items()
        ]
        folder = self._folder(run_id)
        folder.publish_text(f"{len(folder.names()):06d}.json", "\n".join(lines))

    def values(self, run_id: str, task: str) -> dict[str, Any]:
        """Return the latest value of each metric for the given run and task."""
        folder = self._folder(run_id)
        lines = (
            line
            for name in folder.names()
            for line in folder.read_text(name).splitlines()
        )
        entries = map(json.loads, lines)
        return {
            entry["key"]: entry["value"] for entry in entries if entry["task"] == task
        }

    def read(self) -> DataFrame:
        """Read all runs as (run_id, task, key, value, recorded_at) rows with string values."""
        log_df = self.spark.read.schema(_SCHEMA).json(
            self.location, recursiveFileLookup=True
        )
        return log_df.groupBy("run_id", "task", "key").agg(
            F.max_by("value", "recorded_at").alias("value"),
            F.max("recorded_at").alias("recorded_at"),
        )

    def _folder(self, run_id: str) -> Folder:
        return Folder(self.spark, f"{self.location}/run-{quote(run_id, safe='')}")
