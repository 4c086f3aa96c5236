"""SparkSession setup for the CLI, with performance settings that do not affect results."""

import os
from collections.abc import Callable
from concurrent.futures import Future
from contextvars import copy_context

from pyspark import InheritableThread
from pyspark.sql import SparkSession

SETTINGS = {
    # A run generates a few hundred classes, which streaming reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str) -> SparkSession:
    """Return the active session, or create one on the cluster the job was submitted to."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        # Not launched by spark-submit, so this is a CLI run that does not need the Spark UI.
        builder = builder.config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def run_in_background[T](spark: SparkSession, func: Callable[[], T]) -> Future[T]:
    """Run `func` in a thread that inherits the caller's session, job group and scratch scope."""
    future: Future[T] = Future()
    context = copy_context()

    def run() -> None:
        try:
            spark._jsparkSession.setActiveSession(spark._jsparkSession)
            future.set_result(context.run(func))
        except BaseException as error:
            future.set_exception(error)

    InheritableThread(run, session=spark).start()
    return future
