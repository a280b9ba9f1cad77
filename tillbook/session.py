"""SparkSession factories tuned for these jobs. The library itself works with any session."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when a dimension's partitions fit this threshold, to avoid sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes building plans four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lower the open cost so that files of a few megabytes are still read in parallel.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def create_cluster_session(app_name: str = "tillbook") -> SparkSession:
    """Create a session whose master, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name).config(map=COMMON_SETTINGS).getOrCreate()
    )


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    conf = {
        **COMMON_SETTINGS,
        **SINGLE_MACHINE_SETTINGS,
        **resource_settings,
        **(settings or {}),
    }
    return (
        SparkSession.builder.appName("tillbook")
        .master(f"local[{cores}]")
        .config(map=conf)
        .getOrCreate()
    )


def ship_library_to_workers(spark: SparkSession) -> None:
    """Add this library to the workers' `PYTHONPATH` in local mode. On a cluster, use `--py-files` instead."""
    sc = spark.sparkContext
    import_root = str(Path(__file__).resolve().parents[1])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and import_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*paths, import_root])
        )
