"""Billing-log sources.

Logs are Parquet and are always read under the declared nine-column schema,
so a file with extra or reordered columns still yields the same columns and
types, and a projection only reads the columns a job uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from renewlens.schema import LATE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


@dataclass(frozen=True)
class LogPaths:
    """Locations of the three billing logs of one delivery."""

    main: str
    second: str
    late: str

    @classmethod
    def in_folder(cls, folder: str) -> "LogPaths":
        """Standard file names of the three logs inside one folder."""
        base = folder.rstrip("/")
        return cls(
            main=f"{base}/payment_log.parquet",
            second=f"{base}/payment_log_v2.parquet",
            late=f"{base}/payment_log_late.parquet",
        )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """One billing log with exactly the nine raw columns."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def read_late_log(spark: SparkSession, path: str) -> DataFrame:
    """The late-corrections log: the nine raw columns plus ``received_at``."""
    return spark.read.schema(LATE_SCHEMA).parquet(path)


def read_logs(spark: SparkSession, *paths: str) -> list[DataFrame]:
    """Several billing logs, each under the declared schema."""
    return [read_log(spark, p) for p in paths]
