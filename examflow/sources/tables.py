"""Access to the extract tables of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_TABLES = (
    "veteran_extracts",
    "evaluator_extracts",
    "facility_extracts",
    "code_mappings",
    "exam_request_extracts",
    "appointment_extracts",
    "evaluation_extracts",
    "qa_event_extracts",
    "assignment_events",
    "claim_extracts",
    "batch_control",
    "run_history",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Extracts:
    """Lazy accessor for the tables of one folder: ``Extracts(spark, path).exam_request_extracts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXTRACT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
