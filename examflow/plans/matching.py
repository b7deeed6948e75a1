"""Find the person behind records that carry no SSN."""

from __future__ import annotations

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.cleanse import clean_ssn, upper_trim
from examflow.operators.merge import PARTITION, bucket_of, merge_rows, set_aside
from examflow.session import scratch_path
from examflow.sources.tables import Extracts

RECORD = ["source_system", "source_record_id"]

def _tests() -> tuple[tuple[str, int, list[Column]], ...]:
    """Tests in the order in which they are tried: name, confidence, and what a record and a person must share."""
    return (("VA_ID_MATCH", 100, [upper_trim("veteran_va_id")]),
            ("NAME_DOB_MATCH", 75, [upper_trim("first_name"), upper_trim("last_name"), F.col("date_of_birth")]))


def candidates(records: DataFrame, persons: DataFrame, shared: list[Column]) -> DataFrame:
    """Per record that shares a value with anyone: how many persons, and the first of them.

    Records with the same values are looked up together, so that a value which very many
    records and persons have, such as a placeholder, is not paired out.
    """
    value = F.when(reduce(and_, (c.isNotNull() for c in shared)), F.struct(*(c.alias(f"v{i}") for i, c in enumerate(shared))))
    own = records.select(*RECORD, value.alias("value")).where("value IS NOT NULL").groupBy(*RECORD).agg(
        F.array_sort(F.collect_set("value")).alias("held"))
    known = persons.select("ssn", value.alias("value")).where("value IS NOT NULL").distinct()
    looked_up = own.select("held").distinct().select("held", F.explode("held").alias("value"))
    found = looked_up.join(known, "value").groupBy("held").agg(F.count_distinct("ssn").alias("candidates"), F.min("ssn").alias("ssn"))
    return own.join(found, "held").drop("held")


def match_records(veterans: DataFrame) -> DataFrame:
    """One row per record without an SSN in any of its rows, with its person if there is exactly one.

    A later test is tried only where the earlier ones find nobody; several persons make a
    match ambiguous.
    """
    rows = veterans.withColumn("ssn", clean_ssn("veteran_ssn"))
    unkeyed = rows.groupBy(*RECORD).agg(F.max("ssn").alias("any_ssn")).where("any_ssn IS NULL").select(*RECORD)
    waiting = set_aside(rows.join(unkeyed, RECORD, "left_semi"), "unkeyed")
    persons, matched = rows.where("ssn IS NOT NULL"), None
    for name, confidence, shared in _tests():
        found = set_aside(candidates(waiting, persons, shared), "candidates")
        one = F.col("candidates") == 1
        outcome = found.select(*RECORD, F.when(one, name).otherwise("AMBIGUOUS").alias("match_method"), "candidates",
                               F.when(one, F.col("ssn")).alias("master_veteran_id"),
                               F.when(one, F.lit(confidence)).cast("decimal(5,2)").alias("match_confidence"))
        matched = outcome if matched is None else matched.unionByName(outcome)
        waiting = waiting.join(found, RECORD, "left_anti")
    nobody = waiting.select(*RECORD).distinct().select(
        *RECORD, F.lit("UNMATCHED").alias("match_method"), F.lit(0).cast("long").alias("candidates"),
        F.lit(None).cast("string").alias("master_veteran_id"), F.lit(None).cast("decimal(5,2)").alias("match_confidence"))
    return matched.unionByName(nobody)


def match_unkeyed_veterans(spark: SparkSession, folder: str, crosswalk: str | None = None) -> DataFrame:
    """Match veteran records without an SSN, and add those with one person to the crosswalk's further records."""
    found = set_aside(match_records(Extracts(spark, folder).veteran_extracts), "matches")
    one = found.where("master_veteran_id IS NOT NULL").drop("candidates").withColumn(PARTITION, bucket_of(*RECORD))
    merge_rows(spark, crosswalk or scratch_path(spark, f"crosswalk-records-{uuid4().hex}"), one, RECORD,
               lambda stored, new: stored.join(new, RECORD, "left_anti").unionByName(new))
    return found
