"""Bring files that each source delivers in its own format and field names into one schema.

A mapping table says, per source layout, which field goes to which standard column and by
which rule. Records that can't be read are kept apart with their reason.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from examflow.sources.files import declared_schema, read_csv_extract, read_json_extract

# Rules a mapping can name.
RULES = {
    "AS_IS": lambda c: c,
    "UPPER_TRIM": lambda c: F.upper(F.trim(c)),
    "LOWER_TRIM": lambda c: F.lower(F.trim(c)),
}

# Veteran files: layout, field in the file, standard column, rule.
VETERAN_MAPPINGS = (
    ("OMS", "source_record_id", "source_record_id", "AS_IS"),
    ("OMS", "extraction_timestamp", "extraction_timestamp", "AS_IS"),
    ("OMS", "vet_ssn", "veteran_ssn", "AS_IS"),
    ("OMS", "vet_first", "first_name", "UPPER_TRIM"),
    ("OMS", "vet_last", "last_name", "UPPER_TRIM"),
    ("OMS", "disability_pct", "disability_rating", "AS_IS"),
    ("OMS", "email_addr", "email", "LOWER_TRIM"),
    ("OMS", "phone_num", "phone_primary", "AS_IS"),
    ("VEMS", "source_record_id", "source_record_id", "AS_IS"),
    ("VEMS", "extraction_timestamp", "extraction_timestamp", "AS_IS"),
    ("VEMS", "veteran_ssn", "veteran_ssn", "AS_IS"),
    ("VEMS", "first_name", "first_name", "UPPER_TRIM"),
    ("VEMS", "last_name", "last_name", "UPPER_TRIM"),
    ("VEMS", "disability_rating", "disability_rating", "AS_IS"),
    ("VEMS", "email", "email", "LOWER_TRIM"),
    ("VEMS", "phone", "phone_primary", "AS_IS"),
)
MAPPING_SCHEMA = "layout string, source_field string, standard_field string, rule string"
VETERAN_COLUMNS = ("source_system", "source_record_id", "extraction_timestamp", "veteran_ssn", "first_name", "last_name",
                   "disability_rating", "email", "phone_primary")


def veteran_mappings(spark: SparkSession) -> DataFrame:
    """The mapping table of veteran files; a stored table of the same columns may replace it."""
    return spark.createDataFrame(VETERAN_MAPPINGS, MAPPING_SCHEMA)


def source_schema(mappings: Iterable, standard: StructType) -> StructType:
    """What a layout's files hold: its own field names with the types of their standard columns."""
    types = {m.source_field: standard[m.standard_field].dataType for m in mappings}
    schema = StructType()
    for name, kind in types.items():
        schema = schema.add(name, kind)
    return schema


def apply_field_mapping(rows: DataFrame, mappings: Iterable, keep: Iterable[str] = ()) -> DataFrame:
    """Rename and transform a source's fields to standard columns; ``keep`` columns stay as they are."""
    return rows.select(*keep, *(RULES[m.rule](F.col(m.source_field)).alias(m.standard_field) for m in mappings))


def standardize_files(spark: SparkSession, path: str, file_format: str, layout: str, mappings: DataFrame, standard: StructType,
                      source_system: Column | None = None) -> DataFrame:
    """Read one source's files into the standard columns, one row per record, repeats included.

    ``file_format`` is ``csv`` or ``json``. ``source_system`` defaults to the value in the
    folder names (``source_system=<name>``). ``reject_reason`` is NULL for records that can
    be read; for others it names the fields that don't convert, and ``raw_record`` has what
    was received.
    """
    rules = mappings.where(F.col("layout") == layout).collect()
    if not rules:
        raise ValueError(f"no field mappings for layout {layout}")
    read = {"csv": read_csv_extract, "json": read_json_extract}[file_format]
    schema = source_schema(rules, standard)
    rows = read(spark, path, schema)
    if source_system is None:  # no files, no folder names
        source_system = F.col("source_system") if "source_system" in rows.columns else F.lit(None)
    named = rows.withColumn("source_system", source_system.cast("string"))
    received = F.coalesce("_raw_record", F.to_json(F.struct(*schema.names)))
    named = named.withColumns({"reject_reason": F.col("_parse_errors"), "raw_record": F.when(F.col("_parse_errors").isNotNull(), received)})
    return apply_field_mapping(named, rules, ("source_system", "reject_reason", "raw_record"))


def standardize_veteran_files(spark: SparkSession, csv_path: str, json_path: str, target: str) -> DataFrame:
    """Bring delivered veteran files into the standard schema and store them under ``target``.

    ``csv_path`` has files in the OMS layout, ``json_path`` in the VEMS layout; each holds a
    folder ``source_system=<name>`` per source. Returns the records that can be read;
    `rejected_records` gives the others with their reason and text.
    """
    mappings, standard = veteran_mappings(spark), declared_schema("veteran_extracts")
    files = standardize_files(spark, csv_path, "csv", "OMS", mappings, standard).unionByName(
        standardize_files(spark, json_path, "json", "VEMS", mappings, standard))
    # Written once, split by outcome, so that the files are parsed a single time.
    sorted_out = files.withColumn("outcome", F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected"))
    sorted_out.write.mode("overwrite").partitionBy("outcome").parquet(target)
    stored = spark.read.schema(sorted_out.schema).parquet(target)
    return stored.where("outcome = 'accepted'").select(*VETERAN_COLUMNS)


def rejected_records(spark: SparkSession, target: str) -> DataFrame:
    """Records that `standardize_veteran_files` could not read: source, reason and received text."""
    return spark.read.parquet(target).where("outcome = 'rejected'").select("source_system", "reject_reason", "raw_record")
