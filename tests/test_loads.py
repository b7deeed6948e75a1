"""Loads that keep stored tables, each run again and with a later delivery."""

import pytest
from pyspark.sql import functions as F

from examflow.operators.merge import add_once, read_stored, refresh_table, stable_keys
from examflow.operators.scd import batch_date
from examflow.sources.tables import EXTRACT_TABLES, read_table


@pytest.fixture(scope="module")
def early_dir(spark, odd_dir, tmp_path_factory):
    """The extracts as they were before the last half year."""
    root = tmp_path_factory.mktemp("early")
    for name in EXTRACT_TABLES:
        rows = read_table(spark, odd_dir, name)
        if "extraction_timestamp" in rows.columns:
            rows = rows.where(batch_date("batch_id") < "2025-07-01")
        rows.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def content(table):
    return sorted(map(str, table.collect()))


def test_new_keys_go_on_from_the_highest(spark, tmp_path):
    def numbered(*names):
        rows = spark.createDataFrame([(n,) for n in names], "name string")
        return {r.name: r.id for r in stable_keys(spark, str(tmp_path), rows, ["name"], "id").collect()}

    assert numbered("b", "d", "b") == {"b": 1, "d": 2}
    assert numbered("a", "c", "d") == {"b": 1, "d": 2, "a": 3, "c": 4}
    assert numbered() == numbered("a") == {"b": 1, "d": 2, "a": 3, "c": 4}


def test_refresh_writes_only_what_differs(spark, tmp_path):
    def refresh(*rows):
        touched = refresh_table(spark, str(tmp_path), spark.createDataFrame(rows, "id int, home int"))
        return touched, sorted(tuple(r) for r in read_stored(spark, str(tmp_path)).select("home", "id").collect())

    assert refresh((1, 1), (2, 2), (3, 3)) == ([1, 2, 3], [(1, 1), (2, 2), (3, 3)])
    assert refresh((1, 1), (9, 2), (4, 4)) == ([2, 3, 4], [(1, 1), (2, 9), (4, 4)])
    assert refresh((4, 4), (9, 2), (1, 1))[0] == []


def test_rows_are_added_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, value string")
    assert add_once(spark, str(tmp_path), rows, ["id"]).count() == 2
    assert add_once(spark, str(tmp_path), rows.withColumn("value", F.lit("z")), ["id"]).count() == 0
    assert sorted(r.value for r in read_stored(spark, str(tmp_path)).collect()) == ["a", "b"]
