"""The stored appointment fact over several loads."""

import datetime as dt

from examflow.operators.chains import walk_chains

MAPPINGS = [("OMS", code, code, code, code, "APPOINTMENT_STATUS", True) for code in ("SCHEDULED", "CONFIRMED", "COMPLETED", "CANCELLED", "NO_SHOW")]


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame
    rounds = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    links = [(i, i - 1 if i else None) for i in range(1000)] + [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2001)]
    found = {r.id: r for r in walk_chains(spark.createDataFrame(links, "id long, parent_id long")).collect()}
    assert len(rounds) <= 12
    assert all((found[i].root, found[i].depth, found[i].in_cycle) == (0, i, False) for i in range(1000))
    assert found[3].path == "0 > 1 > 2 > 3"
    assert (found[2000].path, found[2003].path, found[2003].in_cycle) == ("2002 > 2001 > 2000", "2000 > 2002 > 2001 > 2003", True)
