"""Delivered files in each source's own format."""

import datetime as dt

import pytest

from examflow.sources import standard

CSV = '''source_record_id,extraction_timestamp,vet_ssn,vet_first,vet_last,disability_pct,email_addr,phone_num
1,2025-01-02 03:04:05.000006,000-00-0001," ann, ""a"" ",O'Neil,70, Ann@Example.org ,"line
break"
2,2025-01-02 00:00:00,"",NULL,null,,"",555-01 
2,2025-01-02 00:00:00,"",NULL,null,,"",555-01 
3,2025-01-02 00:00:00,x,too,few
4,2025-01-02 00:00:00,x,a,b,much,c,d
'''
# The same fields in another order.
OTHER_CSV = '''vet_last,vet_first,source_record_id,extraction_timestamp,disability_pct,phone_num,email_addr,vet_ssn
Müller,Zoë,5,2025-01-03,10,1,z@example.org,7
'''
JSON = '''{"phone": "NULL", "source_record_id": "6", "extraction_timestamp": "2025-01-02 00:00:00", "first_name": " bo\\nb ", "email": "", "disability_rating": 30}
{"source_record_id": "7", "extraction_timestamp": "yesterday"}
{"source_record_id": "8", broken
'''


def deliver(root, csv=(), json=()):
    # File contents made up for the test.
    for kind, source, texts in (("csv", "OMS", csv), ("json", "VEMS", json)):
        folder = root / kind / f"source_system={source}"
        folder.mkdir(parents=True)
        for i, text in enumerate(texts):
            (folder / f"{i}.{kind}").write_text(text, encoding="utf-8")
    return str(root / "csv"), str(root / "json"), str(root / "standard")


def test_records_reach_the_standard_schema(spark, tmp_path):
    *_, target = paths = deliver(tmp_path, [CSV, OTHER_CSV], [JSON])
    rows = standard.standardize_veteran_files(spark, *paths)
    found = sorted((tuple(r) for r in rows.collect()), key=lambda r: r[1])
    day = dt.datetime(2025, 1, 2)
    twice = ("OMS", "2", day, None, None, None, None, None, "555-01 ")
    assert found == [
        ("OMS", "1", dt.datetime(2025, 1, 2, 3, 4, 5, 6), "000-00-0001", 'ANN, "A"', "O'NEIL", 70, "ann@example.org", "line\nbreak"),
        twice, twice,
        ("OMS", "5", dt.datetime(2025, 1, 3), "7", "ZOË", "MÜLLER", 10, "z@example.org", "1"),
        ("VEMS", "6", day, None, "BO\nB", None, 30, "", "NULL"),
    ]
    rejects = {r.raw_record: (r.source_system, r.reject_reason) for r in standard.rejected_records(spark, target).collect()}
    assert len(rejects) == 4
    assert rejects["3,2025-01-02 00:00:00,x,too,few"] == ("OMS", "malformed record")
    assert rejects['{"source_record_id": "8", broken'] == ("VEMS", "malformed record")
    reasons = {r["reject_reason"] for r in standard.rejected_records(spark, target).collect()}
    assert reasons == {"malformed record", "disability_pct", "extraction_timestamp"}
