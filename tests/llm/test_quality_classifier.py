import zlib

from examflow.llm.quality_classifier import score_quality
from tests.llm.test_quality_rules import made_up_rows


def test_held_out_documents(spark):
    rows = made_up_rows() * 2
    rows = [(i, text, quality) for i, (_, text, quality) in enumerate(rows)] + [(9000, None, None), (9001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumnRenamed("quality", "score")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(table, labels).collect()}
    assert len(got) == len(rows) and got[9000].score == got[9001].score
    right = total = 0
    for i, _, quality in rows:
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert got[i].predicted == int(got[i].score >= 0.7)
        if got[i].held_out and quality is not None:
            right, total = right + (got[i].predicted == quality), total + 1
    assert right / total > 0.95


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, labels).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []
