import random
import re
from collections import Counter

import numpy as np
import pytest

from examflow.llm.quality_rules import (
    calibrated_threshold,
    judge_documents,
    keep_good_documents,
    rule_counts,
    rule_features,
    usual_range,
)


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def made_up_rows():
    """Plain random sentences, and texts broken on purpose by symbols, capitals and repeats."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(900)]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.randint(60, 300))
        bad = i % 6 == 0
        if bad:
            words = [w + "%%%" for w in words] if i % 12 else [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words) + ".", int(not bad)))
    return rows


def test_counts_and_verdicts(spark):
    odd = [None, "", "\n\n", "one", "a b c a b c\n a b\n\x0b\na b", "é|é <é> é\né|é <é> é", "x y z " * 60]
    rows = made_up_rows() + [(1000 + i, t, None) for i, t in enumerate(odd)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = table.withColumn("kept", table.quality)
    got = {r.doc_id: r for r in judge_documents(docs, table.select("doc_id", "quality")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, quality in rows:
        row = got[doc_id]
        assert tuple(row)[1:6] == counts(text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
    assert sum(got[i].kept for i, _, q in rows if q == 1) >= 245
    assert sum(got[i].kept for i, _, q in rows if q == 0) <= 3
    kept = keep_good_documents(docs, table.select("doc_id", "quality"))
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got.values())


def test_ranges_and_threshold_come_from_all_rows(spark):
    counts = rule_counts(spark.createDataFrame([r[:2] for r in made_up_rows()], "doc_id long, text string"))
    features = rule_features(counts.toPandas())
    middle, width = usual_range(counts)
    low, median, high = np.quantile(features, [0.005, 0.5, 0.995], axis=0)
    assert middle == pytest.approx(median) and width == pytest.approx(np.maximum(high - low, 0.02))
    scores = [random.Random(i).random() for i in range(1001)]
    threshold = calibrated_threshold(spark.createDataFrame([(x,) for x in scores], "score double"))
    assert sum(x > threshold for x in scores) == 5


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "w " * 20), (2, " ".join(map(str, range(80))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judge_documents(docs, labels).collect()} == {1: False, 2: True}
    assert judge_documents(docs.limit(0), labels).collect() == []
