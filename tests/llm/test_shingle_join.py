import random
import re

import numpy as np
import pytest

from examflow.llm import shingle_join
from examflow.llm.shingle_join import common_shingles, keep_one_of_each, near_copy_classes, pivot_regions, shingle_sketches


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def classes(rows):
    sets = [shingles(text) for _, text in rows]
    root = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return sorted((rows[i][0], len(s), root[i]) for i, s in enumerate(sets))


def made_up_rows():
    """Random word sequences with edited copies, chains, a shared passage, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \t\n", "one two", "ONE  Two", "one two three", "Ünï cödé wörds hére nów", "ünï cödé wörds hére nów"]
    texts += [passage + " " + " ".join(rng.choices(words, k=60)) for _ in range(25)]
    for _ in range(6):
        base = rng.choices(words, k=rng.randint(30, 400))
        for _ in range(12):
            texts.append("\n".join(base))
            for _ in range(max(1, len(base) // 120)):
                base = list(base)
                base[rng.randrange(len(base))] = rng.choice(words)
    rng.shuffle(texts)
    return [(3 * i + 7, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("region_bytes", [1 << 20, 4000])
def test_classes_equal_all_pairs(spark, region_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copy_classes(docs, region_bytes=region_bytes).collect()
    assert sorted(tuple(r) for r in got) == classes(rows)


def test_repeated_rows_clashing_columns_and_empty_table(spark):
    text = " ".join(f"t{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(1, text, "x", 5), (1, text, "x", 5), (2, text, None, 6), (None, text, "y", 7), (3, None, "z", 8)],
        "doc_id long, text string, node string, component_id int")
    got = sorted(tuple(r) for r in near_copy_classes(docs).select("doc_id", "component_id").na.fill(-1).collect())
    assert got == [(-1, 1), (1, 1), (1, 1), (2, 1), (3, 3)]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert near_copy_classes(docs.limit(0)).collect() == []


def test_documents_that_share_only_a_common_phrase_do_not_meet(spark):
    # Made-up texts: every phrase is in 40 of 300 otherwise unrelated documents.
    phrases = [" ".join(f"p{k}_{i}" for i in range(5)) for k in range(30)]
    rows = [(i, " ".join(" ".join([*(f"u{i}_{k}_{j}" for j in range(100)), phrases[(i * 4 + k) % 30]]) for k in range(4)))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    common = common_shingles(shingle_sketches(docs))
    assert pivot_regions(docs, common, 5, 75).count() < 30


def test_a_group_of_near_copies_is_not_compared_pair_by_pair(monkeypatch):
    compared = []
    fits = shingle_join._fits
    monkeypatch.setattr(shingle_join, "_fits", lambda bins, *rest: compared.append(len(bins)) or fits(bins, *rest))
    rng = np.random.default_rng(2)
    base = np.sort(rng.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2))
    sets = [np.delete(base, i) for i in range(300)]
    found = shingle_join._possible([shingle_join._histogram(s) for s in sets], np.array([len(s) for s in sets]), 75)
    assert found.all()
    assert sum(compared) < 1000
