import math

import numpy as np
import pytest

from examflow.llm import hard_negatives
from examflow.llm.cover_tree import CoverTree

KINDS = "vec_id long, embedding array<float>, label int, rank string"


def mined(spark, tmp_path, rows):
    spark.createDataFrame(rows, KINDS).write.mode("overwrite").parquet(str(tmp_path / "embeddings.parquet"))
    found = hard_negatives.embedding_negatives(spark, str(tmp_path))
    return sorted(tuple(r) for r in found.collect())


def by_brute_force(rows):
    good = {i: ((y + 1) % 10 if i % 7 == 0 else y, [math.floor(256 * float(c)) for c in x]) for i, x, y, _ in rows}
    out = []
    for a, (label, x) in good.items():
        if a % 100:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, z)), i) for i, (_, z) in good.items() if i != a)
        for high, p in [s for s in scores if good[s[1]][0] == label][:5]:
            fit = [s for s in scores if good[s[1]][0] != label and 80 * -high <= 100 * -s[0] <= 100 * -high]
            out += [(a, p, k + 1, n, -high, -s) for k, (s, n) in enumerate(fit[:5])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.05, 2.0])
def test_equals_brute_force_over_many_blocks(spark, tmp_path, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "SHARD_ANCHORS", 4)
    draw = np.random.default_rng(3)
    middles = draw.standard_normal((6, 12))
    vectors = (middles[draw.integers(0, 6, 900)] + spread * draw.standard_normal((900, 12))).astype(np.float32)
    vectors[100:160] = vectors[0]  # copies tie in score
    rows = [(i, x.tolist(), int(y), "clash") for i, (x, y) in enumerate(zip(vectors, draw.integers(0, 3, 900)))]
    want = by_brute_force(rows)
    assert len(want) > 100
    assert mined(spark, tmp_path, rows) == want


def test_odd_rows_take_no_part(spark, tmp_path):
    rows = [(100, [1.0, 1.0], 1, None), (1, [1.0, 1.0], 1, None), (2, [0.9, 1.0], 2, None), (3, [0.1, 0.1], 2, None)]
    want = by_brute_force(rows)
    assert [r[3] for r in want] == [2]
    odd = [(4, None, 2, None), (5, [1.0, None], 2, None), (6, [math.nan, 1.0], 2, None), (8, [math.inf, 1.0], 2, None),
           (9, [1.0, 1.0], None, None), (None, [1.0, 1.0], 2, None), (200, None, 1, None), (2, [0.9, 1.0], 2, None)]
    assert mined(spark, tmp_path, rows + odd) == want


@pytest.mark.parametrize("rows", [[], [(100, [1.0], 1, None)], [(100, [], 1, None), (1, [], 1, None), (2, [], 2, None)]])
def test_tables_with_little_in_them(spark, tmp_path, rows):
    assert mined(spark, tmp_path, rows) == by_brute_force(rows)


def test_search_leaves_out_far_nodes():
    draw = np.random.default_rng(5)
    middles = draw.integers(-900, 900, (40, 8))
    vectors = np.repeat(middles, 50, axis=0) + draw.integers(-9, 9, (2000, 8))
    tree = CoverTree.build(vectors)
    assert sorted(tree.rows) == list(range(2000))
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            read.append(len(key))
            return np.asarray(self)[key]

    watched = CoverTree(tree.vectors.view(Counted), tree.rows, tree.first, tree.last, tree.radius, tree.length)
    (scores, found), = watched.search(vectors[3], np.ones(2000, bool), tree.rows, np.array([-1 << 62]), np.array([1 << 62]), 5)
    want = sorted(zip(-(vectors @ vectors[3]), range(2000)))[:5]
    assert list(zip(-scores, found)) == want
    assert sum(read) < 1000
