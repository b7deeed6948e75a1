import random

import pytest
from pyspark.sql import functions as F

from examflow.llm.source_mix import apportion, mix_sources, take_mix


def highest_quotients(weights, seats):
    held = dict.fromkeys(weights, 0)
    for _ in range(seats):
        best = min((k for k in weights if weights[k] > 0), key=lambda k: (-weights[k] / (2 * held[k] + 1), k))
        held[best] += 1
    return held


@pytest.mark.parametrize("seed", range(3))
def test_apportionment_equals_seat_by_seat(spark, seed):
    rng = random.Random(seed)
    rows, expected = [], {}
    for group in range(12):
        weights = {k: rng.choice([0, 1, 3, rng.randint(1, 50), rng.randint(1, 9000)]) for k in range(rng.randint(1, 25))}
        weights[0] = weights[0] or 1
        seats = rng.choice([0, 1, 7, 100, 1500])
        rows += [(group, k, w, seats) for k, w in weights.items()]
        expected |= {(group, k): v for k, v in highest_quotients(weights, seats).items()}
    frame = spark.createDataFrame(rows, "g int, k int, w long, seats long")
    got = apportion(frame, ["g", "k"], ["g"], "w", F.col("seats")).collect()
    assert {(r.g, r.k): r.blocks for r in got} == expected


def targets(sizes):
    """Reshare what full sources leave over until none is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, out = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share >= 2 * sizes[s]}
        out |= {s: 2.0 * sizes[s] for s in full} or {s: weight[s] * share for s in free}
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    return out


@pytest.mark.parametrize("shard_documents", [50_000, 20])
def test_mix_meets_targets(spark, shard_documents):
    rng = random.Random(8)
    rows = [(i, " \n".join(["w"] * rng.choice([0, 1, 30, 200])), rng.choice(["a", "a", "a", "é", "Z", "b", None]), 1)
            for i in range(600)] + [(900, None, "empty", 1), (901, "one two", "tiny", 1), (901, "one two", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = mix_sources(docs, shard_documents=shard_documents).collect()
    assert len(got) == len(rows)
    assert sorted(got) == sorted(mix_sources(docs.orderBy(F.rand(1)), shard_documents=shard_documents).collect())
    source_of = {r[0]: r[2] for r in rows}
    sizes, taken, wanted = {}, {}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        s = source_of[r.doc_id]
        sizes[s], taken[s], wanted[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken, r.target
    assert wanted == pytest.approx(targets(sizes))
    for s in sizes:
        assert all(r.source_size == sizes[s] for r in got if source_of[r.doc_id] == s)
        assert abs(taken[s] - wanted[s]) <= 16 * (1 + sizes[s] // 3000)


def test_empty_table_and_texts_of_the_mix(spark):
    docs = spark.createDataFrame([(1, "a b c " * 50, "s", "x"), (2, None, "s", "y")],
                                 "doc_id long, text string, source string, size string")
    assert mix_sources(docs.limit(0)).collect() == []
    mixed = take_mix(docs)
    assert mixed.columns == [*docs.columns, "mix_words"]
    assert [(r.doc_id, r.size) for r in mixed.collect()] == [(1, "x")]
