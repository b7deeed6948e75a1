import random

import numpy as np

from examflow.llm.decontaminate import Items, drop_leaking_documents, find_leaks


def test_index_finds_all_within_radius():
    rng = np.random.default_rng(2)
    items = Items(list(range(300)), [f"item{i} text" for i in range(300)], 5, 15)
    items = Items(list(range(300)), [" ".join(f"{i}-{j}" for j in range(20)) for i in range(300)], 5, 15)
    for _ in range(200):
        probe = items.prints[rng.integers(300)]
        for bit in rng.choice(64, rng.integers(0, 20), replace=False):
            probe ^= np.uint64(1 << int(bit))
        expected = [i for i, p in enumerate(items.prints) if int(p ^ probe).bit_count() <= 15]
        assert sorted(items.within_radius(probe)) == expected


def test_leaks_found_and_clean_documents_left(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(15, 60)))) for i in range(40)]
    items += [(40, "Two words"), (41, None), (42, ""), (3, items[3][1])]
    docs, expected = [], set()
    for i in range(400):
        words = rng.choices(vocabulary, k=rng.randint(0, 300))
        if i % 4 == 0:
            item, text = items[i % 40]
            passage = text.upper().split()
            if len(passage) >= 44 and i % 8:
                passage[0] = "edited"
            at = rng.randint(0, len(words))
            words[at:at] = passage
            expected.add((i, item))
        docs.append((i, "\n".join(words), 0.5))
    half = items[0][1].split()
    docs += [(1000, "so TWO \t words here", 0.1), (1001, None, 0.1), (1002, " ".join(half[:len(half) // 2]), 0.1)]
    docs += [docs[0]]
    expected.add((1000, 40))
    table = spark.createDataFrame(docs, "doc_id long, text string, similarity double")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for slice_bytes in (8 << 20, 3000):
        got = find_leaks(table, benchmark, slice_bytes=slice_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in got} == expected
        assert len(got) == len(expected) + 1
    kept = drop_leaking_documents(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {d for d, _ in expected}
    assert find_leaks(table.limit(0), benchmark).collect() == []
    assert find_leaks(table, benchmark.limit(0)).collect() == []
