import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from examflow.llm import substring_dedup
from examflow.llm.substring_dedup import cut_runs, remove_repeats, repeats_among
from examflow.llm.suffix_array import suffix_array
from examflow.llm.words import text_blocks


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(1500):
        symbols = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def by_definition(rows, length):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if doc_id is not None:
                first[s] = min(first.get(s, doc_id), doc_id)
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if doc_id is not None and first[data[i:i + length]] < doc_id:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("group_bytes", [1 << 20, 300])
def test_removal_equals_definition(spark, group_bytes):
    rng = random.Random(9)
    vocabulary = ["a", "é", "the", "word", "längere", "\n", "xyzzy", "of"] + [f"v{i}" for i in range(60)]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(8, 60))) for _ in range(6)]
    rows = [(None, passages[0]), (4, None), (5, ""), (6, "ab" * 400), (7, "x" + "ab" * 700 + "y")]
    for i in range(80):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            at = rng.randint(0, 30)
            parts.insert(rng.randint(0, 3), passage[at:at + rng.randint(40, 400)])
        rows.append((10 + rng.randint(0, 90), "".join(parts)))
    rows += [(200, rows[30][1]), rows[31], rows[31]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    got = remove_repeats(docs, group_bytes=group_bytes).drop("kept").collect()
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(by_definition(rows, 50), key=key)


def test_routing_hashes_use_their_whole_range():
    rng = random.Random(3)
    texts = pa.array(["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(20)])
    keys = np.concatenate([cut_runs(block, 50)[3] for block in text_blocks(texts)]).view(np.uint64)
    shares = np.bincount((keys >> np.uint64(61)).astype(int), minlength=8) / len(keys)
    assert shares.min() > 0.1


def test_only_different_shared_pieces_reach_the_suffix_array(monkeypatch):
    lengths = []
    monkeypatch.setattr(substring_dedup, "suffix_array", lambda symbols: lengths.append(len(symbols)) or suffix_array(symbols))
    passage = bytes(range(60))
    pieces = [b"left of one" + passage + b"right", b"another" + passage + b"end"]
    found = repeats_among(np.array([7, 7]), np.array([1, 2]), pieces, 50)
    assert found.T.tolist() == [[1, 7, 11]] and not lengths
    found = repeats_among(np.array([7, 7, 7]), np.array([1, 2, 3]), [*pieces, passage[5:] + b"other"], 50)
    assert sorted(found.T.tolist()) == [[1, 7, 11], *([2, i, 1] for i in range(6))] and lengths == [60 + 55 + 3]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
