import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from examflow.llm import packing, word_tokens

VOCABULARY = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
KINDS = "doc_id long, source string, text string, start string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(VOCABULARY))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \t\n\r\v\x1ć'sΣé<|endoftext|>"))), max_size=4))
def test_ids_equal_those_of_whole_texts(texts):
    texts.append("It's <|endoftext|>the end\n of ΑΣ ")
    whole = Tokenizer.from_file(str(VOCABULARY)).encode_batch(texts, add_special_tokens=False)
    own = word_tokens.encoder(VOCABULARY.read_text())
    assert [np.frombuffer(x, own.kind).tolist() for x in own.encode(pa.array(texts), 1)] == [[*e.ids, 1] for e in whole]


def test_words_are_learnt_again_when_too_many(tokenizer, monkeypatch):
    monkeypatch.setattr(word_tokens, "BLOCK_BYTES", 10)
    monkeypatch.setattr(word_tokens, "KNOWN_WORDS", 3)
    own = word_tokens.WordEncoder(VOCABULARY.read_text())
    texts = ["one two three  four, five sixseveneightnineteneleventwelve " * 40 + "x" * 100, None, "one \x1e two\x1e"] * 9
    found = [np.frombuffer(x, own.kind).tolist() for x in own.encode(pa.array(texts), 7)]
    assert found == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for t in texts]


def packed(spark, tmp_path, rows):
    spark.createDataFrame(rows, KINDS).repartition(3).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    return packing.packed_documents(spark, str(tmp_path)).collect()


def check_round_trip(tokenizer, rows, pieces):
    """Every document's pieces cover it once, and every sequence has no gap."""
    ids = defaultdict(list)
    for doc, _, text, _ in rows:
        ids[doc].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert by_doc.keys() == ids.keys()
    for doc, own in by_doc.items():
        copies = ids[doc]
        want = copies[0]
        covered = Counter()
        for p in own:
            covered.update(range(p.start, p.start + p.length))
            assert p.doc_tokens == len(want)
            assert p.ids_crc32 == zlib.crc32(np.array(want[p.start:p.start + p.length], "<u4").tobytes())
        assert covered == Counter({i: len(copies) for i in range(len(want))})
    for number, spans in sorted(by_sequence.items()):
        at = 0
        for offset, length in sorted(spans):
            assert offset == at and length > 0
            at += length
        assert at == packing.SEQUENCE_TOKENS or number == max(by_sequence)
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_round_trip_and_shares_over_many_blocks(spark, tmp_path, monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "BLOCK_SEQUENCES", 4)
    draw = np.random.default_rng(1)
    words = ["alpha", "beta", "gamma", "delta", "unhyphenatedly"]
    sizes = np.append(draw.integers(0, 300, 700), 30_000)
    rows = [(i, "abcdefgh"[min(7, int(draw.exponential(1.5)))], " ".join(draw.choice(words, n)), "clash") for i, n in enumerate(sizes)]
    pieces = packed(spark, tmp_path, rows)
    check_round_trip(tokenizer, rows, pieces)
    source = {r[0]: r[1] for r in rows}
    totals, taken = Counter(), defaultdict(Counter)
    for p in pieces:
        totals[source[p.doc_id]] += p.length
        taken[p.sequence_id][source[p.doc_id]] += p.length
    everything, last = sum(totals.values()), max(taken)
    assert last > 20
    for number, found in taken.items():
        if number != last:
            for name, total in totals.items():
                assert abs(found[name] - packing.SEQUENCE_TOKENS * total / everything) <= 2 * len(totals)


def test_odd_rows(spark, tmp_path, monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "QUEUES", 2)  # the other sources share a queue
    rows = [(1, "a", "some words here", None), (1, "a", "some words here", None), (2, None, None, None), (3, "b", "", None),
            (None, "c", "no id", None), (5, "d", "x" * 50_000, None), (6, "e", "\n\n", None), (7, "", "word " * 3000, None)]
    check_round_trip(tokenizer, rows, packed(spark, tmp_path, rows))


def test_empty_table(spark, tmp_path):
    assert packed(spark, tmp_path, []) == []


def test_blocks_use_up_every_queue():
    draw = np.random.default_rng(2)
    for size in (1, 3, 40, 500):
        blocks = packing.Blocks(tuple(int(x) for x in draw.integers(1, 9_000_000 // size, size)), 2048)
        used = np.array([blocks.used(b) for b in range(blocks.count + 1)])
        assert (np.diff(used, axis=0) >= 0).all() and (used[-1] == blocks.totals).all() and not used[0].any()
        last = blocks.count - 1
        turns = blocks.turns(last)
        assert (turns.sum(axis=0) == used[-1] - used[-2]).all() and (turns >= 0).all() and (turns.sum(axis=1)[:-1] == 2048).all()
