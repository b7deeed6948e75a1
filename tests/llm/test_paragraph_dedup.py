import random

import pytest

from examflow.llm.paragraph_dedup import drop_repeated_paragraphs, repeated_paragraphs, tune_bands


def test_bands_reach_recall():
    bands, rows = tune_bands(0.75)
    assert 1 - (1 - 0.75 ** rows) ** bands >= 0.995 and rows > 1


def test_repeats_found_and_clean_documents_left(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    passages = [rng.choices(vocabulary, k=rng.randint(50, 90)) for _ in range(8)]
    docs, expected = [], {}
    for i in range(200):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(rng.randint(1, 5))]
        if i % 3 == 0:
            which = i % 8
            words = list(passages[which])
            if i % 2:
                words[0] = "edited"
            at = rng.randint(0, len(lines))
            lines.insert(at, " ".join(words))
            if any(w == which for w, _ in expected.values()):
                expected[i] = (which, at)
            else:
                expected[i] = (which, None)
        docs.append((i, "\n".join(lines), "x"))
    short = "a short line that many documents share"
    docs += [(500, None, "x"), (501, "", "x"), (502, short, "x"), (503, short, "x"), (7, docs[7][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, paragraph string")
    got = repeated_paragraphs(table).collect()
    assert {(r.doc_id, r.paragraph) for r in got} == {(i, at) for i, (_, at) in expected.items() if at is not None}
    clean = drop_repeated_paragraphs(table)
    assert clean.columns == table.columns and clean.count() == len(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    for i, text, _ in docs:
        at = expected.get(i, (0, None))[1]
        lines = text.split("\n") if text is not None else None
        assert texts[i] == (text if at is None else "\n".join(lines[:at] + lines[at + 1:]))
    assert repeated_paragraphs(table.limit(0)).collect() == []


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("cell_members", [4096, 7])
def test_copies_edited_in_different_places_are_found(spark, cell_members):
    """Made-up passages: each copy differs from its original in a place of its own."""
    rng = random.Random(4)
    texts = []
    for _ in range(3):
        original = [f"w{rng.randrange(10 ** 6)}" for _ in range(90)]
        copies = [list(original) for _ in range(60)]
        for copy in copies[1:]:
            for at in rng.sample(range(10, 80), 2):
                copy[at] = f"w{rng.randrange(10 ** 6)}"
        # A chain: each is near the one before it, and its ends are not alike.
        for step in range(1, 12):
            copies.append([f"c{step}", *copies[-1][9:], *(f"w{rng.randrange(10 ** 6)}" for _ in range(8))])
        texts += copies
    rng.shuffle(texts)
    sets, first = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if 4 * shared >= 3 * len(sets[i] | sets[j]) and first[i] != first[j]:
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.first_doc_id for r in repeated_paragraphs(docs, cell_members=cell_members).collect()}
    assert got == {i: f for i, f in enumerate(first) if f != i}


def test_passages_of_short_lines_are_found(spark):
    """Made-up texts: the same short lines follow other short lines in each document."""
    rng = random.Random(2)

    def line(n):
        return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))

    passage = [line(n) for n in (7, 3, 9, 12, 1, 6, 8, 11, 4)]
    docs, expected = [], set()
    for i in range(12):
        before = [line(rng.randint(12, 19)) for _ in range(i % 5)]
        docs.append((i, "\n".join([*before, "", *passage, *(line(rng.randint(12, 19)) for _ in range(i % 4))])))
        expected |= {(i, len(before) + 1 + k, len(p.split()), 0) for k, p in enumerate(passage) if i}
    docs += [(20, "\n".join(passage[:2])), (21, "\n".join([passage[3], line(40), passage[5]]))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in repeated_paragraphs(table).collect()} == expected
