import random

from examflow.llm.passages import repeated_passages


def test_passages_are_found_inside_lines_and_wrapped_differently(spark):
    """Made-up texts: each passage stands in three documents, in another place and wrapping each time."""
    rng = random.Random(8)
    filler = lambda n: [f"wé{rng.randrange(10 ** 6)}" for _ in range(n)]
    docs, planted = [], {}
    for i in range(120):
        passage = filler(rng.randint(51, 90))
        for k in range(3):
            before, after = filler(rng.randrange(40)), filler(rng.randrange(40))
            middle = rng.choice([" ", "\n", "  "]).join(passage) if k else " ".join(passage[:20]) + "\n\n" + " ".join(passage[20:]).replace("w", "W")
            text = " ".join(before) + " " + middle + " " + " ".join(after)
            planted[3 * i + k] = (text, middle, k)
            docs.append((3 * i + k, text, "x"))
    odd = [(None, docs[0][1], "x"), (900, None, "x"), (901, "", "x"), (902, " ".join(filler(400)), "x"), (5, docs[5][1], "x"), (903, "word " * 15, "x")]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, start string")
    found = {}
    for r in repeated_passages(table).collect():
        text, middle, k = planted[r.doc_id]
        assert r.doc_id - k <= r.first_doc_id < r.doc_id
        part = text[r.start:r.end]
        assert part in middle and len(part.split()) == r.n_words >= 36
        found[r.doc_id] = r.n_words
    repeats = [i for i, (_, _, k) in planted.items() if k]
    assert set(found) <= set(repeats)
    assert len(found) >= 0.95 * len(repeats)


def test_long_text_and_very_common_passage(spark):
    rng = random.Random(9)
    line = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60))
    long = " ".join(f"v{rng.randrange(10 ** 6)}" for _ in range(300_000))
    docs = [(i, f"own{i} {line} end{i}") for i in range(3000)] + [(5000, f"{long} {line}"), (5001, long[1_000_000:1_001_000])]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [*range(1, 3000), 5000, 5001]
    assert {r.first_doc_id for r in found} == {0, 5000}
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_word_over_and_over(spark):
    docs = [(1, "a b " + "word " * 60), (2, "word " * 70 + "c d"), (3, "word " * 15)]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)]
