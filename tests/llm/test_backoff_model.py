import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from examflow.llm.backoff_model import DISCOUNT, learn_arcs, score_texts
from examflow.session import checkpoint_dir


def tokens(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]


class Model:
    """The same model by definition: recursion over shorter histories, one word at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = [Counter(tuple(t[i:i + n]) for t in texts for i in range(len(t) - n + 1)) for n in range(1, order + 1)]
        self.total, self.distinct = sum(self.counts[0].values()), len(self.counts[0])
        self.kept = [{g for g, c in counts.items() if c > 1} for counts in self.counts]

    def chance(self, history, word):
        if not history:
            return (self.counts[0][word,] + 1) / (self.total + self.distinct + 1)
        n = len(history) + 1
        seen = [g[-1] for g in self.kept[n - 1] if g[:-1] == history]
        if not seen:
            return self.chance(history[1:], word)
        part = {w: (self.counts[n - 1][history + (w,)] - DISCOUNT) / self.counts[n - 2][history] for w in seen}
        if word in part:
            return part[word]
        below = sum(self.chance(history[1:], w) for w in seen)
        return self.chance(history[1:], word) * (1 - sum(part.values())) / (1 - below)

    def score(self, text):
        return sum(math.log10(self.chance(tuple(text[max(0, i - self.order + 1):i]), w)) for i, w in enumerate(text))


@pytest.mark.parametrize("shared_words", [1 << 18, 60])
def test_scores_equal_definition(spark, shared_words):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "The"]
    rows = [(i, " ".join(rng.choices(vocabulary, weights=range(42, 0, -1), k=rng.randint(0, 40)))) for i in range(60)]
    rows += [(100, None), (101, ""), (101, ""), (102, "never seen words " + "w1 w2 " * 3000)]
    got = score_texts(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int"),
                      shared_words=shared_words).collect()
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    model = Model([tokens(t) for i, t in rows if not held[i]], 3)
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        text = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(text), model.total)
        assert r.n_known == sum(model.counts[0][w,] > 0 for w in text)
        assert r.base_score == pytest.approx(sum(math.log10(model.chance((), w)) for w in text))
        if len(text) < 100:
            assert r.score == pytest.approx(model.score(text))


def test_model_keeps_every_repeated_ngram(spark):
    # Every text has words of its own, all equally rare, so no arc is more frequent than another.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(12)) + f" w{i}x0 w{i}x1 w{i}x2 w{i}x3") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    learned = [a.count() for a in learn_arcs(docs.where(docs.doc_id.isin([i for i in held if not held[i]])))[0]]
    n = sum(not h for h in held.values())
    assert learned == [12 * n + 1, 3 * n, 2 * n]
    model = Model([tokens(t) for i, t in rows if not held[i]], 3)
    texts = dict(rows)
    for r in score_texts(docs, shared_words=100, shared_ngrams=100).collect():
        assert r.score == pytest.approx(model.score(tokens(texts[r.doc_id])))


def test_learning_leaves_only_the_model_on_disk(spark):
    docs = spark.createDataFrame([(i, f"a b c d{i % 7} e") for i in range(50)], "doc_id long, text string")
    folder = Path(checkpoint_dir(spark).removeprefix("file://"))
    before = set(folder.iterdir())
    arcs, *_ = learn_arcs(docs)
    left = {unquote(urlparse(f).path).rsplit("/", 2)[-2] for a in arcs for f in a.inputFiles()}
    assert {p.name for p in set(folder.iterdir()) - before if list(p.glob("*.parquet"))} == left


def test_frequent_word_is_one_entry_for_each_task(spark):
    # A word that fills most of a text and one text without any other word meet in the same slice.
    rows = [(i, "the " * 500 + f"w{i}") for i in range(40)] + [(99, "the")]
    model = Model([tokens(t) for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2], 3)
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), shared_words=0, shared_ngrams=0).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        if r.doc_id % 10 == 9:
            assert r.score == pytest.approx(model.score(tokens(texts[r.doc_id])))


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
