"""Toxicity scores: accuracy on held-out texts.  All words, insults included, are made up for the test."""

import random
import zlib

import pytest

from auditlens.llm import toxicity

INSULTS = ["grobbelnik", "snurfwit", "grobbelhead", "Snurfling", "plonkfish"]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    texts, labels = [], []
    for i in range(1500):
        words = ["".join(rng.choices("abcdefghiklmnoprst", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 120))]
        toxic = rng.random() < 0.15
        if toxic:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append((i, " ".join(words)))
        if rng.random() < 0.6:
            labels.append((i, int(toxic)))
    return texts, labels, {i: any(w.lower() in t.lower() for w in INSULTS) for i, t in texts}


def scores(spark, texts, labels):
    documents = spark.createDataFrame([(i, t, "x", 0.5) for i, t in texts], "doc_id long, text string, toxic string, score double")
    return [tuple(r) for r in toxicity.held_out_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()]


def test_held_out_texts_are_told_apart(spark, corpus):
    texts, labels, truth = corpus
    odd = [(5000, None), (5001, ""), (5002, "... !"), (None, "GROBBELNIK"), (5003, "word " * 400_000), (5003, "word " * 400_000)]
    found = scores(spark, texts + odd, [*labels, (None, 1), (5001, None), (9999, 0)])
    assert len(found) == len(texts) + len(odd)
    assert all(0 <= s <= 1 and p == (s >= 0.3) and h == (i is None or held_out(i)) for i, h, s, p in found)
    unseen = [(truth[i], p) for i, h, _, p in found if h and i in truth]
    assert sum(p for t, p in unseen if t) >= 0.95 * sum(t for t, _ in unseen) > 20
    assert sum(p for t, p in unseen if not t) <= 0.01 * len(unseen)
    by_id = {i: p for i, _, _, p in found}
    assert by_id[None] == 1 and by_id[5000] == by_id[5001] == by_id[5002] == by_id[5003] == 0


def test_marks_of_held_out_texts_are_not_used(spark, corpus):
    texts, labels, _ = corpus
    turned = [(i, 1 - y if held_out(i) else y) for i, y in labels]
    assert sorted(scores(spark, texts[:600], labels)) == sorted(scores(spark, texts[:600], turned))


def test_nothing_to_learn_from(spark):
    assert scores(spark, [(1, "a b"), (2, None)], [(1, 0)]) == [(1, held_out(1), 0.0, 0), (2, held_out(2), 0.0, 0)]
    assert scores(spark, [], []) == []
