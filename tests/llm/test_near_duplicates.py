"""Near-duplicate classes against a comparison of all pairs."""

import math
import random

import numpy as np

from ratinglab.llm import near_duplicates as nd


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    grams = np.sort(rng.integers(0, 1 << 62, 60).astype(np.uint64))
    left, right = rng.integers(1, 20, 60), rng.integers(1, 20, 60)
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    agreed = []
    for i in range(40):
        both = np.concatenate([grams + np.uint64(i)] * 2)
        found = nd.signatures(both, np.concatenate([left, right]), np.repeat([0, 1], 60), 2)
        agreed.append((found[0] == found[1]).mean())
    assert abs(np.mean(agreed) - true) < 0.03


def test_estimate_loses_fewer_pairs_than_bands():
    n, differ = nd.COMPONENTS, (1 - nd.SIMILARITY) / 2
    lost = sum(math.comb(n, k) * differ**k * (1 - differ) ** (n - k) for k in range(nd.MAX_BITS + 1, n + 1))
    assert lost < (1 - nd.SIMILARITY**nd.ROWS) ** nd.BANDS


def expect_brute_force_classes(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    roots = list(range(len(texts)))
    bags = [None if t is None else nd.bag(t) for t in texts]
    clear = set()
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] is not None and bags[j] is not None and nd.similarity(bags[i], bags[j]) >= nd.SIMILARITY:
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
                clear.add(i)
    found = {r["doc_id"]: r["class_id"] for r in nd.classify(docs).collect()}
    assert clear and found == dict(enumerate(roots))


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, None, "", " ", "one two", "One  two"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(rng.randrange(1, 8)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    expect_brute_force_classes(spark, texts)


def test_documents_around_one_long_passage(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    passage = [rng.choice(words) for _ in range(200)]
    texts = []
    for i in range(150):
        own = [rng.choice(words) for _ in range(rng.randrange(18, 80))]
        texts.append(" ".join(passage + own))
        if i % 10 == 0:
            own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(passage + own))
    expect_brute_force_classes(spark, texts)


def test_no_documents(spark):
    assert nd.classify(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_table_of_documents_passes_through_the_driver(spark):
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six"), (3, None)], "doc_id long, text string")
    found = nd.classify(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2), (2, 1, 2), (3, 3, 1)]
