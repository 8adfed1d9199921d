"""Vector operators against plain computations over all pairs and all entries."""

import hashlib
import math
from collections import Counter

import numpy as np

from ratinglab.llm import vector_codes, vector_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int, node string, id string"


def usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def links_of_all_pairs(rows):
    at = [i for i, (_, v, *_) in enumerate(rows) if usable(v) and any(v)]
    linked = {i: [] for i in range(len(rows))}
    for i in at:
        for j in at:
            a, b = rows[i][1], rows[j][1]
            if i != j and len(a) == len(b) and np.dot(a, b) / math.sqrt(np.dot(a, a) * np.dot(b, b)) >= 0.95:
                linked[i].append(j)
    found = []
    for i, (key, *_) in enumerate(rows):
        seen, open_ = {i}, [i]
        while open_:
            new = [j for j in linked[open_.pop()] if j not in seen]
            seen.update(new)
            open_ += new
        smallest = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        found.append((key, len(linked[i]), smallest, key is not None and key == smallest))
    return sorted(found, key=str)


def odd_vectors():
    rng = np.random.default_rng(5)
    rows = []
    for centre in rng.standard_normal((12, 16)):
        # Chains around the limit, so that some members of a component aren't linked directly.
        rows += [centre + rng.standard_normal(16) * spread for spread in rng.uniform(0.02, 0.4, 12)]
    vectors = [r.tolist() for r in rows] + [rows[0].tolist()] * 4 + [(rows[1] * 3).tolist()]
    vectors += [None, [], [0.0] * 16, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], [1.0, 2.1]]
    order = rng.permutation(len(vectors))
    table = [(int(i), v, int(i) % 3 if i % 4 else None, "n", "i") for i, v in zip(order, vectors)]
    return table + [(None, rows[5].tolist(), None, "n", "i"), (table[0][0], rows[9].tolist(), 1, "n", "i")]


def test_links_equal_all_pairs(spark):
    rows = odd_vectors()
    got = vector_duplicates.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == links_of_all_pairs(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 8)
    monkeypatch.setattr(vector_duplicates, "LARGE", 4)
    monkeypatch.setattr(vector_duplicates, "_TILE", 5)
    rng = np.random.default_rng(6)
    rows = [(i, (1 + 0.2 * rng.standard_normal(16)).tolist(), 0, "n", "i") for i in range(60)]
    got = vector_duplicates.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == links_of_all_pairs(rows)


def test_more_vectors_get_longer_codes_and_more_tables():
    plans = [vector_duplicates.plan_tables(n) for n in (0, 1, 10**4, 10**6, 10**9)]
    assert plans == sorted(plans)
    for signs, tables in plans:
        agree = (1 - math.acos(vector_duplicates.COSINE) / math.pi) ** signs
        assert (1 - agree) ** tables <= vector_duplicates.MISSED


def codes_by_full_search(rows, n_parts=16, n_entries=64):
    kept = sorted(((k, v, label) for k, v, label, *_ in rows if usable(v)), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    parts = np.array([[math.floor(256 * x) for x in v] for _, v, _ in kept]).reshape(len(kept), n_parts, -1)
    books = parts[:n_entries].copy()
    for step in range(3):
        squared = ((parts[:, None] - books[None]) ** 2).sum(axis=3)
        code, error = squared.argmin(axis=1), squared.min(axis=1).sum(axis=1)
        for p in range(n_parts if step < 2 else 0):
            for e in range(len(books)):
                own = parts[code[:, p] == e, p]
                if len(own):
                    books[e, p] = own.sum(axis=0) // len(own)
    by_label = Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel().tolist()).encode()).hexdigest()
    text = ["".join(f"{c:02x}" for c in row) for row in code]
    return sorted(((k, t, int(e), by_label[label], digest) for (k, _, label), t, e in zip(kept, text, error)), key=str)


def test_codes_equal_full_search(spark):
    # Coarse values, so that many entries are equally near.
    rng = np.random.default_rng(7)
    rows = [(i, (rng.integers(-3, 4, 32) / 64).tolist(), None if i % 5 == 0 else i % 3, "n", "i") for i in range(400)]
    rows += [(500, None, 1, "n", "i"), (501, [math.nan] * 32, 1, "n", "i"), (502, [None] * 32, 1, "n", "i")]
    rows += [(2**60 + 1, rows[3][1], 2, "n", "i"), (7, rows[4][1], None, "n", "i"), (None, rows[5][1], 2, "n", "i")]
    got = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == codes_by_full_search(rows)


def test_fewer_vectors_than_entries_and_uneven_lengths(spark):
    rows = [(i, [i / 8 + j for j in range(5)], 0, "n", "i") for i in range(9)] + [(20, [1.0] * 4, 0, "n", "i")]
    got = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.vec_id for r in got) == list(range(9)) and {r.error for r in got} == {0}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_duplicates.link_vectors(empty).collect() == []
    assert vector_codes.encode_vectors(empty).collect() == []
