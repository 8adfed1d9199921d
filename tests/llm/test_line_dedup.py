"""Shared lines against a count in memory, for one table and for one delivery after another."""

import random
import re
from collections import Counter

import pytest

from ratinglab.llm import line_dedup

SCHEMA = "doc_id long, text string, hits long, doc long"


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def cleaned(rows, seen, min_docs, min_chars=1):
    """Each row's text without the lines in ``min_docs`` of the documents ``seen``."""
    counts = Counter(key for _, text in set(seen) for key in {key_of(line) for line in (text or "").split("\n")})
    kept = []
    for key, text in rows:
        lines = (text or "").split("\n")
        own = [line for line in lines if len(key_of(line)) < min_chars or counts[key_of(line)] < min_docs]
        kept.append((key, "\n".join(own), len(lines), len(lines) - len(own)))
    return sorted(kept, key=str)


def made_up_documents(n, seed):
    """Short texts of few different lines; ids repeat or are missing."""
    draw = random.Random(seed)
    lines = ["a", "A ", "\tb\r", "É", "é", "", "  ", "long " * 50, *map(str, range(40))]
    ids = [None, None, *range(n)]
    return [(draw.choice(ids), draw.choice([None, "", "\n".join(draw.choices(lines, k=draw.randrange(1, 9)))])) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)


@pytest.mark.parametrize("min_docs, min_chars", [(3, 1), (10, 2)])
def test_equals_count_in_memory(spark, min_docs, min_chars):
    rows = made_up_documents(120, min_docs)
    got = line_dedup.drop_shared_lines(frame(spark, rows), min_docs, min_chars)
    expected = cleaned(rows, {(k, t or "") for k, t in rows}, min_docs, min_chars)
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str) == expected
    assert got.columns == ["doc_id", "text", "hits", "doc", "n_lines", "n_dropped"]


def test_different_texts_without_id_keep_their_own_lines(spark):
    rows = [(None, "shared\nonly A"), (None, "only B\nalso B"), (7, "shared\nC"), (7, "D\nshared"), (8, "shared")]
    got = line_dedup.drop_shared_lines(frame(spark, rows), min_docs=3)
    assert sorted(r.text for r in got.collect()) == ["", "C", "D", "only A", "only B\nalso B"]


def test_index_takes_deliveries_and_is_opened_again(spark, scratch_dir):
    seen = []
    for delivery in range(5):
        rows = [(1000 * delivery + i, text) for i, (_, text) in enumerate(made_up_documents(40, delivery))]
        seen += [(k, t or "") for k, t in rows]
        index = line_dedup.LineIndex(spark, scratch_dir, min_docs=6, fanout=2)
        docs = frame(spark, rows)
        index.add(docs.selectExpr("doc_id AS id", "coalesce(text, '') AS text"))
        got = line_dedup.drop_lines(docs, index).select("doc_id", "text", "n_lines", "n_dropped")
        assert sorted(map(tuple, got.collect()), key=str) == cleaned(rows, seen, 6)
    # Five deliveries in binary: one run of level 2 and one of level 0.
    assert sorted(name[0] for name in index.runs.parts()) == ["0", "2"]
