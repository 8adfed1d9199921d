"""Collocations against counts of all phrases in memory."""

import random
import re
from collections import Counter, defaultdict

from ratinglab.llm import collocations


def phrases_of(rows, min_count, top, covered):
    found, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    listed = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= covered * counts[q]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            listed.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(listed)


def check(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, word string")
    got = collocations.find_collocations(docs.repartition(3), **options).collect()
    expected = phrases_of(rows, options.get("min_count", 10), options.get("top", 2000), options.get("covered", 50))
    assert sorted(map(tuple, got)) == expected
    return expected


def made_up_texts(n, seed):
    draw = random.Random(seed)
    words = ["Aa", "aa", "b", "É", "é", "c-d", "日本", " ", "x" * 70, "the", "the"]
    gaps = [" ", " ", " ", "\t ", ". ", ",", "\n", " ! ", "\r\n"]
    return [
        (draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))))
        for _ in range(n)
    ]


def test_equals_counts_of_all_phrases(spark):
    rows = made_up_texts(150, 1) + [("en", None), (None, ""), ("de", " .\n"), ("en", "one")] + [("en", "hot dog stand")] * 12
    assert len(check(spark, rows)) > 50
    check(spark, rows, min_count=3, top=7, covered=90)


def test_long_texts_are_read_in_slices(spark, monkeypatch):
    rows = made_up_texts(40, 2)
    rows.append(("en", " ".join(text for _, text in made_up_texts(100, 3))))
    monkeypatch.setattr(collocations, "_SLICE", 50)
    seed = collocations.seed_of("en")
    text = rows[-1][1].encode()
    sliced = list(collocations.read_words(text, seed))
    monkeypatch.undo()
    (word, begins, *_), = collocations.read_words(text, seed)
    assert len(sliced) > 20
    assert [w for part in sliced for w in part[0]] == list(word)
    assert [b for part in sliced for b in part[1]] == list(begins)
    check(spark, rows)


def test_counts_beyond_64_bits_are_exact(spark):
    a, left, right = 123456789012345, 123456789012346, 999999999999999
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score(*(row[c] for c in "alr"))).first()[0] == 10**6 * a * a // (left * right)


def test_no_texts(spark):
    check(spark, [(None, None)])
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
