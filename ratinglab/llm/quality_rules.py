"""Quality rules for documents, applied as a short-circuit cascade.

Every document gets its base figures (words, symbols, repeated lines and
repeated three-word windows).  The further rules run one after another and
stop at the first that rejects.  Their order is chosen from a sample: each
rule's running time and share of rejections are measured, and the rule that
rejects most per second goes first.  The order changes the time taken, never
the verdict.

One rule counts blocked words.  A short list of insults is built in; those of
other languages are learnt from documents labelled toxic or clean.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LABELLED = 20_000
# English insults; a text with several blocked words is rejected.
BLOCKED_WORDS = frozenset(
    "bastard clown disgusting dumb filth idiot idiots imbecile jerk loser losers moron morons pathetic scum scumbag "
    "stupid trash worthless".split()
)

_SYMBOLS = str.maketrans("", "", "#*$%&|<>")
# ASCII white space, the bytes at which bytes.split() cuts.
_SPACE = b" \t\n\x0b\x0c\r"


@dataclass
class Page:
    """A text with the figures that rules share, each computed when first asked for."""

    text: str

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.data) - len(self.data.translate(None, _SPACE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(_SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return sum(1 for line in self.data.split(b"\n") if line.strip(_SPACE))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.data.split(b"\n") if line.strip(_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        if len(seen) == len(windows):
            return 0
        covered = bytearray(len(words))
        for i, window in enumerate(windows):
            if seen[window] > 1:
                covered[i : i + 3] = b"\1\1\1"
        return sum(covered)


def _blocked(page: Page, words: frozenset[str]) -> bool:
    found = sum(1 for w in re.findall(r"[^\W\d_]+", page.text.lower()) if w in words)
    return found >= 2 and found * 2000 >= len(page.words)


# Each rule is true for a page to reject.
RULES: dict[str, Callable[[Page], bool]] = {
    "symbols": lambda p: p.n_symbols > 0.3 * len(p.words),
    "long_words": lambda p: not 2 <= p.word_chars / len(p.words) <= 15,
    "repeated_lines": lambda p: p.n_dup_lines > 0.3 * p.n_lines,
    "capitals": lambda p: sum(map(str.isupper, p.text)) > 0.3 * p.word_chars,
}


def rules_with(blocked: frozenset[str]) -> dict[str, Callable[[Page], bool]]:
    """:data:`RULES` and the one that rejects texts with several of the words in ``blocked``."""
    return RULES | {"blocked_words": lambda page: _blocked(page, blocked)}


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    min_uses: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> frozenset[str]:
    """Words of any language that are nearly only used in toxic documents.

    ``labels`` has the document's id and ``toxic`` (1 or 0); about
    ``max_labelled`` of them, chosen by a hash of the id, are read.  A use is a
    different word before it, so copies of one text count once.  Nine uses in
    ten must be toxic, and at least ``min_uses``.  Null labels, ids and texts
    teach nothing; without labels the result is empty.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col("toxic") == 1).alias("toxic")).dropna().distinct()
    share = max_labelled / max(known.count(), 1)
    known = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(1_000_000 * share))
    # The chosen labels are few, so they go to the texts.
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).join(F.broadcast(known), "id")
    words = texts.select("toxic", F.split("text", r"[^\p{L}]+").alias("words"))
    pairs = words.select("toxic", F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))).alias("p"))
    uses = pairs.filter("p.words <> ''").select("toxic", F.col("p.words").alias("word"), F.col("p.before").alias("before")).distinct()
    toxic, clean = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    found = uses.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))
    return frozenset(r["word"] for r in found.filter((F.col("toxic") >= min_uses) & (F.col("toxic") >= 9 * F.col("clean"))).collect())


def rule_order(
    docs: DataFrame, rules: dict[str, Callable[[Page], bool]], text_col: str = "text", sample_rows: int = 2000
) -> list[str]:
    """Names of ``rules``, most rejections per second first.

    Measured on about ``sample_rows`` texts where they lie; the rules are timed
    on fresh pages, so that no rule profits from the figures of another.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rule in rules.items():
                pages = [Page(t) for t in batch["text"] if t and t.strip()]
                pages = [p for p in pages if p.words]
                start = time.perf_counter()
                rejected = sum(map(rule, pages))
                yield pd.DataFrame({"rule": [name], "cost": [time.perf_counter() - start], "rejected": [rejected]})

    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(F.col(text_col).alias("text")).sample(share, seed=1)
    measured = (
        sample.mapInPandas(measure, "rule string, cost double, rejected long")
        .groupBy("rule")
        .agg((F.sum("rejected") / (F.sum("cost") + F.lit(1e-9))).alias("gain"))
    )
    gains = {r["rule"]: r["gain"] for r in measured.collect()}
    return sorted(rules, key=lambda name: (-gains.get(name, 0.0), name))


def judge_quality(
    docs: DataFrame, blocked: frozenset[str] = BLOCKED_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its base figures, ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space.  A text fails the base
    rules with fewer than 50 words, or with over half of them in three-word
    windows that occur again in the text; null and empty texts have no words
    and fail.  ``kept`` means that no rule rejects; ``blocked`` are words in
    lower case that count against a text.  Repeated rows are judged
    each.
    """
    rules = rules_with(blocked)
    order = rule_order(docs, rules, text_col)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            page = Page(text or "")
            n, repeated = len(page.words), page.n_repeat_words
            failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
            kept = not failed and not any(rules[name](page) for name in order)
            rows.append((n, page.word_chars, page.n_symbols, page.n_dup_lines, repeated, kept))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept"])

    judged = docs.select(F.col(id_col), judge(F.col(text_col)).alias("found")).select(id_col, "found.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept",
    )
