"""Removal of lines that many documents share, with an index of line hashes.

The index consists of runs: tables of line hashes, sorted, with the number of
documents that hold each line and the first of them.  A new batch of documents
is counted and merge-anti-joined with the runs: lines that a run already shows
to be shared need no more counting and drop out.  The rest is added as a run of
level 0.  When a level holds ``fanout`` runs they are merged into one run of the
next level, so a hash is rewritten only as often as there are levels.

The index is stored and can be opened again for the next delivery.  Only
DataFrame functions are used.  A line is held as 96 bits of two hashes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm.storage import materialize
from ratinglab.plans.workspace import checkpoint_root
from ratinglab.streaming.tables import PartTable

SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() is faster and the same for ASCII lines.
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def document_key() -> Column:
    """Tells documents apart: by id, and by text where ids are null or repeated."""
    return F.xxhash64(F.struct("id", "text")).alias("doc")


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id``, ``doc``, line number ``pos`` from 0 and hashes ``h1``, ``h2`` of each line with a key of ``min_chars`` or more."""
    lines = docs.select("id", document_key(), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keyed = lines.select("id", "doc", "pos", line_key(F.col("line")).alias("key")).filter(F.char_length("key") >= min_chars)
    return keyed.select("id", "doc", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))


class LineIndex:
    """Levelled runs of line hashes over all batches added so far, stored in ``folder``.

    All settings but ``fanout`` must stay the same for a folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_docs: int = 10, min_chars: int = 1, fanout: int = 4, id_type: str = "long"
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.min_docs, self.min_chars, self.fanout = min_docs, min_chars, fanout
        # A part is a run, named by its level and number.
        schema = f"h1 long, h2 int, n long, first struct<run: int, no_id: boolean, id: {id_type}, doc: long>"
        self.runs = PartTable(spark, folder, schema, part="run", order=("h1", "h2"))

    def add(self, docs: DataFrame) -> None:
        """Add the lines of ``docs`` (``id``, ``text``), none of which may have been added before."""
        runs = sorted(self.runs.parts())
        number = max((int(name.split("-")[1]) for name in runs), default=-1) + 1
        once = hashed_lines(docs, self.min_chars).groupBy("h1", "h2", "id", "doc").agg(F.lit(1).alias("one"))
        first = F.min(F.struct(F.lit(number).alias("run"), F.col("id").isNull().alias("no_id"), "id", "doc")).alias("first")
        new = once.groupBy("h1", "h2").agg(F.count("*").alias("n"), first)
        for name in runs:
            shared = self.runs.read([name]).filter(F.col("n") >= self.min_docs)
            new = new.join(shared.select("h1", "h2").hint("merge"), ["h1", "h2"], "left_anti")
        self._put(0, number, new, [])

    def _put(self, level: int, number: int, run: DataFrame, merged: list[str]) -> None:
        """Store a run in place of those that were merged into it; merge its level if that is full."""
        name = f"{level}-{number}"
        self.runs.replace(run.withColumn("run", F.lit(name)), [name, *merged])
        full = [other for other in self.runs.parts() if other.startswith(f"{level}-")]
        if len(full) >= self.fanout:
            self._put(level + 1, number, self._sum(self.runs.read(full)), full)

    @staticmethod
    def _sum(runs: DataFrame) -> DataFrame:
        return runs.groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.min("first").alias("first"))

    def shared(self) -> DataFrame:
        """``h1`` and ``h2`` of the lines in ``min_docs`` documents or more, and ``first``, the document of the first batch with it that has the smallest id."""
        found = self._sum(self.runs.read()).filter(F.col("n") >= self.min_docs)
        return found.select("h1", "h2", F.col("first.doc").alias("first"))


def drop_lines(
    docs: DataFrame, index: LineIndex, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines that ``index`` shows to be shared; see :func:`drop_shared_lines`."""
    whole = F.coalesce(F.col(text_col), F.lit(""))
    shared = materialize(index.shared())
    found = hashed_lines(docs.select(F.col(id_col).alias("id"), whole.alias("text")), index.min_chars).join(shared, ["h1", "h2"])
    if keep_first:
        found = found.filter("doc != first")
    hits = found.groupBy("doc").agg(F.collect_set("pos").alias("hits"))

    key = F.xxhash64(F.struct(F.col(f"d.{id_col}").alias("id"), F.coalesce(f"d.{text_col}", F.lit("")).alias("text")))
    joined = docs.alias("d").join(hits.alias("h"), key == F.col("h.doc"), "left")
    whole = F.coalesce(F.col(f"d.{text_col}"), F.lit(""))
    # The outer transform names the split lines, so that they are split once.
    rest = F.transform(
        F.array(F.split(whole, "\n")),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("h.hits")), lambda i: F.get(lines, i)
            ),
            "\n",
        ),
    )
    cleaned = F.when(F.col("h.hits").isNull(), whole).otherwise(F.element_at(rest, 1))
    new = {"n_lines", "n_dropped"}
    columns = [
        cleaned.alias(c) if c == text_col else F.col(f"d.`{c}`").alias(c) for c in docs.columns if c not in new
    ]
    n_lines = F.char_length(whole) - F.char_length(F.translate(whole, "\n", "")) + 1
    n_dropped = F.coalesce(F.size("h.hits"), F.lit(0))
    return joined.select(*columns, n_lines.cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))


def drop_shared_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    batches: int = 2,
    fanout: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with cleaned texts, ``n_lines`` (before) and ``n_dropped``.

    A line whose key has ``min_chars`` or more code points and occurs in
    ``min_docs`` documents or more is dropped wherever it occurs; with
    ``keep_first`` the document with the smallest id keeps it; all documents
    are one batch then.  The other lines stay in order.
    Texts are read whole, whatever their length.  Null and empty texts are one
    empty line, and become an empty text.  Rows that share both id and text
    are one document; null ids are like others.  An empty table gives an empty
    result.  Columns named ``n_lines`` and ``n_dropped`` are replaced.

    To clean one delivery after another, keep a :class:`LineIndex`, add each
    delivery to it and pass both to :func:`drop_lines`.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    index = LineIndex(spark, f"{checkpoint_root(spark)}/lines/{uuid.uuid4().hex}", min_docs, min_chars, fanout, texts.schema["id"].dataType.simpleString())
    batches = 1 if keep_first else batches
    for batch in range(batches):
        index.add(texts.filter(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
    return drop_lines(docs, index, keep_first, id_col, text_col)
