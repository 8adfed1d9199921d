"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns the mix.  Other
columns stay as they are, whatever their names, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import decontamination, language_id, line_dedup, mixing, near_duplicates
from ratinglab.llm.storage import materialize, spread


# The wanted languages, and the share of a document that must be in one of them.
LANGUAGES = ("en", "de", "fr", "es")
MIN_SHARE = 0.5


def new_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a key of their own each, since ids can be null or repeated, and the key's name."""
    key = new_name(docs, "row_key")
    return materialize(docs.withColumn(key, F.monotonically_increasing_id())), key


def keep_wanted_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are mostly in one of ``LANGUAGES``; null and empty texts and those without letters go."""
    predict = language_id.language_of(spark, language_id.train(docs))
    found = new_name(docs, "language")
    wanted = F.col(f"{found}.lang_pred").isin(*LANGUAGES) & (F.col(f"{found}.score") >= MIN_SHARE)
    return docs.withColumn(found, predict("text")).filter(wanted).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that ten or more documents share stay in the first of them only; a null text becomes an empty one."""
    own = [c for c in docs.columns if c in ("n_lines", "n_dropped")]
    names = {c: new_name(docs, f"{c}_of_table") for c in own}
    cleaned = line_dedup.drop_shared_lines(docs.withColumnsRenamed(names), keep_first=True)
    cleaned = cleaned.drop("n_lines", "n_dropped").withColumnsRenamed({new: old for old, new in names.items()})
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the smallest id, null after all others, and only one row of it.

    Documents without a word are copies of each other; null texts all stay.
    """
    keyed, key = with_row_key(docs)
    classes = near_duplicates.classify(keyed, id_col=key).select(key, "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = classes.join(spread(keyed.select(key, "doc_id")), key).groupBy("class_id").agg(F.min(order).alias("first"))
    return keyed.join(spread(first.select(f"first.{key}")), key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items; null and empty texts stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    keyed, key = with_row_key(docs)
    leaks = materialize(decontamination.find_leaks(keyed, benchmark, id_col=key).select(key).distinct())
    return keyed.join(leaks, key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes; null and empty texts have none."""
    return mixing.mix(docs)


STAGES = [
    ("language_id", keep_wanted_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
