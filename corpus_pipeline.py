"""A corpus pipeline: raw documents in, a deduplicated and mixed training set out.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept, and the folder of tables, and returns a DataFrame; ``run``
writes each result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontamination, language, mixing, passages, simhash
from stationflow.llm.batches import limit_batches
from stationflow.llm.queries import table
from stationflow.llm.storage import saved


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def _with_any_columns(stage: Stage) -> Stage:
    """Put columns that stages don't know out of their way, whatever their names, and back."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        limit_batches(spark)
        others = [name for name in docs.columns if name not in _KNOWN]
        if not others:
            return stage(spark, docs, tables_dir)
        known = [name for name in docs.columns if name in _KNOWN]
        packed = docs.select(*known, F.struct(*(F.col(f"`{name}`") for name in others)).alias("_others"))
        done = stage(spark, packed, tables_dir)
        added = [name for name in done.columns if name not in packed.columns and name not in others]
        back = [F.col(name) if name in known else F.col("_others")[name].alias(name) for name in docs.columns]
        return done.select(*back, *added)

    return apart


@_with_any_columns
def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letter in it, or no n-grams of any language."""
    known = language.fit_languages(docs)
    return docs.where(language.in_known_language("text", known))


@_with_any_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


@_with_any_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of all texts; drop what is then empty.

    A character of which a part is cut goes as a whole.
    """
    cut = passages.cut_repeated_passages(docs, as_text=True).where("cut.n_removed = 0 or cut.kept != ''")
    changed = F.col("cut.n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, F.col("cut.kept")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


@_with_any_columns
def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_items(docs, table(spark, tables_dir, "benchmark"))
    return found.where("found.n_hit = 0").drop("found")


@_with_any_columns
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    A document appears once per ``copy``, numbered from 1.
    """
    sized = docs.withColumns({"size": mixing.word_count(F.col("text")), "number": mixing.mixing_number("doc_id")})
    sources = saved(mixing.cyclic_weights(sized.select("source", "size")), "mix-sources")
    mixed = mixing.mix_sources(sized, mixing.source_targets(sources)).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
