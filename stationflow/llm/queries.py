"""The operators of this package applied to whole tables, one function per query.

Every function takes a session and the folder holding the tables (``documents``,
``pages``, ``benchmark``, ``labels``, each ``<name>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import decontamination, language, licenses, mixing, neighbours, passages, simhash, toxicity, warc
from stationflow.llm.batches import limit_batches
from stationflow.llm.storage import saved
from stationflow.session import new_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of tables; the session then passes its texts in small batches."""
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix takes from each document when the sources, in order of
    their names, weigh 1, 2, 3, repeating, and none repeats more than three times."""
    docs = table(spark, tables_dir, "documents")
    size = mixing.word_count(F.col("text"))
    docs = saved(docs.select("doc_id", "source", size.alias("size"), mixing.mixing_number("doc_id").alias("number")), "mix-sizes")
    targets = mixing.source_targets(saved(mixing.cyclic_weights(docs), "mix-sources"))
    mixed = mixing.mix_sources(docs, targets)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near duplicates."""
    docs = table(spark, tables_dir, "documents")
    docs = saved(docs.select("doc_id", simhash.simhash("text").alias("fingerprint")), "simhash")
    found = simhash.near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC files and list the records read back from them."""
    folder = new_folder(spark, "warc")
    warc.write_warc(table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document's text also stands in the benchmark's items, and in which."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, table(spark, tables_dir, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def _fold(parts: int) -> Column:
    """A document's fold by the checksum of its id, to hold some back from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language, learned from three of four folds."""
    docs = table(spark, tables_dir, "documents")
    known = language.fit_languages(docs.where(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.predict_language("text", known).alias("p")).select("doc_id", "held_out", "p.*")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels of four of five folds."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels").where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere, as a digest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = passages.cut_repeated_passages(docs)
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices and texts of known licences in all documents, by the line where they start."""
    return licenses.license_lines(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_vectors(vectors, vectors.where("id % 20 = 0"))
