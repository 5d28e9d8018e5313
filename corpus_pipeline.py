"""A corpus prepared for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` with the documents that its
predecessor kept and returns a DataFrame; all but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.jobs.common import run_folder
from tablecensus.llm.mixing import mix_to_targets
from tablecensus.llm.packing import pack_documents
from tablecensus.llm.quality import quality_cascade
from tablecensus.llm.queries import LANGUAGE_TARGETS, byte_level_tokenizer
from tablecensus.llm.secret_scan import random_samples, redact_secrets, train_models
from tablecensus.llm.simhash import simhash_groups


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule.

    Each row is judged by its own text, so repeated rows and null ids change nothing;
    null and empty texts have too few words to stay.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("body_text"))
    return quality_cascade(rows, id_col="row", text_col="body_text").filter("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id (null first).

    Of repeated rows one stays.  Null and blank texts are duplicates of each other.
    """
    known = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = simhash_groups(known.select("_row", "text"), id_col="_row", words_per_shingle=4, max_bits=4)
    first = groups.filter("_row = component_id").select("_row")
    return known.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their texts blanked out; null and empty texts stay as they are."""
    clean = redact_secrets(docs, train_models(random_samples(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and those of scarce languages repeated until
    each language has its share of the tokens.  Rows with one id, null included, are
    repeated alike."""
    rates = mix_to_targets(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS, least_rate=1.0)
    copies = rates.select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")), "left")
            .withColumn("_copy", F.explode(F.expr("sequence(1L, coalesce(_copies, 1L))"))).select(docs.columns))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as the pieces of documents in them; a null or
    empty text is an end mark alone."""
    return pack_documents(docs, byte_level_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one keeps is written to a folder
    of this run and read again by the next."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for position, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{position}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
