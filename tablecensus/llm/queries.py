"""The corpus operators applied to a folder of tables, one function each.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns
one DataFrame that carries the documents' ids.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.jobs.common import run_folder
from tablecensus.llm.common import read_table, settled, spread_join
from tablecensus.llm.html_text import extract_pages
from tablecensus.llm.license_scan import scan_licenses
from tablecensus.llm.mixing import mix_to_targets
from tablecensus.llm.packing import pack_documents
from tablecensus.llm.quality import quality_cascade
from tablecensus.llm.secret_scan import KINDS, random_samples, scan_secrets, train_models
from tablecensus.llm.simhash import simhash_groups
from tablecensus.llm.token_files import read_token_files, write_token_files
from tablecensus.llm.toxicity import grade_severity, train_severity
from tablecensus.llm.url_filter import UrlRule, judge_urls
from tablecensus.llm.vector_codes import encode_vectors, train_codebooks
from tablecensus.llm.vector_search import top_inner_products

#: Wanted share of tokens per language.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}

#: Which parts of the web may be used.
URL_RULES = (UrlRule("org/", True), UrlRule("example.org/es/", False), UrlRule("example.org/en/1", False),
             UrlRule("com/fr/", True), UrlRule("com/de/", False))


def byte_level_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rate for every document, so that languages reach their target token
    shares; learned from documents whose language is recorded."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_to_targets(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per known format and the place of each."""
    docs = read_table(spark, tables_dir, "documents")
    found = scan_secrets(docs, train_models(random_samples(docs)))

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens: where each piece lies."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), byte_level_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles,
    at most four differing bits."""
    return simhash_groups(read_table(spark, tables_dir, "documents"), words_per_shingle=4, max_bits=4)


def token_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids written to token files, read back and summed up."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, byte_level_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_cascade(
        read_table(spark, tables_dir, "documents"),
        report=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "kept", "failed_rule")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document: where they are and which licences they name."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    exact = F.filter("notices", lambda n: n["exact"])

    def labels(notices: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.withColumn("exact", exact).select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.transform("exact", lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform("exact", lambda n: n["first_word"])).alias("last_word"),
        labels("exact").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of abusive language in every document, from 0 (none) to 2."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = train_severity(docs, labels, n_grades=3, grade_col="toxic")
    return grade_severity(docs, model).withColumn("toxic", F.col("grade") > 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used, by written rules or by what its host links to."""
    judged = judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", F.when(F.col("allow"), "allow").otherwise("block").alias("verdict"),
                         "trust", "distrust")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for every vector, with what the codes lose per vector and per label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    coded = settled(encode_vectors(vectors, codebooks, keep=("label",)))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return spread_join(coded, by_label, "label", spread_by="vec_id").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
