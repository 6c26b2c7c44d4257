"""Corpus jobs over the tables documents, labels, benchmark and pages, one function of
(spark, tables_dir) each. Every job covers its whole table."""
from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import alignment, byte_pieces, decontaminate, language, main_text, near_duplicates, pair_merge, ranked_search, repetition, token_files, toxicity, url_rules
from tallyhouse.session import new_work_dir

#: Sites and sections that are allowed or blocked by hand.
URL_LIST = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
TOXIC_SCORE = 0.7


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_on(docs.where(_fold(5) != 0))
    found = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), language.identify_languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", F.size("found.spans").alias("n_spans"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as packed token ids and reads them back, with a checksum of each."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share found."""
    return decontaminate.find_contained(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_LIST).select("page_id", "host", "path", "rule", "verdict", "rule_tokens")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = _table(spark, tables_dir, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def fit_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Learns from a bounded sample of the labelled documents outside fold 1 of 3."""
    labels = _table(spark, tables_dir, "labels").where(_fold(3) != 1)
    return toxicity.fit(toxicity.labelled_sample(_table(spark, tables_dir, "documents"), labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is held out from learning."""
    score = toxicity.toxicity_score(F.col("text"), fit_toxicity(spark, tables_dir))
    scored = _table(spark, tables_dir, "documents").select("doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the repetition rules for every document."""
    found = _table(spark, tables_dir, "documents").select("doc_id", repetition.repetition_rules(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with 85 % or more of their four-word shingles in common."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), size=4, percent=85)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document; digests of the ids and of the decoded text."""
    path = tokenizer_file()
    ids = _table(spark, tables_dir, "documents").select("doc_id", pair_merge.encode(F.col("text"), path).alias("ids"))
    texts = ids.select("doc_id", "ids", pair_merge.decode(F.col("ids"), path).alias("decoded"))
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_level_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document byte by byte; digests of the ids and of the decoded bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = _table(spark, tables_dir, "documents").select("doc_id", byte_pieces.encode(F.col("text"), path).alias("ids"))
    texts = ids.select("doc_id", "ids", byte_pieces.decode(F.col("ids"), path).alias("decoded"))
    return texts.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that resemble each benchmark item most by their terms."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are."""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(F.col("text"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = _table(spark, tables_dir, "documents").select("doc_id", found.alias("x"))
    digest = F.when(F.col("x.groups") == "", "").otherwise(F.sha2("x.groups", 256)).alias("groups_sha256")
    counted = alignment.count_links(aligned.select(
        "doc_id", "x.n_a", "x.n_b", "x.n_groups", "x.n_links", digest, "x.pairs", "x.times", "x.part"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
