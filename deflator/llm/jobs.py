"""Whole-table jobs ``job(spark, tables_dir) -> DataFrame`` of the operators in this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deflator.llm import (
    byte_pairs,
    license_scan,
    mixing,
    near_passages,
    nearest,
    page_text,
    perplexity,
    repeated_passages,
    shingle_links,
    toxicity,
    vector_copies,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed to their target weights."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded bytes, of every document."""
    return byte_pairs.token_digests(_table(spark, tables_dir, "documents"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return shingle_links.similar_components(_table(spark, tables_dir, "documents"))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for evaluation only."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    documents = _table(spark, tables_dir, "documents")
    grammar = toxicity.fit(documents, _table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    scored = toxicity.toxicity(documents, grammar, "doc_id")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.main_texts(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.nearest(vectors, F.col("id") % 50 == 0)


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every later copy of a passage of 50 words or more, with the document that keeps it."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near duplicates and component of every embedding."""
    return vector_copies.near_copies(_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether it
    is low enough to keep the document."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    return perplexity.judge(_table(spark, tables_dir, "documents"), trusted)


def find_near_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of near-duplicate passages of different documents, or of one document."""
    return near_passages.near_passages(_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of basic license phrases, all license labels and the surest match of every document."""
    found = license_scan.license_notices(_table(spark, tables_dir, "documents"))
    basic = F.filter("notices", lambda n: n["basic"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(basic).cast("long").alias("n_base"),
        F.array_min(F.transform(basic, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(basic, lambda n: n["first_word"])).alias("last_word"),
        labels(basic).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))
