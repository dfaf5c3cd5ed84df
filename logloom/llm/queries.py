"""The operators applied to whole tables: each query takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (
    collocations,
    decontaminate,
    importance,
    jaccard_join,
    language,
    packing,
    pseudo_likelihood,
    quality,
    topk,
    toxicity,
    warc,
)
from logloom.session import work_dir
from logloom.sources.tables import read_table


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word n-gram sets are at least 90 % alike."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), size=3, percent=90)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edits."""
    return decontaminate.leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _fold(count: int) -> Column:
    """Documents are dealt into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    codes = language.learn(docs.where(_fold(5) != 0))
    found = language.identify(docs, codes)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    machine = quality.learn(docs, read_table(spark, data_dir, "labels").where(_fold(5) != 0))
    return _predicted(quality.rate(docs, machine), _fold(5) == 0)


def _predicted(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn(docs, read_table(spark, data_dir, "labels").where(_fold(4) != 2))
    return _predicted(toxicity.rate(docs, lexicon), _fold(4) == 2)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives without repeated payloads, and read back from there."""
    path = work_dir(spark, "archives")
    warc.write_archives(warc.resolve_revisits(read_table(spark, data_dir, "pages")), path)
    return warc.archived_pages(spark, path)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document under a model trained on all of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudo_likelihood.score(docs, pseudo_likelihood.learn(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product of whole numbers, of every fiftieth embedding."""
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    found = topk.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.withColumn("score", F.col("score").cast("bigint"))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
