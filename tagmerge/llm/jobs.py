"""Named jobs over a folder of corpus tables, each applying one operator to a whole table.

Every job takes (spark, folder) and reads `<folder>/<table>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.llm import byte_pairs, language, licence_scan, near_duplicates, packing, page_text, passages, quality, quality_rules, toxicity, vector_search, whitening
from tagmerge.llm.vectors import fixed_point
from tagmerge.llm.words import crc_remainder

#: The result of `nearest_vectors`, stated in SQL over the same table.
NEAREST_VECTORS_SQL = (Path(__file__).parent / "nearest_vectors.sql").read_text(encoding="utf-8")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _split(docs: DataFrame, divisor: int, held: int) -> DataFrame:
    """Mark the rows that no model may learn from; a null id is always held out."""
    return docs.withColumn("held_out", F.coalesce(crc_remainder("doc_id", divisor) == held, F.lit(True)))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models of four fifths of the labelled ones."""
    docs = _split(_table(spark, folder, "documents").select("doc_id", "text", "lang"), 5, 0)
    model = language.train(docs.where("NOT held_out"))
    found = language.identify(docs.select("doc_id", "held_out", "text"), model, keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = _split(_table(spark, folder, "documents").select("doc_id", "text"), 5, 0)
    labels = _split(_table(spark, folder, "labels"), 5, 0).where("NOT held_out")
    model = toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score(docs, model, keep_text=False).select("doc_id", "held_out", "score", "predicted")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = _split(_table(spark, folder, "documents").select("doc_id", "text"), 3, 1)
    labels = _split(_table(spark, folder, "labels"), 3, 1).where("NOT held_out")
    model = quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.score(docs, model, keep_text=False).select("doc_id", "held_out", "score", "predicted")


def round_trip_byte_pairs(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes.

    `tokenizers` is the folder of vocabulary files, by default that of TOKENIZER_DIR.
    """
    codec = byte_pairs.read_codec(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return byte_pairs.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), codec)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack the tokens of every document into sequences of at most 2048."""
    tokenizer = packing.read_tokenizer(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), tokenizer)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ruled = quality_rules.apply_rules(quality_rules.add_statistics(docs), quality_rules.order_rules(docs))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept rejected_by"
    return ruled.select(*columns.split())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all vectors, by inner product, for every twentieth vector."""
    vectors = vector_search.quantised(_table(spark, folder, "embeddings"))
    return vector_search.search(vectors, vectors.where("vec_id % 20 = 0"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding, one row each.

    `deviation` is null where it does not fit a long, which takes some 30 million vectors.
    """
    vectors = fixed_point(_table(spark, folder, "embeddings").select("vec_id", "embedding"), 64, 1_000_000)
    model = whitening.fit(vectors)
    rows = whitening.transform(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    n, error, shares = (model.n, model.identity_error, (model.variances / model.total).tolist()) if model else (0, 0.0, [])
    explained = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place") + 1)
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    found = licence_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract(pages, page_text.train(pages)).select("page_id", "url", "text", "n_chars")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds."""
    docs = passages.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and the one of each group to keep."""
    return near_duplicates.find_groups(_table(spark, folder, "documents"))
