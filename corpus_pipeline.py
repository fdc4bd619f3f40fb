"""A pipeline from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where `folder` holds the tables that belong to the
documents, and returns what is left of them. All stages but the last return the columns of
`docs`. Stages may be run one by one; `run` applies all of them to `<folder>/documents.parquet`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.llm import language, near_duplicates, packing, passages, toxicity
from tagmerge.workspace import new_run_dir


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage on documents whose other columns cannot clash with those that the stage adds."""
    own = [c if c in ("doc_id", "text") else f"own_{n}" for n, c in enumerate(docs.columns)]
    return stage(docs.toDF(*own)).select(*own).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the classifier finds toxic.

    A null text is judged as an empty one. Without any label every document stays.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    if labels.where("label IS NOT NULL").isEmpty():
        return docs
    model = toxicity.train(docs, labels)
    return _apart(docs, lambda rows: toxicity.score(rows, model).where("predicted = 0"))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that are in none of the languages labelled in the corpus.

    Those include null texts and texts without a letter. Without any label every document stays.
    """
    model = language.train(docs)
    return _apart(docs, lambda rows: language.identify(rows, model).where("NOT rejected")) if model.languages else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without words, null texts included, are duplicates of nothing.
    """
    return _apart(docs, near_duplicates.drop_duplicates)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id also holds.

    `n_chars`, if there is such a column, is counted anew. A null text becomes an empty one.
    """
    cut = _apart(docs, lambda rows: passages.remove_repeats(rows, own_spacing=True))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces, ids included, in training sequences.

    A null text is an empty one, of which only the separator remains.
    """
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, tokenizer, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages; each one's result is written to the shared folder and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
