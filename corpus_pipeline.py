"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps, with the columns of
``documents``; the last returns the packed pieces. ``run`` writes every stage as Parquet
below the session's ``spark.checkpoint.dir`` and reads it again for the next, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edi_spark.llm.decontamination import find_contamination
from edi_spark.llm.packing import pack_documents
from edi_spark.llm.queries import TOXIC, training_labels, word_tokenizer
from edi_spark.llm.repeats import remove_repeats
from edi_spark.llm.simhash import near_duplicates
from edi_spark.llm.toxicity import add_toxicity
from edi_spark.plans.materialize import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = add_toxicity(docs, training_labels(spark, folder, "toxic"), name="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those of which nothing is left go.

    A character that a cut splits goes whole. ``n_chars`` is counted again where the table has it.
    """
    columns = docs.columns
    cut = remove_repeats(docs.select("doc_id", F.struct(*columns).alias("__row"), "text"), whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("__row.text"))
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))).withColumn("__text", text)
    changed = {"text": F.col("__text"), "n_chars": F.char_length("__text").cast("long")}
    return left.select(*(changed.get(c, F.col(f"__row.`{c}`")).alias(c) for c in columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = find_contamination(docs, items).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 4,096 tokens: the pieces of each, with their token ids."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents of ``folder`` that the stages keep."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    work = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
