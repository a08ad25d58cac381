"""Ready-made corpus jobs: each takes (spark, folder) and reads ``<folder>/<table>.parquet`` whole."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edi_spark.llm.decontamination import find_contamination
from edi_spark.llm.packing import pack_documents
from edi_spark.llm.quality import add_quality
from edi_spark.llm.repeated_windows import remove_repeated_windows
from edi_spark.llm.repeats import remove_repeats
from edi_spark.llm.sharding import assign_shards
from edi_spark.llm.simhash import near_duplicates
from edi_spark.llm.snapshots import format_conversations
from edi_spark.llm.toxicity import add_toxicity
from edi_spark.llm.vector_search import top_k
from edi_spark.llm.warc import read_warc, write_warc
from edi_spark.plans.materialize import checkpoint_root

SHARDS = 40
#: Scores from which a text counts as toxic, and as good.
TOXIC, GOOD = 0.5, 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """Documents whose labels are kept for evaluation: a fifth, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The labels that models may learn from."""
    return _table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col(name).alias("label"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the documents to evaluate it on marked."""
    scored = add_toxicity(_table(spark, folder, "documents"), training_labels(spark, folder, "toxic"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the documents to evaluate it on marked."""
    scored = add_quality(_table(spark, folder, "documents"), training_labels(spark, folder, "quality"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id in its group of near duplicates."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a passage of a benchmark item, and which items these are."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the word windows that occur more than once."""
    cut = remove_repeated_windows(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no other continues, as one text."""
    return format_conversations(_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a web archive written from all pages, as read back from its files."""
    archive = f"{checkpoint_root(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    write_warc(_table(spark, folder, "pages"), archive)
    return read_warc(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document, in shards of nearly equal size."""
    placed = assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
