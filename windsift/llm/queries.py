"""Queries that run each corpus operator on a full table in a folder, replacing large outputs with digests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.llm import (
    chat,
    line_dedup,
    packing,
    piece_codec,
    quality_rules,
    sharding,
    spot_classes,
    suffix_dedup,
    warc,
)
from windsift.llm.collocations import mine_collocations
from windsift.llm.expressions import text_or_empty
from windsift.llm.jaccard_join import JaccardJoin
from windsift.llm.lexical_search import LexicalSearch
from windsift.llm.runtime import store
from windsift.storage.folder import Folder
from windsift.storage.scratch import new_scratch_path, scratch_scope

SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_quality_rules(
    spark: SparkSession, folder: str, docs: DataFrame
) -> Sequence[quality_rules.Rule]:
    """Return the default quality rules, plus a fitted abuse rule if the folder has a `labels` table."""
    if folder and Folder(spark, folder).has("labels.parquet"):
        return quality_rules.with_abuse_rule(docs, read_table(spark, folder, "labels"))
    return quality_rules.RULES


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    return piece_codec.round_trip(read_table(spark, folder)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs = read_table(spark, folder)
    return quality_rules.evaluate_quality(
        docs, load_quality_rules(spark, folder, docs)
    ).select("doc_id", *metric_cols, "base_failed", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to monolithic WARC archives, normalise the archives, and read each record back by offset."""
    normalised_path = new_scratch_path(spark, "archives")
    with scratch_scope(spark):
        monolithic_path = new_scratch_path(spark, "monolithic")
        warc.write_pages(read_table(spark, folder, "pages"), monolithic_path)
        warc.normalise(spark, monolithic_path, normalised_path)
    records = warc.read_records(warc.read_index(spark, normalised_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a 75% Jaccard similarity threshold on five-word shingles."""
    return JaccardJoin().classes(read_table(spark, folder))


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a 75% Jaccard similarity threshold on spot signatures."""
    return spot_classes.classes(read_table(spark, folder))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Build one training example per conversation participant, with token ids and loss masks."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards whose row counts differ by at most one.

    `law` records that shards are balanced by row count. The assignment therefore depends on all rows, not just the
    key, so `grown_shard` (the assignment after adding one shard) cannot be guaranteed and is left null.
    """
    content = text_or_empty().cast("binary")
    size = (F.length(content).cast("long") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    doc_metadata = store(
        read_table(spark, folder).select("doc_id", size, checksum), "sizes"
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(doc_metadata, SHARDS).select(
        *doc_metadata.columns, balance_by, "shard", "slot", grown_shard, "hops"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return each chunk's sequence id and offset."""
    chunks = packing.tokenize_and_chunk(read_table(spark, folder))
    return packing.pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and report what each document had removed and kept.

    Repeated passages of over 50 words are often shorter than 400 bytes. The last two columns cover all such passages.
    """
    docs = read_table(spark, folder).select("doc_id", "text")
    passage_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return suffix_dedup.remove_repeated_substrings(
        docs, words=suffix_dedup.PASSAGE_WORDS, keep_passages=True
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping the first occurrence, and report results per document."""
    deduplicated = line_dedup.remove_repeated_lines(read_table(spark, folder))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 matching documents per benchmark item, which are the likeliest sources of contamination."""
    return LexicalSearch().rank(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to four-word phrases that occur at least 30 times."""
    return mine_collocations(read_table(spark, folder))
