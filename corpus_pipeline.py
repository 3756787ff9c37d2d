"""Build packed training sequences from raw documents: quality filtering, near-duplicate and passage removal, packing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`. All but the last preserve the input columns,
regardless of their names. Null ids are supported, long texts are not truncated, and empty input yields empty output.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift import build_session
from windsift.llm import packing, quality_rules, suffix_dedup
from windsift.llm.jaccard_join import JaccardJoin
from windsift.llm.queries import read_table, load_quality_rules
from windsift.llm.runtime import store_result


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules. Null and empty texts are dropped; duplicate rows are all kept or all dropped."""
    return quality_rules.filter_by_quality(
        docs, load_quality_rules(spark, sf_dir, docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Texts without words never match."""
    return JaccardJoin().keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and update `n_chars` accordingly.

    A passage qualifies if it has over 50 words or at least 400 bytes. Documents that lose all their words, such as
    long duplicate rows, are dropped. Documents with nothing removed, including null and empty texts, are unchanged.
    """
    other_columns = F.struct(*[f"`{name}`" for name in docs.columns if name != "text"])
    nested_df = docs.select("doc_id", "text", other_columns.alias("rest"))
    deduped_df = suffix_dedup.remove_repeated_substrings(
        nested_df, whole_characters=True, words=suffix_dedup.PASSAGE_WORDS
    )
    is_modified = F.col("n_removed") > 0
    deduped_text = F.col("kept").cast("string")
    deduped_df = deduped_df.filter(~is_modified | deduped_text.rlike(r"\S"))
    columns = {name: F.col("rest")[name] for name in docs.columns}
    columns["text"] = F.when(is_modified, deduped_text).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length(deduped_text)).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*[column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token `ids` and assign every chunk a position in a sequence.

    `packing.assemble_sequences` concatenates and pads the chunks. A null or empty text yields only the end token.
    """
    return packing.pack(packing.tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    packing.assemble_sequences(run(build_session(), sys.argv[1])).write.parquet(
        sys.argv[2]
    )
