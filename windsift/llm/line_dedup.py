"""Incremental line-level deduplication across documents, using only built-in Spark functions.

Previously seen lines are stored as LSM-style *runs*: identically bucketed tables of 128-bit hashes, sorted within each
bucket. Each batch deduplicates its lines by hash and anti-joins them against every run. These sort-merge joins use the
runs' existing layout, so only the batch is shuffled. The remaining hashes are new and are written as a level-0 run.
When a level reaches `fanout` runs, they are compacted into one run at the next level. Read and write amplification
therefore grow only logarithmically with the number of batches.
"""

import json
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsift.llm.expressions import (
    let,
    row_key,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from windsift.llm.runtime import (
    join_skewed_lookup,
    read_bucketed,
    store,
    store_result,
    task_count,
    write_bucketed,
)
from windsift.operators.joins import shuffle_partitions
from windsift.storage.folder import Folder, ManagedFolder
from windsift.storage.scratch import new_scratch_path

MIN_CHARS = 10
FANOUT = 3
BATCHES = 4

_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high bigint, low bigint, owner bigint"
_TEXT_BYTES_PER_BUCKET = 1 << 30


@dataclass(frozen=True)
class Manifest:
    """Snapshot of an index after `batches` batches: its immutable settings and its run names, from level 0 up."""

    min_chars: int
    buckets: int
    batches: int = 0
    levels: list[list[str]] = field(default_factory=list)

    @property
    def runs(self) -> list[str]:
        """All run names, oldest first, since the oldest run contains the most frequent lines."""
        return [name for level in reversed(self.levels) for name in level]


class LineIndex:
    """Persistent index of the lines in a growing corpus, reusable across jobs. Concurrent writers are not supported.

    The bucket count is fixed at creation to `buckets`, which defaults to the session's shuffle partitions. It limits
    the parallelism of the index, but not its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_chars: int = MIN_CHARS,
        fanout: int = FANOUT,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("Compacting takes at least two runs")
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.fanout = fanout
        self._empty = Manifest(min_chars, buckets or shuffle_partitions(spark))
        if (stored_min_chars := self.manifest().min_chars) != min_chars:
            raise ValueError(
                f"{folder} holds the lines of at least {stored_min_chars} characters, not {min_chars}"
            )

    def add(self, docs: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Index a batch and return it deduplicated as in `remove_repeated_lines`, and against earlier batches too.

        Batch ids start at 0, as in Structured Streaming, and `batch_id` defaults to the next one. A batch is committed
        once its manifest is published. Replaying it with the same id is idempotent: it returns the same rows and leaves
        the index unchanged, so a job that fails before saving its output can be retried.
        """
        removals = store_result(
            self.spark,
            lambda: self.admit(hash_lines(docs, self._empty.min_chars), batch_id),
            "losses",
        )
        return _drop_lines(docs, removals)

    def admit(self, hashed: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Index `hash_lines` output and return the `dropped` line positions of each `row` with any, or `copies` > 1."""
        base_manifest = self.manifest(batch_id)
        lines = hashed.select("row", "copies", F.inline("lines"))
        new_run = self._write(
            self.unseen(
                lines.groupBy(*_HASH_COLUMNS).agg(F.min("row.doc_id").alias("owner")),
                base_manifest,
            ),
            base_manifest,
        )
        if base_manifest == self.manifest():
            new_manifest = replace(
                base_manifest,
                batches=base_manifest.batches + 1,
                levels=self._compacted(base_manifest, new_run),
            )
            self.folder.publish_text(
                _manifest_name(new_manifest.batches), json.dumps(asdict(new_manifest))
            )

        # Include the document id in the join key to avoid skew from lines that occur in most documents.
        first_occurrences = self._read(new_run, base_manifest).select(
            *_HASH_COLUMNS, F.struct(F.col("owner").alias("doc_id")).alias("holder")
        )
        occurrences = lines.withColumn("holder", F.struct("row.doc_id"))
        dropped = occurrences.join(
            first_occurrences.hint("merge"), first_occurrences.columns, "left_anti"
        )
        affected_rows = dropped.unionByName(
            hashed.filter("copies > 1").drop("lines"), allowMissingColumns=True
        )
        return affected_rows.groupBy("row", "copies").agg(
            F.collect_list("place").alias("dropped")
        )

    def unseen(self, hashes: DataFrame, manifest: Manifest) -> DataFrame:
        """Return the rows whose hash (`high`, `low`) is not in any of the manifest's runs."""
        runs = [self._read(name, manifest).hint("merge") for name in manifest.runs]
        partitioned = hashes.repartition(manifest.buckets, *_HASH_COLUMNS)
        return reduce(
            lambda df, run: df.join(run, _HASH_COLUMNS, "left_anti"), runs, partitioned
        )

    def manifest(self, batches: int | None = None) -> Manifest:
        """Return the latest manifest, or the manifest as of the given number of batches."""
        if batches is None:
            batches = int(
                (self.folder.last_match("manifests/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        if batches and not self.folder.has(_manifest_name(batches)):
            raise ValueError(
                f"{self.folder.path} lacks the batch before number {batches}"
            )
        return (
            Manifest(**json.loads(self.folder.read_text(_manifest_name(batches))))
            if batches
            else self._empty
        )

    def superseded(self) -> list[str]:
        """Return the run paths that are safe to expire: neither the next batch nor a replay of the last reads them."""
        latest = self.manifest()
        live_runs = {*latest.runs, *self.manifest(max(latest.batches - 1, 0)).runs}
        return [
            self._path(name)
            for name in self.folder.names("runs")
            if name not in live_runs
        ]

    def _compacted(self, manifest: Manifest, new_run: str) -> list[list[str]]:
        levels, promoted = [], [new_run]
        for level in manifest.levels:
            runs = level + promoted
            if len(runs) < self.fanout:
                levels, promoted = [*levels, runs], []
            else:
                # Read as plain Parquet, since a union of bucketed scans would write one file per run and bucket.
                merged = self.spark.read.schema(_RUN_SCHEMA).parquet(
                    *map(self._path, runs)
                )
                levels = [*levels, []]
                promoted = [self._write(merged, manifest)]
        return [*levels, promoted] if promoted else levels

    def _write(self, hashes: DataFrame, manifest: Manifest) -> str:
        run = ManagedFolder(self.spark, f"{self.folder.path}/runs")
        write_bucketed(hashes, run.path, _HASH_COLUMNS, manifest.buckets)
        return run.name

    def _read(self, name: str, manifest: Manifest) -> DataFrame:
        return read_bucketed(
            self.spark, self._path(name), _RUN_SCHEMA, _HASH_COLUMNS, manifest.buckets
        )

    def _path(self, name: str) -> str:
        return f"{self.folder.path}/runs/{name}"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Deduplicate lines of `text` across documents, keeping all occurrences in the one with the lowest `doc_id`.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing A-Z, and normalized
    lines shorter than `min_chars` characters are always kept. Each row is returned with `n_lines`, `n_dropped` and the
    remaining text in `kept`, replacing any existing columns with those names.

    A null or empty text is one empty line, and long texts are not truncated. Rows with the same id, such as duplicate
    rows, are treated as one document, and rows with null ids as one that sorts last. Empty input produces empty output.

    Documents are processed through a temporary `LineIndex` in `batches` ascending id ranges, which bounds the size of
    each shuffle without affecting the result. The texts are read twice regardless of the number of batches.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch")
    spark = docs.sparkSession
    doc_id = F.col("row.doc_id")
    buckets = task_count(docs, _TEXT_BYTES_PER_BUCKET)

    def compute_removals() -> DataFrame:
        hashed = hash_lines(docs, min_chars)
        index = LineIndex(
            spark, new_scratch_path(spark, "lines"), min_chars, fanout, buckets
        )
        range_starts = hashed.agg(
            F.percentile_approx(doc_id, [i / batches for i in range(batches)])
        ).first()[0]
        start_conditions = [
            doc_id.isNull() | (doc_id >= start)
            for start in sorted(set(range_starts or ()))[1:]
        ]
        ranges = pairwise([F.lit(True), *start_conditions, F.lit(False)])
        return reduce(
            DataFrame.union,
            [
                store(index.admit(hashed.filter(from_start & ~past_end)), "losses")
                for from_start, past_end in ranges
            ],
        )

    return _drop_lines(docs, store_result(spark, compute_removals, "losses"))


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Materialize each distinct `row`, its `copies`, and the position and hash of its `lines` of `min_chars` or more."""

    def hash_line(line: Column, position: Column) -> Column:
        hash_parts = [
            F.xxhash64(F.lit(name), line).alias(name) for name in _HASH_COLUMNS
        ]
        return F.when(
            F.length(F.left(line, F.lit(min_chars))) >= min_chars,
            F.struct(position.alias("place"), *hash_parts),
        )

    normalized_lines = F.transform(
        _split_lines(), lambda line: F.btrim(_lower_ascii(line), F.lit(whitespace))
    )
    hashed = docs.select(
        row_key().alias("row"),
        F.array_compact(F.transform(normalized_lines, hash_line)).alias("lines"),
    )
    return store(
        hashed.groupBy("row", "lines").agg(F.count("*").alias("copies")), "hashed"
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster but also changes non-ASCII letters, so it is limited to ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _drop_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    key_col, copies_col, positions_col = (
        unique_column_name(docs, name) for name in ("_key", "_copies", "_places")
    )
    keyed = docs.withColumn(key_col, row_key())
    joined = join_skewed_lookup(
        keyed,
        removals.toDF(key_col, copies_col, positions_col),
        key_col,
        "left",
        spread=key_col,
        counted=copies_col,
        merge=True,
    )
    dropped_positions = F.coalesce(positions_col, F.array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped_positions).cast("long").alias("n_dropped"),
            F.array_join(
                F.transform(kept_positions, lambda position: lines[position]), "\n"
            ).alias("kept"),
        )

    return expand_struct(joined, let(_split_lines(), build_result)).drop(
        key_col, copies_col, positions_col
    )


def _manifest_name(batches: int) -> str:
    return f"manifests/{batches:010d}.json"
