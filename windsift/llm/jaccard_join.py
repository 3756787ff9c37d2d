"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Documents with identical shingle sets are deduplicated. Sets with too many unique shingles to match are pruned.
2. Each remaining set is assigned to a block (`home`), keyed by the set that is most often the lowest-id set containing
   its shingles. Near-duplicates usually share a block. Each block is partitioned into *tiles* of bounded size.
3. Two sets can only match if they share one of their rarest shingles (the prefix filter), which determines the tile
   pairs to compare. Block assignment therefore affects performance but never the result.
4. Each tile is packed once (see `tiles`) and replicated to its tile pairs. A task builds the signature trees of two
   tiles and traverses them together (see `signature_tree`).

A block that needs more than one tile is first split by comparing each set with the block's most representative set,
its `hub`. Sets that match the hub are already connected, so a large cluster of near-duplicates needs no pairwise
comparisons. The rest are tiled by their rarest shingle and still compared with every tile that could contain a match.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from windsift.llm import batches, shingles, tiles
from windsift.llm.expressions import let, row_key, text_or_empty
from windsift.llm.runtime import (
    join_skewed_lookup,
    split_by_bloom_filter,
    store,
    store_result,
)
from windsift.operators.graph import connected_components
from windsift.operators.joins import join_dimension, shuffle_partitions

# The kinds of group that a block is split into. A block that fits in one tile only uses _WHOLE.
_WHOLE, _AT_HUB, _CORE, _FRINGE = _KINDS = range(4)
_GROUPS_PER_LANE = 64
_COPIES_PER_CHUNK = 1 << 16
_PACKED_SCHEMA = from_arrow_schema(tiles.PACKED_SCHEMA)
_CLASS_COLUMNS = ("doc_id", "n_shingles", "component_id")


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text of fewer than `width` words has one shingle.
    A null, empty or blank text has no shingles and matches nothing. Long texts are not truncated and need about
    20 times their size in task memory. Duplicate rows are treated like any other duplicates, and ids may be null or
    non-unique. Other columns are ignored, regardless of their names. Empty input produces empty output.

    Attributes:
        width: number of words per shingle.
        percent: similarity threshold; two sets match if `100 * intersection >= percent * union`.
        tile_sets, tile_shingles: approximate number of sets and shingles per tile. These do not affect results.
    """

    width: int = 5
    percent: int = 75
    tile_sets: int = 256
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.width < 1
            or not 2 <= self.tile_sets <= self.tile_shingles
        ):
            raise ValueError(f"Impossible parameters: {self}")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

        `component_id` is null only if every document in the component has a null id.
        """
        return (
            _explode_copies(self._classes(docs))
            .select("row.doc_id", "size", "head.doc_id")
            .toDF(*_CLASS_COLUMNS)
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the lowest id (nulls last) in each component. Duplicate rows are reduced to one."""
        duplicates = (
            self._classes(docs)
            .selectExpr("row", "copies", "row = head AS heads")
            .where("copies > 1 OR NOT heads")
        )
        doc_struct = F.struct(*[f"`{name}`" for name in docs.columns])
        candidates, unique_docs = split_by_bloom_filter(
            docs.select(row_key().alias("row"), doc_struct.alias("doc")),
            duplicates,
            "row",
        )
        flagged = join_skewed_lookup(
            candidates,
            duplicates,
            "row",
            "left",
            spread="row",
            counted="copies",
            merge=True,
        )
        deduplicated = (
            flagged.where("heads IS NULL").select("row", "doc").union(unique_docs)
        )
        if not duplicates.where("heads").isEmpty():
            deduplicated = deduplicated.union(
                flagged.where("heads")
                .groupBy("row")
                .agg(F.min_by("doc", F.col("doc").cast("string")))
            )
        return deduplicated.select("doc.*")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets (`left_id`, `right_id`) and a (`doc_id`, `representative_id`) map.

        Each shingle set is represented by the lowest id among its documents. Unlike `classes`, the output is
        quadratic in the number of distinct near-duplicates of a text.
        """
        members, sets, unique_counts = self._distinct_sets(docs)
        edges = self._links(docs, sets, unique_counts, spanning=False)
        for side in ("a", "b"):
            edges = edges.join(
                sets.select(
                    F.col("set_id").alias(side),
                    F.col("first.doc_id").alias(f"{side}_id"),
                ),
                side,
            )
        sorted_ids = F.array_sort(F.array("a_id", "b_id"))
        representative = F.coalesce("first", "row")["doc_id"].alias("representative_id")
        members = join_skewed_lookup(
            members, sets.select("digest", "first"), "digest", "left", spread="row"
        )
        membership = _explode_copies(members).select("row.doc_id", representative)
        return (
            edges.select(
                sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
            ),
            membership,
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return each distinct `row` with its `copies`, set `size` and component representative (`head`)."""

        def compute_components() -> DataFrame:
            members, sets, unique_counts = self._distinct_sets(docs)
            roots = connected_components(
                self._links(docs, sets, unique_counts, spanning=True)
            )
            with_roots = sets.join(
                roots.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
            with_roots = store(
                with_roots.select(
                    "digest", "first", F.coalesce("root", "set_id").alias("root")
                ),
                "rooted",
            )
            representatives = with_roots.groupBy("root").agg(
                F.min("first").alias("head"), F.count("*").alias("sets")
            )
            labeled_sets = join_skewed_lookup(
                with_roots, representatives, "root", spread="digest", counted="sets"
            )
            joined = join_skewed_lookup(
                members,
                labeled_sets.select("digest", "head"),
                "digest",
                "left",
                spread="row",
            )
            return joined.select(
                "row", "copies", "size", F.coalesce("head", "row").alias("head")
            )

        return store_result(docs.sparkSession, compute_components, "classes")

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's set, the distinct non-empty sets (`set_id`, `first` row) and unique-shingle counts."""
        members, unique_counts = shingles.profile_shingle_sets(
            _keyed_texts(docs), self.width
        )
        first_row = F.min(F.struct("row", "copies")).alias("first")
        sets = (
            members.where("size > 0").groupBy("digest", "size", "owner").agg(first_row)
        )
        sets = sets.withColumns(
            {"first": F.col("first.row"), "copies": F.col("first.copies")}
        )
        return (
            members,
            store(sets.withColumn("set_id", F.monotonically_increasing_id()), "sets"),
            unique_counts,
        )

    def _links(
        self, docs: DataFrame, sets: DataFrame, unique_counts: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return all edges (`a`, `b`) between matching set ids or, if `spanning`, a subset with the same components."""
        spark = docs.sparkSession
        num_partitions = shuffle_partitions(docs.sparkSession)
        entries = store_result(
            spark,
            lambda: self._entries(self._candidates(docs, sets, unique_counts)),
            "entries",
        )
        tiled_sets = self._in_tiles(
            store(self._split_large_homes(entries, spanning), "placed")
        )
        by_tile = tiled_sets.select(
            "group", "tile", "set_id", "size", "shingles"
        ).repartition("tile")
        packed = batches.map_stream(
            by_tile.sortWithinPartitions("tile"), tiles.pack_tiles, _PACKED_SCHEMA
        )
        packed = store(packed, "tiles")

        tile_pairs = store(
            _assign_tile_pairs(
                _candidate_group_pairs(tiled_sets), packed.select("group", "tile")
            ),
            "meetings",
        )
        paired_tiles = join_skewed_lookup(
            tile_pairs, packed.drop("group"), "tile", spread="meeting", merge=True
        ).drop("tile")
        # Packed tiles are expensive to process for their size, so fix the partition count to prevent AQE coalescing.
        paired_tiles = paired_tiles.repartition(
            num_partitions, "meeting"
        ).sortWithinPartitions("meeting")
        edges = batches.map_stream(
            paired_tiles,
            partial(tiles.join_tiles, self.percent, spanning),
            "a long, b long",
        )
        return store(
            edges.union(
                tiled_sets.where(_group_kind(F.col("group")) == _AT_HUB).select(
                    "set_id", "hub"
                )
            ),
            "links",
        )

    def _candidates(
        self, docs: DataFrame, sets: DataFrame, unique_counts: DataFrame
    ) -> DataFrame:
        """Return the `shingles` of each set that has enough shared shingles to reach the similarity threshold."""
        with_counts = sets.join(unique_counts, "owner", "left")
        # If two sets collide on the short `owner` key, their counts are combined and cannot be used for pruning.
        unique_count = F.when(
            F.count("*").over(Window.partitionBy("owner")) == 1, F.col("private")
        )
        with_counts = with_counts.withColumn(
            "shared", F.col("size") - F.coalesce(unique_count, F.lit(0))
        )
        eligible = with_counts.where(F.col("shared") >= self._least_overlap())
        eligible = store(
            eligible.select("set_id", F.col("first").alias("row"), "copies"), "wanted"
        )
        shingle_set = shingles.shingle_set_column(
            docs.sparkSession, F.col("text"), self.width
        )
        texts, _ = split_by_bloom_filter(_keyed_texts(docs), eligible, "row")
        candidate_texts = join_skewed_lookup(
            texts, eligible, "row", spread="row", counted="copies"
        ).dropDuplicates(["row"])
        return store(
            candidate_texts.select("set_id", shingle_set.alias("shingles")),
            "candidates",
        )

    def _entries(self, candidates: DataFrame) -> DataFrame:
        """Return each set's block (`home`), its shared `shingles` (rarest first) and the frequency of the `rarest`.

        Any matching set contains one of the first `n_prefix` shingles, or of the first `n_lead` if it is no smaller.
        """
        postings = candidates.select("set_id", F.explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("set_id").alias("holder")
        )
        shared_postings = join_skewed_lookup(
            postings,
            frequencies.where("holders > 1"),
            "shingle",
            spread="set_id",
            counted="holders",
        )
        # Repartition first: partial aggregation doesn't shrink lists, and a set's rows are bounded by its word count.
        entries = (
            shared_postings.repartition("set_id")
            .groupBy("set_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
                    "ranked"
                ),
                F.mode("holder", deterministic=True).alias("home"),
            )
            .join(
                candidates.select(
                    "set_id", F.size("shingles").cast("long").alias("size")
                ),
                "set_id",
            )
            .withColumns(
                {
                    "shingles": F.col("ranked.shingle"),
                    "rarest": F.col("ranked")[0]["holders"],
                }
            )
            .withColumn("typicality", let(F.col("ranked.holders"), self._typicality))
            .drop("ranked")
        )
        min_overlap_with_larger = F.expr(
            f"(2 * size * {self.percent} + {99 + self.percent}) div {100 + self.percent}"
        )
        min_overlaps = {
            "n_prefix": self._least_overlap(),
            "n_lead": min_overlap_with_larger,
        }
        prefix_lengths = {
            name: (F.size("shingles") - overlap + 1).cast("int")
            for name, overlap in min_overlaps.items()
        }
        return entries.withColumns(prefix_lengths).where("n_prefix > 0")

    def _split_large_homes(self, entries: DataFrame, spanning: bool) -> DataFrame:
        """Assign each set a `group`: its whole block, or a subgroup if the block needs more than one tile.

        Sets with too few shared shingles for a positive `n_lead` never match each other, so they share `_FRINGE`.
        """
        hub_id = F.max_by("set_id", "typicality").alias("set_id")
        large_blocks = (
            entries.groupBy("home")
            .agg(self._load().alias("load"), hub_id)
            .where("load > 1")
        )
        hubs = entries.join(store(large_blocks.select("set_id"), "hubs"), "set_id")
        hubs = hubs.selectExpr(
            "home", "set_id AS hub", "size AS hub_size", "shingles AS hub_shingles"
        )

        overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
        matches_hub = (100 + self.percent) * overlap >= self.percent * (
            F.col("size") + F.col("hub_size")
        )
        kind = F.when(F.col("hub").isNull(), _WHOLE).when(
            F.lit(spanning) & matches_hub, _AT_HUB
        )
        group = F.col("home") * len(_KINDS) + kind.when(
            F.col("n_lead") > 0, _CORE
        ).otherwise(_FRINGE)
        with_hubs = join_skewed_lookup(entries, hubs, "home", "left", spread="set_id")
        return with_hubs.withColumn("group", group).drop("hub_size", "hub_shingles")

    def _in_tiles(self, grouped_sets: DataFrame) -> DataFrame:
        """Assign each set a `tile`. Outside `_AT_HUB` groups, each tile is its own group to reduce candidate pairs."""
        group_sizes = grouped_sets.groupBy("group").agg(
            F.ceil(self._load()).alias("tiles"), F.count("*").alias("sets")
        )
        with_sizes = join_skewed_lookup(
            grouped_sets,
            group_sizes.where("tiles > 1"),
            "group",
            "left",
            spread="set_id",
            counted="sets",
        )
        matches_hub = _group_kind(F.col("group")) == _AT_HUB
        locality_key = F.when(
            ~matches_hub & (F.col("rarest") <= self.tile_sets), F.col("shingles")[0]
        )
        tile = F.xxhash64(
            "group",
            F.pmod(F.coalesce(locality_key, F.xxhash64("set_id")), F.col("tiles")),
        )
        tile_group = F.shiftright(tile, 8) * len(_KINDS) + _CORE
        group = F.when(matches_hub | F.isnull("tiles"), F.col("group")).otherwise(
            tile_group
        )
        return with_sizes.withColumns({"tile": tile, "group": group})

    def _typicality(self, frequencies: Column) -> Column:
        """Score a set as a hub candidate, given the sorted frequencies of its shingles across all candidate sets.

        The median frequency estimates the size of the set's cluster, and shingles near that frequency make up the
        cluster's common text. A good hub contains all of those shingles and few others.
        """
        cluster_size = frequencies[(F.size(frequencies) / 2).cast("int")]
        n_common = F.size(
            F.filter(
                frequencies,
                lambda count: count.between(cluster_size / 2, cluster_size * 2),
            )
        )
        return cluster_size * (
            (100.0 + self.percent) * n_common - self.percent * F.col("size")
        )

    def _least_overlap(self) -> Column:
        """Return the minimum overlap between a set of `size` shingles and any matching set."""
        return F.expr(f"(size * {self.percent} + 99) div 100")

    def _load(self) -> Column:
        """Estimate how many tiles a group fills. Each set counts as at least `1 / tile_sets` and at most half a tile."""
        tile_fraction = F.greatest(
            F.size("shingles") / self.tile_shingles, F.lit(1 / self.tile_sets)
        )
        return F.sum(F.least(tile_fraction, F.lit(0.5)).cast("decimal(8, 7)")).cast(
            "double"
        )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def _group_kind(group: Column) -> Column:
    return F.pmod(group, F.lit(len(_KINDS)))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, exploding in two stages to bound the array size."""
    chunks = df.withColumn(
        "done",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_CHUNK))),
    )
    chunk_size = F.least(F.col("copies") - F.col("done"), F.lit(_COPIES_PER_CHUNK))
    return chunks.repartition("row", "done").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), chunk_size))
    )


def _candidate_group_pairs(tiled_sets: DataFrame) -> DataFrame:
    """Return the pairs `group` <= `other` where one side's `n_lead` prefix overlaps the other's `n_prefix` prefix.

    The join key is salted (`lane`), so a shingle that occurs in many groups is spread across tasks.
    """
    prefix = F.posexplode(F.slice("shingles", 1, F.col("n_prefix"))).alias(
        "place", "shingle"
    )
    in_lead_prefix = F.bool_or(F.col("place") < F.col("n_lead")).alias("leads")
    prefixes = store(
        tiled_sets.select("group", "n_lead", prefix)
        .groupBy("group", "shingle")
        .agg(in_lead_prefix),
        "prefixes",
    )
    self_pairs = prefixes.where(
        F.col("leads") & (_group_kind(F.col("group")) != _AT_HUB)
    ).select("group", "group")

    group_counts = prefixes.groupBy("shingle").count().where("count > 1")
    shared_prefixes = join_skewed_lookup(
        prefixes, group_counts, "shingle", spread="group", counted="count"
    )
    num_salts = F.ceil(F.col("count") / _GROUPS_PER_LANE)
    salted = shared_prefixes.where("leads").select(
        "shingle", F.pmod(F.xxhash64("group"), num_salts).alias("lane"), "group"
    )
    replicated = shared_prefixes.select(
        "shingle", F.explode(F.sequence(F.lit(0), num_salts - 1)), "group"
    ).toDF("shingle", "lane", "other")
    overlapping = salted.join(replicated, ["shingle", "lane"]).where(
        F.col("group") != F.col("other")
    )
    pairs = overlapping.select(
        F.least("group", "other").alias("group"),
        F.greatest("group", "other").alias("other"),
    )
    return pairs.union(self_pairs).distinct()


def _assign_tile_pairs(group_pairs: DataFrame, group_tiles: DataFrame) -> DataFrame:
    """Expand group pairs into tile pairs, with a row per pair id (`meeting`) and `tile`. A self-pair has one row."""
    pairs = join_dimension(group_pairs, group_tiles, ["group"], spread=["other"])
    pairs = join_dimension(
        pairs, group_tiles.toDF("other", "their_tile"), ["other"], spread=["tile"]
    )
    numbered = pairs.withColumn("meeting", F.monotonically_increasing_id())
    return numbered.select(
        "meeting",
        F.explode(F.array_distinct(F.array("tile", "their_tile"))).alias("tile"),
    )
