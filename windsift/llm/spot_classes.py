"""Group near duplicates into equivalence classes by spot signature, using only built-in Spark functions.

Listing every match is quadratic in cluster size, but a class only needs enough matches to be connected.
Sets are therefore compared in rounds, skipping pairs that earlier rounds have already put in the same class:

1. Each set is compared with one *hub*: a set that shares its rare signatures and admits the largest matches. This
   resolves most clusters.
2. For each signature whose sets still span several classes, the sets outside its largest class are compared with about
   16 of its sets, then 256 in the next round, and so on until they join that class or have been compared with all.

The last round covers every pair that could match, so the classes are exactly those of `SpotSigs.near_duplicates`.
A set that narrowly misses a cluster is checked against all of its members, but using length, position and bitmap
filters (Sandes, Teodoro and Melo, "Bitmap Filter", 2017). It is intersected only with the members that pass them.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsift.llm.runtime import join_skewed_lookup, store, store_result
from windsift.llm.spotsigs import SpotSigs
from windsift.operators.graph import connected_components
from windsift.operators.joins import shuffle_partitions

WAVE_GROWTH = 16

_STRAYS_PER_LANE = 256
_BITMAP_WORDS = 8
_DRAWS = 1 << 40


def classes(
    docs: DataFrame, spots: SpotSigs = SpotSigs(), growth: int = WAVE_GROWTH
) -> DataFrame:
    """Return `doc_id` and `class_id` for each row of `docs`, where `class_id` is the minimum transitively matched ID.

    Identical texts share a class, as do all null and empty texts. Long texts are not truncated, and duplicate rows are
    preserved. IDs may be null or non-unique; `class_id` is null only if no document in the class has an ID. Other
    columns are ignored regardless of their names, and empty input gives empty output. Each round samples `growth` times
    as many sets as the previous one; this setting does not affect the result.
    """
    if growth < 2:
        raise ValueError("Each wave must reach further than the last")

    def compute() -> DataFrame:
        members, sets = spots.distinct_sets(docs)
        rooted = store(
            _with_roots(
                sets.drop("signatures"), _find_class_roots(spots, sets, growth)
            ),
            "rooted",
        )
        class_stats = rooted.groupBy("root").agg(
            F.min("id").alias("class_id"), F.count("*").alias("sets")
        )
        labeled = join_skewed_lookup(
            rooted,
            class_stats.filter("sets > 1"),
            "root",
            "left",
            spread="digest",
            counted="sets",
        )
        labeled = labeled.select(
            "digest", F.coalesce("class_id", "id").alias("class_id")
        )
        return join_skewed_lookup(
            members, labeled, "digest", spread="doc_id", merge=True
        ).select("doc_id", "class_id")

    return store_result(docs.sparkSession, compute, "classes")


def _find_class_roots(spots: SpotSigs, sets: DataFrame, growth: int) -> DataFrame:
    """Map each non-root set (`node`) to the first set of its class (`root`)."""
    spark = sets.sparkSession
    entries = store_result(spark, partial(spots.rare_signatures, sets), "index")
    indexed = sets.select("set_id", "signatures").join(
        entries.select("set_id").distinct().hint("merge"), "set_id"
    )
    indexed = store(
        indexed.withColumn("bitmap", _bitmap(F.col("signatures"))), "listed"
    )
    verify_pairs = partial(_matching, spots, indexed.drop("bitmap"))

    roots = connected_components(verify_pairs(_link_to_hubs(entries)))
    sample_size = growth
    while not (
        entries := _find_cross_class_entries(entries, roots, indexed.drop("signatures"))
    ).isEmpty():
        edges = verify_pairs(_cross_class_candidates(spots, entries, sample_size))
        if not edges.isEmpty():
            roots = connected_components(edges.union(roots))
        entries = entries.filter(F.col("holders") > sample_size)
        sample_size = sample_size * growth
    return roots


def _link_to_hubs(entries: DataFrame) -> DataFrame:
    """Pair each set `a` with its most frequent hub `b`. A signature's hub is its set admitting the largest matches."""
    hub = F.max(F.struct("largest", "size", "set_id")).alias("hub")
    hubs = (
        entries.groupBy("spot")
        .agg(hub, F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    with_hubs = join_skewed_lookup(
        entries, hubs, "spot", spread="set_id", counted="holders"
    )
    candidates = with_hubs.filter(
        "set_id <> hub.set_id AND hub.size <= largest AND size <= hub.largest"
    )
    return (
        candidates.groupBy("set_id")
        .agg(F.mode("hub.set_id", deterministic=True))
        .toDF("a", "b")
    )


def _find_cross_class_entries(
    entries: DataFrame, roots: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Return the index entries of signatures that span several classes, with `root` and `bitmap` added.

    `main` is a signature's largest class, and `strays` counts the signature's sets outside that class.
    """
    rooted = store(
        _with_roots(entries.select("spot", "set_id", "size", "largest"), roots),
        "entries",
    )
    class_counts = rooted.groupBy("spot", "root").count()
    spot_stats = class_counts.groupBy("spot").agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    with_stats = join_skewed_lookup(
        rooted, spot_stats, "spot", spread="set_id", counted="holders"
    )
    return store(
        with_stats.filter("strays > 0").join(bitmaps.hint("merge"), "set_id"),
        "contested",
    )


def _cross_class_candidates(
    spots: SpotSigs, entries: DataFrame, sample_size: int
) -> DataFrame:
    """Return candidate pairs between the sets outside each signature's largest class and a sample of its sets.

    The sample has about `sample_size` sets, or all of them if the signature has no more than that. The filters run
    inside the join, so pruned pairs are never emitted. To limit skew, large probe groups are salted (`lane`) and the
    sample is replicated for each salt value.
    """
    num_salts = F.least(
        F.ceil(F.col("strays") / _STRAYS_PER_LANE),
        F.lit(shuffle_partitions(entries.sparkSession)),
    )
    band = spots.length_band(F.col("size"))
    join_keys = ["spot", "band", "lane"]
    entry = F.struct("set_id", "root", "size", "largest", "bitmap")

    probes = entries.filter("root <> main").withColumn(
        "band", F.explode(F.sequence(band - 1, band + 1))
    )
    probes = probes.withColumn("lane", F.pmod(F.hash("set_id"), num_salts)).select(
        *join_keys, entry.alias("x")
    )
    sample = entries.filter(_draw() * F.col("holders") < sample_size).withColumn(
        "band", band
    )
    sample = sample.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).select(*join_keys, entry.alias("y"))

    hamming_sql = " + ".join(
        f"bit_count(x.bitmap[{word}] ^ y.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    return (
        probes.join(sample.hint("merge"), join_keys)
        .filter("x.root <> y.root AND x.size <= y.largest AND y.size <= x.largest")
        .filter(
            f"{100 + spots.percent} * ({hamming_sql}) <= {100 - spots.percent} * (x.size + y.size)"
        )
        .select(
            F.least("x.set_id", "y.set_id").alias("a"),
            F.greatest("x.set_id", "y.set_id").alias("b"),
        )
        .distinct()
    )


def _matching(spots: SpotSigs, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Materialize the pairs (`a`, `b`) whose sets match. A hub that is a hot join key is split across tasks."""
    enriched = pairs = store(pairs, "pairs")
    for side, other_side in (("a", "b"), ("b", "a")):
        lookup = sets.toDF(side, f"of_{side}").join(pairs.groupBy(side).count(), side)
        enriched = join_skewed_lookup(
            enriched, lookup, side, spread=other_side, counted="count", merge=True
        ).drop("count")
    return store(
        enriched.filter(spots.matches(F.col("of_a"), F.col("of_b"))).select("a", "b"),
        "links",
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("set_id", "root"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))


def _bitmap(signatures: Column) -> Column:
    """Build a bitmap by flipping one bit per signature.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")

    def flip_bit(bits: Column, signature: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", one, signature.bitwiseAND(63).cast("int"))
        )

    def build_word(index: Column) -> Column:
        in_word = F.filter(
            signatures,
            lambda signature: F.pmod(F.shiftright(signature, 6), _BITMAP_WORDS)
            == index,
        )
        return F.aggregate(in_word, zero, flip_bit)

    return F.transform(F.lit(list(range(_BITMAP_WORDS))), build_word)


def _draw() -> Column:
    """Hash `set_id` to a value in [0, 1). It depends only on the set, so sampling is consistent across signatures."""
    return F.pmod(F.xxhash64("set_id"), F.lit(_DRAWS)) / _DRAWS
