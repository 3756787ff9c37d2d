"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), in built-in functions only.

Articles and auxiliary verbs are frequent in running text but rare in menus and advertisements. A *spot signature*
is such an anchor with the chain of content words that follows it, so a document's set of them describes its prose
and ignores its frame. Only sets of like length can be alike, so sets are partitioned into bands of length, and a
comparison is pruned unless band and lengths allow a match.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsift.llm.expressions import let, text_or_empty
from windsift.llm.runtime import join_skewed_lookup, store, store_result

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = frozenset(
    """a an the am is are was were be been being have has had do does did can could will would
    der die das den dem des ein eine ist sind war hat haben wird werden
    le la les un une du est sont était ont
    el los las una es son fue ha han""".split()
)
# Further function words of those languages, which chains pass over.
FUNCTION_WORDS = frozenset(
    """and as at but by for from he i in it not of on or she that they this to we with you
    auf für im mit nicht sich und von zu
    au avec dans de en et il par pas pour que qui sur
    con del no para por se y""".split()
)
# Running text seldom goes this many words without an anchor.
FALLBACK_WORDS = 12


@dataclass(frozen=True)
class SpotSigs:
    """Words are runs of letters and digits in lower case. Equal texts have equal signatures, and whole texts count.

    Lists and other languages have no anchors. So a content word also anchors a chain, of whatever words follow, if its
    checksum is even and the twelve words up to it, or else the text's first twelve, have no anchor. That rule is local:
    one changed word moves only the signatures near it. A text left without any has the one signature of all its
    characters, and a null text is empty. So no set is ever empty.

    Attributes:
        anchors: the words that start a signature.
        skipped: the other words that aren't content.
        chain: how many content words follow the anchor; fewer at the end of a text.
        distance: a chain takes every `distance`th content word.
        percent: the Jaccard similarity from which two sets match.
    """

    anchors: frozenset[str] = ANCHORS
    skipped: frozenset[str] = FUNCTION_WORDS
    chain: int = 2
    distance: int = 1
    percent: int = 75

    def __post_init__(self) -> None:
        if self.chain < 1 or self.distance < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "chain and distance must be positive, and percent from 1 to 100"
            )

    def signatures(self, text: Column) -> Column:
        """The distinct signatures of a non-null text, as sorted 64-bit hashes."""

        def of_words(words: Column) -> Column:
            both = F.concat(self._spots(words), self._stand_ins(words))
            return let(
                both,
                lambda found: F.when(F.size(found) > 0, found).otherwise(
                    F.array(F.xxhash64(text))
                ),
            )

        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.sort_array(F.array_distinct(let(words, of_words)))

    def fingerprint(
        self, docs: DataFrame, column: str = "text", prefix: str = ""
    ) -> DataFrame:
        """Add the `signatures` of a column, their hexadecimal text `fingerprint`, and their `length_band`.

        The names get `prefix` and replace columns of the same names. Rows are independent, so repeats stay and other
        columns don't matter. No rows give no rows.
        """
        signatures = F.col(f"{prefix}signatures")
        return docs.withColumn(
            f"{prefix}signatures", self.signatures(text_or_empty(column))
        ).withColumns(
            {
                f"{prefix}fingerprint": F.array_join(
                    F.transform(signatures, F.hex), " "
                ),
                f"{prefix}length_band": self.length_band(F.size(signatures)),
            }
        )

    def length_band(self, size: Column) -> Column:
        """Bands grow by a little more than matching sets can differ, so those are at most one band apart."""
        return F.floor(F.log(size) / log(101 / self.percent)).cast("int")

    def matches(self, ours: Column, theirs: Column) -> Column:
        """Whether two sets reach `percent`. They are intersected only if their bands and lengths allow that."""
        near_bands = (
            F.abs(self.length_band(F.size(ours)) - self.length_band(F.size(theirs)))
            <= 1
        )
        overlap = _size(F.array_intersect(ours, theirs))
        total = _size(ours) + _size(theirs)
        enough = (100 + self.percent) * overlap >= self.percent * total
        return F.when(
            near_bands & self._lengths_allow(_size(ours), _size(theirs)), enough
        ).otherwise(False)

    def near_duplicates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All matches between different sets (`left_id`, `right_id`, `likeness`), and (`doc_id`, `representative_id`).

        Equal sets collapse first, into the least id that has them. Two sets are compared if they are in the same or
        neighbouring bands and share one of their rarest signatures, as all matching sets do. The result grows with the
        square of the number of different near copies of one text, which `spot_classes.classes` avoids. Ids may be null
        or shared, other columns are never read, and no rows give no rows.
        """
        members, sets = self.distinct_sets(docs)
        pairs = self._candidates(sets)
        for side in ("left", "right"):
            pairs = pairs.join(
                sets.drop("digest").toDF(side, f"{side}_id", f"{side}_signatures"), side
            )
        both = (F.col("left_signatures"), F.col("right_signatures"))
        ids = F.array_sort(F.array("left_id", "right_id"))
        pairs = pairs.filter(self.matches(*both))
        members = join_skewed_lookup(
            members, sets.select("digest", "id"), "digest", spread="doc_id"
        )
        return (
            pairs.select(
                ids[0].alias("left_id"),
                ids[1].alias("right_id"),
                jaccard_similarity(*both).alias("likeness"),
            ),
            members.select("doc_id", F.col("id").alias("representative_id")),
        )

    def distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Each row's `doc_id` and `digest`, and each `digest` with a `set_id`, its least `id` and its `signatures`."""

        def sets_and_members() -> DataFrame:
            signed = docs.select(
                "doc_id", self.signatures(text_or_empty()).alias("signatures")
            )
            digest = F.struct(
                *[
                    F.xxhash64(F.lit(half), "signatures").alias(half)
                    for half in ("high", "low")
                ]
            )
            signed = store(signed.withColumn("digest", digest), "signed")
            sets = signed.groupBy("digest").agg(
                F.min("doc_id").alias("id"), F.first("signatures").alias("signatures")
            )
            numbered = sets.select(F.monotonically_increasing_id().alias("set_id"), "*")
            return numbered.unionByName(
                signed.drop("signatures"), allowMissingColumns=True
            )

        both = store_result(docs.sparkSession, sets_and_members, "sets")
        return both.filter("set_id IS NULL").select("doc_id", "digest"), both.dropna(
            subset="set_id"
        ).drop("doc_id")

    def rare_signatures(self, sets: DataFrame) -> DataFrame:
        """For each `set_id`, with its `size`, every `spot` that could be the rarest one that it shares with a match.

        Such a match has at most the `largest` size, as only the commoner signatures are left to overlap.
        """
        postings = sets.selectExpr(
            "set_id", "bigint(size(signatures)) AS size", "explode(signatures) AS spot"
        )
        holders = postings.groupBy("spot").count().filter("count > 1")
        shared = join_skewed_lookup(
            postings, holders, "spot", spread="set_id", counted="count", merge=True
        )
        # A match shares so many signatures that, from the commonest on, it must reach this far.
        place = F.row_number().over(
            Window.partitionBy("set_id").orderBy(F.desc("count"), "spot")
        )
        rarest = shared.withColumn("place", place.cast("long")).filter(
            f"100 * place >= {self.percent} * size"
        )
        largest = F.expr(f"{100 + self.percent} * place div {self.percent} - size")
        return rarest.select("spot", "set_id", "size", largest.alias("largest"))

    def _candidates(self, sets: DataFrame) -> DataFrame:
        rarest = self.rare_signatures(sets)
        index = store(
            rarest.select(
                "spot", self.length_band(F.col("size")).alias("band"), "set_id", "size"
            ),
            "index",
        )
        reaching_up = index.withColumn(
            "band", F.explode(F.array(F.col("band"), F.col("band") + 1))
        )
        return (
            reaching_up.toDF("spot", "band", "left", "left_size")
            .join(index.toDF("spot", "band", "right", "right_size"), ["spot", "band"])
            .filter(
                "left_size < right_size OR (left_size = right_size AND `left` < `right`)"
            )
            .filter(self._lengths_allow(F.col("left_size"), F.col("right_size")))
            .select("left", "right")
            .distinct()
        )

    def _lengths_allow(self, ours: Column, theirs: Column) -> Column:
        return 100 * F.least(ours, theirs) >= self.percent * F.greatest(ours, theirs)

    def _spots(self, words: Column) -> Column:
        common = sorted(self.anchors | self.skipped)
        places = _places(words, self.anchors | self.skipped)

        def along(content: Column) -> Column:
            def spot(place: Column, common_before: Column) -> Column:
                following = place - common_before
                has_chain = following + self.distance <= F.size(content)
                anchor = words[place]
                return F.when(
                    anchor.isin(sorted(self.anchors)) & has_chain,
                    self._chain(anchor, content, following),
                )

            return F.array_compact(F.transform(places, spot))

        return let(F.filter(words, lambda word: ~word.isin(common)), along)

    def _stand_ins(self, words: Column) -> Column:
        def bare(anchor: Column, following: Column) -> Column:
            stop = F.coalesce(following, F.size(words))
            from_start = F.when(following < FALLBACK_WORDS, stop).otherwise(0)
            start = F.coalesce(anchor + FALLBACK_WORDS, from_start)
            return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
                F.array()
            )

        def chosen(place: Column) -> Column:
            return (F.crc32(words[place]) % 2 == 0) & ~words[place].isin(
                sorted(self.anchors | self.skipped)
            )

        places = let(
            _places(words, self.anchors),
            lambda at: F.zip_with(F.array_prepend(at, None), at, bare),
        )
        return F.transform(
            F.filter(F.flatten(places), chosen),
            lambda at: self._chain(words[at], words, at + 1),
        )

    def _chain(self, anchor: Column, words: Column, following: Column) -> Column:
        steps = range(self.distance - 1, self.chain * self.distance, self.distance)
        return F.xxhash64(anchor, *[F.get(words, following + step) for step in steps])


def jaccard_similarity(ours: Column, theirs: Column) -> Column:
    """The Jaccard similarity of two non-empty sets of signatures."""
    return let(
        _size(F.array_intersect(ours, theirs)),
        lambda both: both / (_size(ours) + _size(theirs) - both),
    )


def _places(words: Column, among: frozenset[str]) -> Column:
    return F.array_remove(
        F.transform(
            words, lambda word, at: F.when(word.isin(sorted(among)), at).otherwise(-1)
        ),
        -1,
    )


def _size(values: Column) -> Column:
    return F.size(values).cast("long")
