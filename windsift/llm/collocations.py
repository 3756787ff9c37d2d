"""Mine collocations: phrases of strongly associated words, such as names, idioms and boilerplate."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsift.llm.expressions import long_array
from windsift.llm.frequent_phrases import BLOCK_BYTES, frequent_phrases
from windsift.llm.runtime import store, store_result, top_per_group
from windsift.operators.joins import join_dimension

MIN_COUNT = 30
MAX_WORDS = 4
ABSORBED_PERCENT = 80
TOP_K = 2000


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP_K,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `top` frequent phrases per language in `docs` (`lang`, `text`), as scored by `score_phrases`.

    `rank` orders by `score` and then `a`, both descending, with ties broken by the byte order of `phrase`. `n` is the
    language's total word count. A null `lang` becomes "und", and null or empty text has no words. Long texts are
    counted in full and split across tasks; only a span with no punctuation or line break must fit in a single task,
    using about 30 times its size in memory. Duplicate rows are counted every time they occur. Other columns are
    ignored, regardless of name. Empty input produces no rows.
    """
    if max_words < 2 or top < 1:
        raise ValueError("max_words must be at least 2, and top positive")

    def compute_collocations() -> DataFrame:
        counts = frequent_phrases(docs, min_count, max_words, block_bytes)
        scored = score_phrases(counts, max_words, absorbed_percent)
        top_phrases = top_per_group(
            scored, "lang", [F.desc("score"), F.desc("a"), "phrase"], top
        )
        word_totals = counts.filter(F.col("phrase") == "").select(
            "lang", F.col("count").alias("n")
        )
        top_phrases = join_dimension(
            top_phrases, word_totals, ["lang"], spread=["rank"]
        )
        return top_phrases.select(
            "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
        )

    return store_result(docs.sparkSession, compute_collocations, "collocations")


def score_phrases(
    counts: DataFrame,
    max_words: int = MAX_WORDS,
    absorbed_percent: int = ABSORBED_PERCENT,
) -> DataFrame:
    """Score each multi-word phrase in `counts` (`lang`, `phrase`, `count`) by its minimum Dice coefficient over splits.

    For a phrase with count `a` whose left and right parts have counts `l` and `r`, `score` is `2a / (l + r)` in integer
    millionths. Ties go to the earliest split. A phrase is dropped if a longer phrase containing it accounts for at
    least `absorbed_percent` of its occurrences. `counts` must include every subphrase of each phrase.
    """
    n_words = F.size(F.split("phrase", " "))
    split_points = range(1, max_words)
    phrases = counts.filter(F.col("phrase") != "").select(
        "lang", "phrase", F.col("count").alias("a")
    )
    # A phrase is never more frequent than its subphrases, so it is enough to check phrases that are one word longer.
    subphrases = [
        F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)
        for n in (n_words - 1, 1 - n_words)
    ]
    parent_counts = phrases.filter(n_words > 2).select(
        "lang", F.explode(F.array(*subphrases)).alias("phrase"), F.col("a").alias("b")
    )
    phrases = phrases.unionByName(parent_counts, allowMissingColumns=True).groupBy(
        "lang", "phrase"
    )
    phrases = phrases.agg(
        F.max("a").alias("a"), F.zeroifnull(F.max("b")).alias("longer")
    ).withColumn("size", n_words)
    phrases = _with_prefix_counts(phrases, F.col("phrase"), "l", split_points)
    phrases = _with_prefix_counts(phrases, F.reverse("phrase"), "r", split_points)

    def score_split(split: int) -> Column:
        left = F.col(f"l{split}")
        right = F.get(
            F.array(*[f"r{n}" for n in split_points]), F.col("size") - split - 1
        )
        score = F.call_function(
            "div", 2_000_000 * _to_decimal(F.col("a")), _to_decimal(left) + right
        ).alias("score")
        return F.when(
            F.col("size") > split,
            F.struct(
                score, F.lit(split).alias("cut"), left.alias("l"), right.alias("r")
            ),
        )

    is_candidate = (F.col("size") > 1) & (
        100 * _to_decimal(F.col("longer")) < absorbed_percent * _to_decimal(F.col("a"))
    )
    scored = phrases.filter(is_candidate).withColumn(
        "weakest", F.array_min(F.array(*map(score_split, split_points)))
    )
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"
    )


def _with_prefix_counts(
    phrases: DataFrame, sort_key: Column, column_stem: str, sizes: range
) -> DataFrame:
    """Add a `<column_stem><size>` column per size with the count `a` of the first `size` words of `sort_key`.

    The value is only meaningful for phrases with at least `size` words. In lexicographic order, that prefix is the most
    recent phrase of that size, so one sort and a forward fill replace a join per size. Range partitioning also avoids
    skew from phrases that start with a common word. Only the last counts of each partition are collected to the driver,
    to continue the fill across partition boundaries.
    """
    count_cols = [f"{column_stem}{size}" for size in sizes]
    sort_cols = ["lang", "spelling"]
    keyed = phrases.withColumn("spelling", F.concat(sort_key, F.lit(" ")))
    partitioned = keyed.repartitionByRange(*sort_cols).withColumn(
        "range", F.spark_partition_id()
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = [
        F.last(F.when(F.col("size") == size, F.col("a")), ignorenulls=True).over(window)
        for size in sizes
    ]
    filled = store(
        store(partitioned, "ranged").withColumns(dict(zip(count_cols, fill_exprs))),
        "filled",
    )

    last_rows = dict(
        filled.groupBy("range")
        .agg(F.max_by(F.struct(*count_cols), F.struct(*sort_cols)))
        .collect()
    )
    for name in count_cols:
        last_counts = (
            last_rows[i][name] if i in last_rows else None
            for i in range(max(last_rows, default=0))
        )
        carry_over = long_array(
            list(
                accumulate(
                    last_counts, lambda previous, count: count or previous, initial=0
                )
            )
        )
        filled = filled.withColumn(name, F.coalesce(name, carry_over[F.col("range")]))
    return filled.drop("spelling", "range")


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")
