"""Human-readable reports that rank and compare word pairs."""

from __future__ import annotations

import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordkin.functions import text
from wordkin.functions.dates import utc_week_start
from wordkin.functions.evaluation import evaluate_once, fast_round
from wordkin.functions.scores import PAIR_SCORES, Scores
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import top_k_per_group
from wordkin.operators.words import units
from wordkin.operators.words.index import PAIR_IDS, CheckpointedUnits, WordIndex
from wordkin.operators.words.pairing import symmetrize_word_pairs
from wordkin.operators.words.scoring import PAIR_COLUMNS, mutual_information
from wordkin.runtime.scratch import checkpoint

DECIMALS = 12
FIRST_PASS_SHARE = 0.001


def _mutual_info_desc() -> Column:
    return fast_round("mutual_info", DECIMALS).desc()


def _positively_associated_pairs(index: WordIndex) -> DataFrame:
    return mutual_information(index.marginals().filter(PAIR_SCORES.above_chance()))


def related_words(word_sets: DataFrame, k: int, min_count: int) -> DataFrame:
    """Return each word's top ``k`` positively associated partners by mutual information."""
    pairs = symmetrize_word_pairs(
        _positively_associated_pairs(WordIndex.of(word_sets, min_count=min_count))
    )
    partners = pairs.withColumnsRenamed({"word_a": "word", "word_b": "partner"})
    ranked = top_k_per_group(partners, ["word"], [_mutual_info_desc(), "partner"], k)
    return ranked.select("word", "partner", "rank", "n_ab", "mutual_info")


def _mutual_info_upper_bound(n_ab: int, n_units: int) -> float:
    """Return the maximum mutual information of a positively associated pair with count ``n_ab``.

    The bound is reached when the two words always co-occur.
    """
    p_ab = n_ab / n_units
    return -p_ab * math.log(p_ab) - (1 - p_ab) * math.log1p(-p_ab)


def most_informative_pairs(word_sets: DataFrame, k: int) -> Lookup:
    """Return the top ``k`` positively associated pairs by mutual information, with their ``rank``.

    A rare pair cannot have high mutual information, so frequent pairs are ranked first. A second
    pass includes rarer pairs only if their upper bound could still place them in the top ``k``.
    """
    checkpointed = CheckpointedUnits.of(word_sets.select("words"))
    sort_cols = [_mutual_info_desc(), *PAIR_COLUMNS]

    def rank_top_pairs(min_count: int) -> Lookup:
        top_k = (
            _positively_associated_pairs(WordIndex(checkpointed, min_count=min_count))
            .orderBy(*sort_cols)
            .limit(k)
        )
        ranked = top_k.withColumn(
            "rank", F.row_number().over(Window.orderBy(*sort_cols))
        )
        return Lookup.of(
            ranked, load="n_ab", floor=f"if(count(*) = {k}, min(mutual_info), 0D)"
        )

    initial_min_count = max(1, int(FIRST_PASS_SHARE * checkpointed.n_units))
    top_pairs = rank_top_pairs(initial_min_count)
    min_score = top_pairs.measures["floor"] - 2 * 10**-DECIMALS
    lower_counts = range(1, initial_min_count)
    n_pruned = bisect_left(
        lower_counts,
        min_score,
        key=lambda n_ab: _mutual_info_upper_bound(n_ab, checkpointed.n_units),
    )
    return (
        top_pairs
        if n_pruned == len(lower_counts)
        else rank_top_pairs(lower_counts[n_pruned])
    )


def strongest_pairs(sentences: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most informative pairs, each with the first sentence that contains it.

    Examples are looked up after ranking, for the top pairs only.
    """
    top_pairs = most_informative_pairs(units.word_sets(sentences), k)
    tokenized = sentences.withColumn(
        "words", evaluate_once(F.array_distinct(text.words("text")))
    )
    occurrences = tokenized.withColumn("word_a", F.explode("words"))
    columns = [*PAIR_COLUMNS, "rank", "n_ab", "mutual_info"]
    return (
        top_pairs.join(occurrences, "word_a")
        .filter("array_contains(words, word_b)")
        .groupBy(columns)
        .agg(F.expr("min(struct(file_name, post_idx, unit_idx, text)) AS earliest"))
        .selectExpr(*columns, "earliest.file_name", "earliest.text AS example")
    )


def keywords(word_sets: DataFrame, label: str, k: int) -> DataFrame:
    """Return the top ``k`` positively associated words per ``label`` value by mutual information.

    Units with a null label are excluded. ``n_ab`` counts the units with both the label and the word.
    """
    labeled = CheckpointedUnits.of(
        word_sets.filter(f"{label} IS NOT NULL").select(label, "words")
    )
    joint_counts = checkpoint(
        labeled.entries(label).groupBy(label, "word").agg(F.expr("count(*) AS n_ab"))
    )
    word_counts = joint_counts.groupBy("word").agg(
        F.expr("sum(n_ab) AS n_a"), F.expr("count(*) AS n_labels")
    )
    label_counts = labeled.rows.groupBy(label).agg(F.expr("count(*) AS n_b"))

    with_word_counts = Lookup.of(word_counts, load="n_labels").join(
        joint_counts, "word"
    )
    scored = (
        Lookup.of(label_counts, load="n_b")
        .join(with_word_counts, label)
        .withColumn("n_units", F.lit(labeled.n_units))
        .filter(PAIR_SCORES.above_chance())
        .select(label, "word", "n_ab", PAIR_SCORES.mutual_info().alias("mutual_info"))
    )
    ranked = top_k_per_group(scored, [label], [_mutual_info_desc(), "word"], k)
    return ranked.select(label, "word", "rank", "n_ab", "mutual_info")


def compare_units(posts: DataFrame, min_count: int) -> DataFrame:
    """Return post-level and sentence-level counts and similarities for pairs frequent in either."""
    all_units = units.word_sets(units.split_both_units(posts))
    word_sets = all_units.selectExpr("words", f"unit = '{units.POST}' AS is_post")
    index = WordIndex.of(word_sets, min_count=min_count, keep=["is_post"])

    def count_by_unit(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.expr("count_if(is_post) AS n_posts"),
            F.expr("count_if(NOT is_post) AS n_sentences"),
        )

    pair_counts = index.reduce_pairs(
        lambda pairs: count_by_unit(pairs, *PAIR_IDS), "is_post"
    )
    pairs = index.describe(
        pair_counts.filter(f"greatest(n_posts, n_sentences) >= {min_count}")
    )
    word_counts = Lookup.of(
        count_by_unit(index.units.entries("is_post"), "word"),
        load="n_posts + n_sentences",
    )
    for side in "ab":
        count_cols = (f"n_{unit}s AS {unit}s_{side}" for unit in units.UNITS)
        pairs = word_counts.select(f"word AS word_{side}", *count_cols).join(
            pairs, f"word_{side}"
        )

    totals = count_by_unit(index.units.rows).first()
    scores = (
        Scores(f"{unit}s_a", f"{unit}s_b", f"n_{unit}s", str(totals[f"n_{unit}s"]))
        .similarity()
        .alias(f"{unit}_similarity")
        for unit in units.UNITS
    )
    return pairs.select(*PAIR_COLUMNS, "n_posts", "n_sentences", *scores)


def rising_pairs(
    word_sets: DataFrame, timestamp_col: str, k: int, min_count: int
) -> DataFrame:
    """Return each week's top ``k`` pairs by week-over-week growth in their share of units.

    Both counts use add-one smoothing. Weeks that follow a week without units are skipped.
    """
    timestamped = word_sets.filter(f"{timestamp_col} IS NOT NULL")
    weekly = timestamped.withColumn("week_start", utc_week_start(timestamp_col))
    index = WordIndex.of(weekly, min_count=min_count, keep=["week_start"])

    def compare_weeks(pairs: DataFrame) -> DataFrame:
        # A pair has one row per week, so the window partitions stay small.
        window = "OVER (PARTITION BY id_a, id_b ORDER BY week_start)"
        prev_count = (
            f"if(lag(week_start) {window} = week_start - 7, lag(n_ab) {window}, 0)"
        )
        counts = pairs.groupBy(*PAIR_IDS, "week_start").agg(F.expr("count(*) AS n_ab"))
        return counts.selectExpr("*", f"{prev_count} AS n_before").filter(
            f"n_ab >= {min_count}"
        )

    pairs = index.describe(index.reduce_pairs(compare_weeks, "week_start"))
    growth = F.expr("(n_ab + 1) / (n_before + 1)")
    ranked = top_k_per_group(pairs, ["week_start"], [growth.desc(), *PAIR_COLUMNS], k)

    week_totals = Lookup.of(
        index.units.rows.groupBy("week_start").agg(F.expr("count(*) AS n_units"))
    )
    prev_totals = week_totals.select(
        "week_start + 7 AS week_start", "n_units AS n_units_before"
    )
    rise_expr = "((n_ab + 1) / n_units) / ((n_before + 1) / n_units_before) AS rise"
    return prev_totals.join(
        week_totals.join(ranked, "week_start"), "week_start"
    ).selectExpr("week_start", *PAIR_COLUMNS, "rank", "n_ab", "n_before", rise_expr)


def blogger_support(word_sets: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent pair's distinct blogger count and its top blogger's share of uses."""
    index = WordIndex.of(word_sets, min_count=min_count, keep=["blog_id"])

    def aggregate_support(pairs: DataFrame) -> DataFrame:
        per_blogger = pairs.groupBy(*PAIR_IDS, "blog_id").agg(F.expr("count(*) AS n"))
        # Most bloggers use a pair once. Pre-aggregating by count leaves few rows for max(struct),
        # which Spark can only compute with a sort-based aggregation.
        per_count = per_blogger.groupBy(*PAIR_IDS, "n").agg(
            F.expr("count(*) AS n_bloggers"), F.expr("min(blog_id) AS blog_id")
        )
        totals = per_count.groupBy(*PAIR_IDS).agg(
            F.expr("sum(n * n_bloggers) AS n_ab"),
            F.expr("sum(n_bloggers) AS n_bloggers"),
            F.expr("max(struct(n, blog_id)) AS top"),
        )
        return totals.filter(f"n_ab >= {min_count}")

    return index.describe(index.reduce_pairs(aggregate_support, "blog_id")).selectExpr(
        *PAIR_COLUMNS,
        "n_ab",
        "n_bloggers",
        "top.blog_id AS top_blog_id",
        "top.n / n_ab AS top_share",
    )
