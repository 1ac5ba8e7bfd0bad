"""Score the coherence of new units using the word associations of an archive.

Word pairs in the new units are never exploded into rows. Instead, their stripes are cogrouped with
the archive's scores in buckets keyed by ``id_a``, and each stripe is reduced to a count and a sum.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wordkin.operators.lookup import Lookup
from wordkin.operators.words import pairing
from wordkin.operators.words.index import PAIRS_OF_UNIT, CheckpointedUnits, WordIndex
from wordkin.runtime.scratch import checkpoint
from wordkin.runtime.session import estimate_task_count

PAIRS_PER_BUCKET = 2_000_000
BUCKETS_PER_TASK = 8

# To limit skew, a word that occurs in more new units than this is salted across several buckets,
# and its scores are replicated to each.
USES_PER_BUCKET = 16_000


def _encode_known_words(new_units: CheckpointedUnits, words: Lookup) -> DataFrame:
    """Return ``(unit_id, word_ids)`` with the sorted archive ids of each new unit's known words."""
    return checkpoint(
        words.select("word", "word_id")
        .join_stored(new_units.entries("unit_id"), "word")
        .groupBy("unit_id")
        .agg(F.expr("sort_array(collect_list(word_id)) AS word_ids"))
    )


def _associations(index: WordIndex) -> DataFrame:
    """Return each ``id_a`` with its count ``n_a``, its archive ``partners`` and their ``ratios``.

    A pair's pointwise mutual information (PMI) is ``log(ratio / n_a)``.
    """

    def join_word_counts(df: DataFrame, side: str) -> DataFrame:
        counts = index.vocabulary.select(f"word_id AS id_{side}", f"n_word AS n_{side}")
        return counts.join_stored(counts.stored(df), f"id_{side}")

    ratio_expr = f"double(n_ab) * {index.units.n_units}L / n_b AS ratio"
    associations_df = (
        join_word_counts(index.pair_counts(), "b")
        .groupBy("id_a")
        .agg(F.expr(f"collect_list(struct(id_b, {ratio_expr})) AS seen"))
        .selectExpr("id_a", "seen.id_b AS partners", "seen.ratio AS ratios")
    )
    return join_word_counts(associations_df, "a")


def _score_stripes(stripes: pa.Table, associations: pa.Table) -> pa.Table:
    """Count each stripe's pairs found in the archive (``n_seen``) and sum their PMI (``total``)."""
    archive_ids_a = associations["id_a"].combine_chunks()
    archive_ids_b = pc.unique(pc.list_flatten(associations["partners"]))

    def encode_pairs(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
        """Return each pair's row index and integer key. Unmatched ids share a sentinel index."""
        partner_lists = table["partners"].combine_chunks()
        row_indices = partner_lists.value_parent_indices().to_numpy()
        codes_a, codes_b = (
            pc.index_in(ids, known_ids)
            .fill_null(len(known_ids))
            .to_numpy()
            .astype(np.int64)
            for ids, known_ids in (
                (table["id_a"], archive_ids_a),
                (partner_lists.flatten(), archive_ids_b),
            )
        )
        return row_indices, pa.array(
            codes_a[row_indices] * (len(archive_ids_b) + 1) + codes_b
        )

    stripe_rows, stripe_keys = encode_pairs(stripes)
    archive_rows, archive_keys = encode_pairs(associations)
    match_indices = pc.index_in(stripe_keys, archive_keys).fill_null(-1).to_numpy()
    matched_rows = stripe_rows[match_indices >= 0]
    ratios = pc.list_flatten(associations["ratios"]).to_numpy()
    pmi = np.log(ratios / associations["n_a"].to_numpy()[archive_rows])[
        match_indices[match_indices >= 0]
    ]
    n_seen = np.bincount(matched_rows, minlength=len(stripes))
    totals = np.bincount(matched_rows, pmi, len(stripes)).astype(np.float64)
    return pa.table({"unit_id": stripes["unit_id"], "n_seen": n_seen, "total": totals})


def _scores(
    new_units: CheckpointedUnits, encoded_df: DataFrame, words: Lookup, index: WordIndex
) -> DataFrame:
    """Return ``(unit_id, n_seen, coherence)`` for the new units with at least two known words."""
    n_pairs = new_units.n_pair_occurrences + index.units.n_pair_occurrences
    n_tasks = estimate_task_count(
        encoded_df.sparkSession, n_pairs, BUCKETS_PER_TASK * PAIRS_PER_BUCKET
    )
    n_buckets = max(BUCKETS_PER_TASK * n_tasks, math.ceil(n_pairs / PAIRS_PER_BUCKET))
    skewed_words = Lookup.of(
        words.table.filter(f"n_uses > {USES_PER_BUCKET}"), load="n_uses"
    ).select(
        "word_id AS id_a",
        f"least(ceil(n_uses / {USES_PER_BUCKET}), {n_buckets}) AS n_parts",
    )

    def group_by_bucket(df: DataFrame, salt_expr: str) -> GroupedData:
        return (
            skewed_words.join(df, "id_a", "left")
            .fillna({"n_parts": 1})
            .selectExpr("*", f"{salt_expr} AS part")
            .selectExpr(*df.columns, f"pmod(hash(id_a) + part, {n_buckets}) AS bucket")
            .repartition(n_tasks, "bucket")
            .groupBy("bucket")
        )

    stripes_df = pairing.build_stripes(
        pairing.distribute_tiles(encoded_df, "word_ids", n_tasks), "id_a"
    )
    return (
        group_by_bucket(stripes_df, "pmod(xxhash64(unit_id), n_parts)")
        .cogroup(
            group_by_bucket(_associations(index), "explode(sequence(0L, n_parts - 1))")
        )
        .applyInArrow(_score_stripes, "unit_id bigint, n_seen bigint, total double")
        .groupBy("unit_id")
        .agg(F.expr("sum(n_seen) AS n_seen"), F.expr("sum(total) AS total"))
        .selectExpr("unit_id", "n_seen", "total / nullif(n_seen, 0) AS coherence")
    )


def score_units(archive_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Score the coherence of each new unit's ``words``, preserving its other columns.

    ``n_words`` counts a unit's words and ``n_unknown`` those absent from the archive. ``n_pairs``
    counts its unordered word pairs and ``n_seen`` those that co-occur in an archive unit.
    ``coherence`` is the mean pointwise mutual information of the seen pairs, or null if there are
    none.

    Archive pairs are generated only for words that occur in the new units. New units do not
    contribute to the archive counts, so their scores are independent of each other.
    """
    new_units = CheckpointedUnits.of(new_df)
    word_counts_df = checkpoint(
        new_units.word_counts().withColumnRenamed("n_word", "n_uses")
    )
    index = WordIndex(
        CheckpointedUnits.of(archive_df.select("words")), only=word_counts_df
    )
    words = Lookup.of(
        index.vocabulary.join(word_counts_df, "word", "left"), load="n_uses"
    )
    encoded_df = _encode_known_words(new_units, words)
    scores_df = _scores(new_units, encoded_df, words, index)

    passthrough_cols = [name for name in new_df.columns if name != "words"]
    count_exprs = "bigint(size(words)) AS n_words", f"{PAIRS_OF_UNIT} AS n_pairs"
    return (
        new_units.rows.selectExpr("unit_id", *passthrough_cols, *count_exprs)
        .join(
            encoded_df.selectExpr("unit_id", "size(word_ids) AS n_known"),
            "unit_id",
            "left",
        )
        .join(scores_df, "unit_id", "left")
        .selectExpr(
            *passthrough_cols,
            "n_words",
            "n_words - coalesce(n_known, 0) AS n_unknown",
            "n_pairs",
            "coalesce(n_seen, 0) AS n_seen",
            "coherence",
        )
    )
