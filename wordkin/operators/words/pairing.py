"""Pair generation within each unit, in chunks of bounded size.

A unit of m words has m(m-1)/2 pairs, so a single long post can cost more than thousands of others.
To avoid this skew, its triangular pair matrix is split into square *tiles*, which are distributed
across all tasks. A tile explodes into *stripes*, each one item (the owner) with the partners that
follow it, and stripes explode into pairs.

Tiles and stripes are never empty. The outer generators are used only because the non-outer ones
make the optimizer slice every array a second time, to test it for emptiness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordkin.functions import text
from wordkin.functions.evaluation import evaluate_once
from wordkin.runtime.session import get_shuffle_partitions

TILE_SIDE = 256


def _other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def split_into_tiles(units: DataFrame, items: str) -> DataFrame:
    """Split the array column ``items`` into tiles of ``owners`` by ``partners``.

    A diagonal tile pairs its owners with each other and has null partners. A short unit produces
    only a diagonal tile.
    """
    other_cols = _other_columns(units, items)
    last_block = f"int((size({items}) - 1) DIV {TILE_SIDE})"

    def slice_block(block_idx: str) -> str:
        return f"slice({items}, {block_idx} * {TILE_SIDE} + 1, {TILE_SIDE})"

    row_expr = (
        f"explode(if(size({items}) > 1, sequence(0, {last_block}), NULL)) AS _row"
    )
    return (
        units.selectExpr("*", row_expr)
        .selectExpr("*", f"explode(sequence(_row, {last_block})) AS _column")
        .selectExpr(
            *other_cols,
            f"{slice_block('_row')} AS owners",
            f"if(_column > _row, {slice_block('_column')}, NULL) AS partners",
        )
    )


def distribute_tiles(
    units: DataFrame, items: str, n_tasks: int | None = None
) -> DataFrame:
    """Apply :func:`split_into_tiles` and repartition the tiles round-robin."""
    return split_into_tiles(units, items).repartition(
        n_tasks or get_shuffle_partitions(units.sparkSession)
    )


def build_stripes(tiles: DataFrame, owner_col: str, nest: bool = False) -> DataFrame:
    """Return one row per owner in each tile, as ``owner_col``, with the ``partners`` after it.

    With ``nest``, a diagonal tile emits only its first stripe, flagged as ``nested``. That stripe
    encodes all the others, since each of its partners is in turn the owner of those after it.
    """
    other_cols = _other_columns(tiles, "owners", "partners")
    owners_expr = "owners"
    if nest:
        other_cols.append("partners IS NULL AS nested")
        owners_expr = "if(partners IS NULL, slice(owners, 1, 1), owners)"
    return (
        tiles.selectExpr(
            "*", f"posexplode_outer({owners_expr}) AS (_position, {owner_col})"
        )
        .filter("partners IS NOT NULL OR _position + 1 < size(owners)")
        .selectExpr(
            *other_cols,
            owner_col,
            f"coalesce(partners, slice(owners, _position + 2, {TILE_SIDE})) AS partners",
        )
    )


def explode_stripes(stripes: DataFrame, partner_col: str) -> DataFrame:
    """Explode each stripe to one row per partner, as ``partner_col``."""
    other_cols = _other_columns(stripes, "partners")
    return stripes.selectExpr(*other_cols, f"explode_outer(partners) AS {partner_col}")


def pairs_within(units: DataFrame, items: str, first: str, second: str) -> DataFrame:
    """Return one row per pair of elements in ``items``, where ``first`` precedes ``second``."""
    return explode_stripes(build_stripes(distribute_tiles(units, items), first), second)


def symmetrize(pairs: DataFrame, *swap_cols: tuple[str, str]) -> DataFrame:
    """Emit every row twice: once unchanged, and once with each given pair of columns swapped.

    Counts and scores are symmetric, so they are computed for one order and symmetrized last.
    """
    swap_map = {**dict(swap_cols), **{right: left for left, right in swap_cols}}
    columns = (
        (
            f"if(_mirrored, {swap_map[name]}, {name}) AS {name}"
            if name in swap_map
            else name
        )
        for name in pairs.columns
    )
    return pairs.selectExpr("*", "explode(array(false, true)) AS _mirrored").selectExpr(
        *columns
    )


def symmetrize_word_pairs(pairs: DataFrame, *swap_cols: tuple[str, str]) -> DataFrame:
    """Apply :func:`symmetrize` to a table keyed by ``word_a`` and ``word_b``."""
    return symmetrize(pairs, ("word_a", "word_b"), *swap_cols)


def unit_pairs(word_sets: DataFrame) -> DataFrame:
    """Return every ordered pair of distinct words in each unit."""
    return symmetrize_word_pairs(pairs_within(word_sets, "words", "word_a", "word_b"))


def count_pairs(
    word_sets: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Sum ``weight`` over the units containing each pair word_a < word_b per group, as ``n_ab``.

    This method has no setup cost, which suits incremental input such as micro-batches. For a whole
    corpus, :class:`wordkin.operators.words.index.WordIndex` is about twice as fast.
    """
    units = word_sets.selectExpr(
        *by, f"{weight} AS weight", "sort_array(words) AS words"
    )
    pairs = pairs_within(units, "words", "word_a", "word_b")
    return pairs.groupBy(*by, "word_a", "word_b").agg(F.expr("sum(weight) AS n_ab"))


def count_nearby_pairs(units: DataFrame, reach: int) -> DataFrame:
    """Count co-occurrences of distinct words at most ``reach`` positions apart.

    The cost is linear in the length of a unit. ``weight`` is the sum of inverse distances.
    """
    return (
        units.select(evaluate_once(text.words("text")).alias("words"))
        .selectExpr("words", "posexplode(words) AS (position, earlier)")
        .selectExpr(
            "earlier",
            f"posexplode(slice(words, position + 2, {reach})) AS (gap, later)",
        )
        .filter("earlier != later")
        .groupBy(
            F.least("earlier", "later").alias("word_a"),
            F.greatest("earlier", "later").alias("word_b"),
        )
        .agg(
            F.expr("count(*) AS n_meetings"),
            F.expr("count_if(earlier < later) AS n_a_first"),
            F.expr("sum(1D / (gap + 1)) AS weight"),
        )
    )
