"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, those with the lowest relative
entropy to a prior are ``prior * exp(source multiplier + tilt . features)``, capped at the maximum
number of copies. Newton's method solves the convex dual for the multipliers, with one aggregation
per iteration. Sources stay in a DataFrame throughout, so this scales to any number of them: the
Hessian is diagonal in the source multipliers, and only its small Schur complement for the tilt is
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once, fast_round
from wordkin.llm.documents import sanitized_text, split_words
from wordkin.operators.lookup import Lookup
from wordkin.operators.ranking import with_global_row_number
from wordkin.runtime.scratch import checkpoint, checkpoint_with_metrics

TOLERANCE = 1e-9
MAX_STEPS = 100
DOCUMENTS_PER_BAND = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, up to ``max_copies`` per document.

    ``prior`` is a SQL expression for a document's relative weight within its source; null defaults
    to 1 and values below 1e-6 are clamped to 1e-6. ``moments`` pairs SQL expressions with their
    target word-weighted mean in the mix; null values are imputed with that mean.
    """

    scale: float = 1.5
    max_copies: int = 2
    prior: str = "1"
    moments: Sequence[tuple[str, float]] = ()
    seed: int = 0

    def measures(self) -> list[Column]:
        """Return the per-document columns needed to plan and apply the mix."""
        features = (
            f"coalesce(double({expr}) - {mean}D, 0D)" for expr, mean in self.moments
        )
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "text"), 12
        )
        return [
            F.col("source"),
            evaluate_once(F.size(split_words(sanitized_text())).cast("long")).alias(
                "size"
            ),
            F.expr(f"ln(greatest(coalesce(double({self.prior}), 1D), 1e-6))").alias(
                "log_prior"
            ),
            F.expr(f"cast(array({', '.join(features)}) AS array<double>)").alias(
                "features"
            ),
            ((hash_bits + 0.5) / 2.0**52).alias("draw"),
        ]

    def rate(self, tilt: np.ndarray) -> Column:
        tilt_term = sum(
            F.col("features")[i] * value for i, value in enumerate(tilt.tolist())
        )
        return F.least(
            F.exp(F.expr("log_prior + multiplier") + tilt_term), F.lit(self.max_copies)
        )

    def rounding(self, tilt: np.ndarray) -> dict[str, Column]:
        """Return the ``rate``, guaranteed copies (``sure``) and ``priority`` for an extra copy.

        Selecting the lowest priorities is Pareto sampling (Rosen, 1997), where a document's
        inclusion probability is the fractional part of its rate.
        """
        rate = fast_round(self.rate(tilt), 9)
        draw = F.col("draw")
        fraction = rate - F.floor(rate)
        odds_ratio = draw / (1 - draw) * (1 - fraction) / fraction
        priority = F.when(fraction > 0, F.log(odds_ratio)).otherwise(math.inf)
        return {"rate": rate, "sure": F.floor(rate), "priority": priority}


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``pattern`` over sources by code point, nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.lit([float(value) for value in pattern])[
        (F.col("rank") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _allocate_word_targets(
    cells: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity."""
    sizes = cells.selectExpr("source", "size", "n_docs", "0D AS weight")
    sources, metrics = checkpoint_with_metrics(
        sizes.union(weights.selectExpr("source", "0L", "0L", "double(weight)"))
        .groupBy("source")
        .agg(
            *map(
                F.expr,
                ("sum(size) source_size", "sum(n_docs) n_docs", "max(weight) weight"),
            )
        ),
        size="coalesce(sum(source_size), 0)",
    )
    capacity = F.col("source_size") * config.max_copies
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (config.scale * metrics["size"] - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, capacity)
            )
        level = next_level


def _compute_derivatives(
    cells: DataFrame, sources: Lookup, config: MixConfig, tilt: np.ndarray
) -> DataFrame:
    """Compute the dual's gradient and Hessian terms per source. Capped documents add no curvature."""
    rate = config.rate(tilt)
    weighted_cells = sources.join(cells, "source", match_nulls=["source"]).withColumns(
        {"mass": F.col("size") * rate, "is_free": rate < config.max_copies}
    )
    free_mass = "if(is_free, mass, 0D)"
    dims = range(len(tilt))
    agg_exprs = [
        "target - sum(mass) AS gap",
        f"sum({free_mass}) AS h",
        *(f"sum(mass * features[{i}]) AS g{i}" for i in dims),
        *(f"sum({free_mass} * features[{i}]) AS h{i}" for i in dims),
        *(
            f"sum({free_mass} * features[{i}] * features[{j}]) AS h{i}_{j}"
            for i in dims
            for j in dims
        ),
    ]
    return weighted_cells.groupBy(sources.table.columns).agg(*map(F.expr, agg_exprs))


def _eliminate_sources(
    derivatives: DataFrame, n_moments: int
) -> tuple[DataFrame, float, np.ndarray, np.ndarray]:
    """Eliminate the source multipliers from the Newton system using the Schur complement.

    Returns the checkpointed derivatives, the maximum relative gap to a source target, and the
    tilt's per-word gradient and Hessian.
    """
    dims = range(n_moments)
    gradient_exprs = {
        f"g{i}": f"g{i} + coalesce(try_divide(h{i} * gap, h), 0)" for i in dims
    }
    hessian_exprs = {
        f"h{i}_{j}": f"h{i}_{j} - try_divide(h{i} * h{j}, h)"
        for i, j in product(dims, dims)
    }
    per_word = "coalesce(try_divide(sum({}), sum(target)), 0)"
    checkpointed, metrics = checkpoint_with_metrics(
        derivatives,
        error="coalesce(max(abs(gap) / greatest(target, 1)), 0)",
        **{
            name: per_word.format(term)
            for name, term in (gradient_exprs | hessian_exprs).items()
        },
    )
    hessian = np.reshape(
        [metrics[name] for name in hessian_exprs], (n_moments, n_moments)
    )
    return (
        checkpointed,
        metrics["error"],
        np.array([metrics[name] for name in gradient_exprs]),
        hessian,
    )


def _solve_dual(
    cells: DataFrame, targets: DataFrame, config: MixConfig
) -> tuple[Lookup, np.ndarray]:
    """Run Newton's method and return the sources with their ``multiplier``, and the tilt."""
    target = F.col("target")
    capacity = F.col("source_size") * config.max_copies
    initial = (
        F.when(target == 0, -math.inf).when(target == capacity, math.inf).otherwise(0.0)
    )
    state = targets.select(
        "source", "source_size", "n_docs", target, initial.alias("multiplier")
    )
    tilt = np.zeros(len(config.moments))
    for _ in range(MAX_STEPS):
        sources = Lookup.of(state, load="n_docs")
        derivatives = _compute_derivatives(cells, sources, config, tilt)
        checkpointed, error, gradient, hessian = _eliminate_sources(
            derivatives, len(tilt)
        )
        if error <= TOLERANCE and all(
            gradient**2 <= TOLERANCE**2 * (1 + hessian.diagonal())
        ):
            return sources, tilt

        step = -np.linalg.pinv(hessian) @ gradient
        step /= max(1, math.sqrt(abs(step @ gradient)))
        offset = " + ".join(
            ["0", *(f"h{i} * {value!r}D" for i, value in enumerate(step.tolist()))]
        )
        # A source's word count is linear in exp(multiplier), so take the Newton step in that space.
        source_step = "coalesce(log1p(try_divide(gap, h)), signum(gap))"
        next_multiplier = F.expr(
            f"multiplier + {source_step} - coalesce(try_divide({offset}, h), 0)"
        )
        state = checkpointed.withColumn("multiplier", next_multiplier).select(
            state.columns
        )
        tilt = tilt + step
    raise ValueError("no sampling rates meet both the source targets and the moments")


def _compute_priority_cutoffs(ranked: DataFrame, n_docs: int) -> DataFrame:
    """Compute the priority cutoff for extra copies that brings each source closest to its target.

    Word counts are aggregated into narrow priority bands, so only the band that contains the target
    needs to be sorted.
    """
    bands_per_unit = 2 ** (16 + n_docs // DOCUMENTS_PER_BAND).bit_length()
    banded = ranked.withColumn(
        "band", F.expr(f"double(floor(priority * {bands_per_unit}))")
    )
    band_totals = banded.groupBy("source", "target", "band").agg(
        *map(F.expr, ("sum(size) AS size", "sum(size * sure) AS taken"))
    )
    guaranteed_words = "sum(taken) OVER (PARTITION BY source)"
    preceding_words = "sum(size) OVER (PARTITION BY source ORDER BY band) - size"
    cutoff_bands = (
        band_totals.selectExpr(
            "source",
            "band",
            f"target - {guaranteed_words} - ({preceding_words}) AS missing",
        )
        .filter("missing > 0")
        .groupBy("source")
        .agg(F.max("band").alias("band"), F.min("missing").alias("missing"))
    )
    midpoint = "sum(size) OVER (PARTITION BY source ORDER BY priority) - size / 2"
    return (
        Lookup.of(cutoff_bands)
        .join(banded, ["source", "band"], match_nulls=["source"])
        .groupBy("source", "band", "missing", "priority")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "source",
            f"if({midpoint} > missing, priority, (band + 1) / {bands_per_unit}) AS bound",
        )
        .groupBy("source")
        .agg(F.min("bound").alias("cutoff"))
    )


@dataclass(frozen=True)
class MixPlan:
    """The fitted per-source parameters and tilt that determine each document's copy count."""

    recipe: MixConfig
    sources: Lookup
    tilt: np.ndarray

    def _decide(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        doc_stats = docs.select(passthrough_col, *self.recipe.measures())
        joined = self.sources.join(
            doc_stats, "source", match_nulls=["source"], spread_by=["draw"]
        )
        copies = F.expr("if(size > 0, sure + if(priority < cutoff, 1, 0), 0)")
        return joined.withColumns(self.recipe.rounding(self.tilt)).withColumn(
            "copies", copies
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each input row's size, rate and ``copies``, with its source's size and target."""
        columns = "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        return self._decide(docs, F.col("doc_id")).select(*columns)

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row by its copy count and keeping all columns."""
        with_copies = self._decide(docs, F.struct("*").alias("document"))
        return with_copies.select(
            F.inline(F.array_repeat("document", F.col("copies").cast("int")))
        )


def plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents with a ``source`` column, given ``weights(source, weight)``.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words get no copies. Each source ends up within half a document of its target. Rows with the
    same id and text count as one document for that bound, since they get the same number of copies
    in every run.
    """
    if config.scale < 0 or config.max_copies < 1:
        raise ValueError(
            "scale must not be negative, and max_copies must be 1 at least"
        )
    doc_stats, metrics = checkpoint_with_metrics(
        docs.select(config.measures()), n_docs="count(*)"
    )
    cells = checkpoint(
        doc_stats.groupBy("source", "log_prior", "features").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_docs")
        )
    )
    sources, tilt = _solve_dual(
        cells.drop("n_docs"), _allocate_word_targets(cells, weights, config), config
    )
    joined = sources.join(doc_stats, "source", match_nulls=["source"])
    cutoffs = Lookup.of(
        _compute_priority_cutoffs(
            joined.withColumns(config.rounding(tilt)), metrics["n_docs"]
        )
    )
    source_params = cutoffs.join(
        sources.table, "source", "left", match_nulls=["source"]
    )
    return MixPlan(config, Lookup.of(source_params, load="n_docs"), tilt)
