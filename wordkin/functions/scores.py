"""Word association scores computed from unit-level occurrence and co-occurrence counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Notation: n = total units, a and b = units containing each word, c = units containing both.
SIMILARITY_TERMS = (
    "({c} / {n}) * ln({c} * {n} / ({a} * {b}))",
    "(({a} - {c}) / {n}) * ln(({a} - {c} / {n}) * ({n} * {n}) / ({a} * ({n} - {b})))",
    "(({b} - {c}) / {n}) * ln(({b} - {c} / {n}) * ({n} * {n}) / (({n} - {a}) * {b}))",
    "(({n} - {c}) / {n}) * ln(({n} - {c} / {n}) * ({n} * {n}) / (({n} - {a}) * ({n} - {b})))",
)

# The 2x2 contingency table as (cell count, row total, column total).
CONTINGENCY_CELLS = (
    ("{c}", "{a}", "{b}"),
    ("({a} - {c})", "{a}", "({n} - {b})"),
    ("({b} - {c})", "({n} - {a})", "{b}"),
    ("({n} - {a} - {b} + {c})", "({n} - {a})", "({n} - {b})"),
)

IN_EVERY_UNIT = "({a} = {n} OR {b} = {n})"
PMI = "ln({c} * {n} / ({a} * {b}))"
MEASURES = {
    "pmi": PMI,
    "npmi": "CASE WHEN {c} = {n} THEN 1D ELSE " + PMI + " / ln({n} / {c}) END",
    "jaccard": "{c} / ({a} + {b} - {c})",
    "confidence_ab": "{c} / {a}",
    "confidence_ba": "{c} / {b}",
    "chi_square": (
        "try_divide({n} * pow({c} * {n} - {a} * {b}, 2), {a} * {b} * ({n} - {a}) * ({n} - {b}))"
    ),
}


def _symmetric_sum(both: str, only_a: str, only_b: str, neither: str) -> str:
    """Build a SQL sum of four terms whose result is bit-identical when the words are swapped."""
    return f"{both} + ({only_a} + {only_b}) + {neither}"


@dataclass(frozen=True)
class Scores:
    """Builder for score expressions over the four named count columns."""

    n_a: str = "n_a"
    n_b: str = "n_b"
    n_ab: str = "n_ab"
    n_units: str = "n_units"

    def _column(self, formula: str) -> Column:
        # Cast to double: products of counts overflow bigint at about three billion units.
        counts = {"a": self.n_a, "b": self.n_b, "c": self.n_ab, "n": self.n_units}
        return F.expr(
            formula.format(**{key: f"double({name})" for key, name in counts.items()})
        )

    def similarity(self) -> Column:
        """The four-term score of ``similarities.dat``.

        It is null for words that never meet and NaN if either word is in every unit. Although it
        resembles mutual information, it can fall as two words become more closely associated, so
        rank by :meth:`mutual_info` instead.
        """
        return self._column(f"""
            CASE WHEN {{c}} = 0 THEN NULL
                 WHEN {IN_EVERY_UNIT} THEN double('NaN')
                 ELSE {_symmetric_sum(*SIMILARITY_TERMS)} END
        """)

    def similarity_terms(self) -> list[Column]:
        """Return the terms ``t1`` to ``t4``. Only ``t1`` is defined when the score is NaN."""
        first, *others = SIMILARITY_TERMS
        terms = [
            first,
            *(f"CASE WHEN NOT {IN_EVERY_UNIT} THEN {term} END" for term in others),
        ]
        return [
            self._column(f"{term} AS t{number}") for number, term in enumerate(terms, 1)
        ]

    def mutual_info(self) -> Column:
        """Return the mutual information, in nats, between the two words' occurrence indicators."""
        terms = (
            f"if({cell} = 0, 0D, ({cell} / {{n}}) * ln({cell} * {{n}} / ({row} * {column})))"
            for cell, row, column in CONTINGENCY_CELLS
        )
        return self._column(f"least(greatest({_symmetric_sum(*terms)}, 0D), ln(2))")

    def measure(self, name: str) -> Column:
        """Return one of :data:`MEASURES`, aliased as ``name``."""
        return self._column(f"{MEASURES[name]} AS {name}")

    def above_chance(self) -> Column:
        """Return whether the words co-occur more often than expected under independence.

        The comparison uses doubles and falls back to exact decimal arithmetic on ties.
        """
        observed, expected = "{c} * {n}", "{a} * {b}"
        exact_sql = (
            f"cast({self.n_ab} AS decimal(19)) * {self.n_units}"
            f" > cast({self.n_a} AS decimal(19)) * {self.n_b}"
        )
        return self._column(
            f"if({observed} = {expected}, {exact_sql}, {observed} > {expected})"
        )


PAIR_SCORES = Scores()
