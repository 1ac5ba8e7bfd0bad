"""Detect benchmark items in documents, even when numbers, names and units have been changed.

Texts are normalized to templates with typed placeholders for those values, and template windows are
joined by hash. Windows of an item and a document that match at the same relative offset form an
alignment, which is accepted if its substitutions are consistent: "Tom ... Tom" matches
"Ann ... Ann" but not "Ann ... Bob". Case, whitespace and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordkin.functions.evaluation import evaluate_once
from wordkin.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_on_document_key,
    sanitized_text,
)
from wordkin.operators.lookup import Lookup

# English number words, and units as they are written after a number (a plural s is optional).
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty
    fifty sixty seventy eighty ninety hundred thousand million
""".split()
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches ft foot feet yard
    mile mg g kg gram kilogram ton oz ounce lb pound ml l liter litre cup pint gallon sec second min
    minute h hr hour day week month year mph kph cent dollar euro yen percent degree
""".split()
UNIT_SIGNS = "%$€£¥°"

TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,][0-9]++)*+|[{UNIT_SIGNS}]"
# These patterns expect a space on both sides of each token.
NUMBER_PATTERN = rf" (?:[0-9][^ ]*+|(?i:{'|'.join(NUMBER_WORDS)})(?= ))"
UNIT_PATTERN = rf"<number> (?i:{'|'.join(UNIT_WORDS)})[sS]?(?= )"
NAME_PATTERN = r" \p{Lu}[\p{Ll}\p{M}]++(?= )"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` tokens or ``min_share`` of the
    item. An item shorter than a window must match in full. A window with fewer than
    ``min_literals`` literals (non-placeholder tokens) matches either verbatim, or as a template
    once widened to include that many, up to the whole item. An item with no literals, such as a
    bare arithmetic expression, has no identifying wording and must match verbatim. An item with
    fewer than ``min_literals`` tokens in total never matches. ``min_consistency`` is the fraction
    of an alignment's substitutions that must be one-to-one.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_share: float = 0.5
    min_consistency: float = 0.8


def tokens_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def to_template(tokens: Column) -> Column:
    """Substitute ``<number>``, ``<unit>`` and ``<name>`` placeholders and lowercase the tokens.

    Every capitalized word is treated as a name, since a name can also start a sentence.
    """
    text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
    for pattern, placeholder in (
        (NUMBER_PATTERN, " <number>"),
        (UNIT_PATTERN, "<number> <unit>"),
        (f" [{UNIT_SIGNS}]", " <unit>"),
        (NAME_PATTERN, " <name>"),
    ):
        text = F.regexp_replace(text, pattern, placeholder)
    return F.split(F.trim(F.lower(text)), " ")


def _window_ranges_sql(
    widths: str, first_start: str, last_start: str, widened: bool
) -> str:
    """Build SQL for the range of window starts for each width ``w``, omitting empty ranges."""
    range_sql = f"named_struct('width', w, 'first', {first_start}, 'last', {last_start}, 'widened', {widened})"
    return f"filter(transform({widths}, w -> {range_sql}), span -> span.first <= span.last)"


def _all_window_ranges(config: MatchConfig) -> Column:
    """Return the window ranges of a ``template``, given its literal positions in ``plain``.

    A window with too few literals is widened to the right, and separately to the left, until it has
    enough. The bounds depend only on its own tokens, so an item and its copy get the same windows.
    """
    window = config.window
    min_literals = config.min_literals

    def sequence_sql(low: str, high: str) -> str:
        return f"if({low} <= {high}, sequence({low}, {high}), array())"

    def flat_map_literals_sql(condition: str, ranges: str) -> str:
        indices = f"filter({sequence_sql('0', 'size(plain) - 1')}, i -> {condition})"
        return f"flatten(transform({indices}, i -> {ranges}))"

    # Positions of the first and last of min_literals literals from the i-th, and of their neighbors.
    prev_pos = "coalesce(get(plain, i - 1), -1)"
    first_pos = "plain[i]"
    last_pos, next_pos = (
        f"coalesce(get(plain, i + {n}), size(tokens))"
        for n in (min_literals - 1, min_literals)
    )

    def widened_ranges_sql(start: str, min_width: str, max_width: str) -> str:
        widths = sequence_sql(
            f"greatest({min_width}, {window + 1})", f"least({max_width}, widest)"
        )
        return _window_ranges_sql(widths, start, start, True)

    right_ranges = widened_ranges_sql(
        f"{last_pos} + 1 - w",
        f"{last_pos} - {first_pos} + 1",
        f"{last_pos} - {prev_pos}",
    )
    left_ranges = widened_ranges_sql(
        first_pos, f"{last_pos} - {first_pos} + 2", f"{next_pos} - {first_pos}"
    )
    # Windows that could match an entire item with too few literals.
    start_bounds = (
        f"greatest({prev_pos}, {first_pos} - w) + 1",
        f"least({first_pos}, {last_pos} - w)",
    )
    range_exprs = (
        _window_ranges_sql("widths", "0", "size(tokens) - w", False),
        flat_map_literals_sql(
            f"{next_pos} - {prev_pos} > {window + 1} AND i + {min_literals} <= size(plain)",
            f"concat({right_ranges}, {left_ranges})",
        ),
        flat_map_literals_sql(
            f"size(whole_widths) > 0 AND {last_pos} - {prev_pos} > array_min(whole_widths)",
            _window_ranges_sql("whole_widths", *start_bounds, True),
        ),
    )
    return F.concat(*map(F.expr, range_exprs))


def _explode_windows(
    df: DataFrame, keep_cols: Sequence[str], config: MatchConfig
) -> DataFrame:
    """Explode the ``tokens`` column into one row per window.

    ``df`` must also have ``widths`` (regular window widths), ``widest`` (the maximum width of a
    widened window) and ``whole_widths`` (the lengths of items with too few literals in total).
    """
    literal_positions = "filter(sequence(0, size(tokens) - 1), i -> NOT startswith(get(template, i), '<'))"
    windows_df = (
        df.filter(F.size("tokens") >= config.min_literals)
        .select("*", evaluate_once(to_template(F.col("tokens"))).alias("template"))
        .select("*", evaluate_once(F.expr(literal_positions)).alias("plain"))
        .select("*", evaluate_once(_all_window_ranges(config)).alias("spans"))
        .selectExpr("*", "inline(spans)")
        .selectExpr("*", "explode(sequence(first, last)) AS start")
        .selectExpr(
            *keep_cols,
            "start",
            "width",
            "widened",
            "concat_ws(' ', slice(template, start + 1, width)) AS pattern",
            "tokens",
        )
    )
    n_slots = "octet_length(pattern) - octet_length(replace(pattern, '<', ''))"
    is_sparse = f"width - ({n_slots}) < {config.min_literals}"
    # Inline the passage in the key; referencing its column would build it even for unused windows.
    passage = "lower(concat_ws(' ', slice(tokens, start + 1, width)))"
    return windows_df.selectExpr(
        "*",
        f"{is_sparse} AS sparse",
        f"{passage} AS passage",
        f"xxhash64(if(NOT widened AND {is_sparse}, {passage}, pattern)) AS key",
    ).drop("tokens")


def _build_benchmark_lookup(benchmark: DataFrame, config: MatchConfig) -> Lookup:
    """Build a lookup of every item's windows in original, lower and title case.

    The case variants are needed because casing determines which tokens are names. Title-case
    windows are not widened: every word becomes a name placeholder, so any heading would match.
    """
    items_df = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    item_text = F.array_join(tokens_of(F.col("text")), " ")
    case_variants = F.array(
        *map(tokens_of, (item_text, F.lower(item_text), F.initcap(item_text)))
    )
    tokenized_df = items_df.select(
        "item_id",
        F.xxhash64("text").alias("item_hash"),
        F.posexplode(case_variants).alias("spelling", "tokens"),
    ).selectExpr(
        "*",
        "size(tokens) AS item_tokens",
        f"array(least(size(tokens), {config.window})) AS widths",
        "if(spelling < 2, size(tokens), 0) AS widest",
        "if(spelling < 2, array(size(tokens)), array()) AS whole_widths",
    )
    windows_df = _explode_windows(
        tokenized_df, ["item_id", "item_hash", "item_tokens"], config
    )
    renamed_df = windows_df.withColumnsRenamed(
        {"start": "item_start", "passage": "item_passage"}
    )
    return Lookup.of(
        renamed_df.distinct(),
        widths="collect_set(if(widened, NULL, width))",
        widest="coalesce(max(width), 0)",
        whole_widths="collect_set(if(widened AND sparse, width, NULL))",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each ``benchmark(item_id, text)`` item it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``share`` (the fraction of the item's
    tokens matched) and ``reparameterised`` (whether any matched only as a template). Duplicate rows
    in either input count once.
    """
    if not 1 <= config.min_literals <= config.window < 64:
        raise ValueError("1 <= min_literals <= window < 64 must hold")
    benchmark_lookup = _build_benchmark_lookup(benchmark, config)
    tokenized_df = docs.select(
        *document_key(),
        evaluate_once(tokens_of(sanitized_text())).alias("tokens"),
        F.lit(benchmark_lookup.measures["widest"]).alias("widest"),
        *(
            F.lit(sorted(benchmark_lookup.measures[name]))
            .cast("array<int>")
            .alias(name)
            for name in ("widths", "whole_widths")
        ),
    )
    windows_df = _explode_windows(tokenized_df, DOCUMENT_KEY, config)
    matches_df = benchmark_lookup.join(
        windows_df.select(*DOCUMENT_KEY, "start", "key", "passage"), "key"
    )

    def union_arrays(array_expr: str) -> Column:
        return F.expr(f"array_distinct(flatten(collect_set({array_expr})))")

    pair_keys = [*DOCUMENT_KEY, "item_id", "item_hash", "item_tokens"]
    positions = "sequence(item_start, item_start + width - 1)"
    alignments_df = (
        matches_df.selectExpr(
            "*",
            "split(pattern, ' ') AS slot",
            "split(item_passage, ' ') AS asked",
            "split(passage, ' ') AS found",
        )
        .groupBy(*pair_keys, F.expr("start - item_start"))
        .agg(
            union_arrays(positions).alias("matched"),
            union_arrays(f"if(passage = item_passage, {positions}, NULL)").alias(
                "verbatim"
            ),
            union_arrays(
                "filter(arrays_zip(slot, asked, found), s -> s.slot LIKE '<%')"
            ).alias("slots"),
        )
    )
    n_one_to_one = (
        "least(size(array_distinct(slots.asked)), size(array_distinct(slots.found)))"
    )
    is_consistent = f"{n_one_to_one} >= {config.min_consistency} * size(slots)"
    return (
        alignments_df.groupBy(*pair_keys)
        .agg(
            F.size(union_arrays(f"if({is_consistent}, matched, verbatim)")).alias(
                "n_matched"
            ),
            F.size(union_arrays("verbatim")).alias("n_verbatim"),
        )
        .filter(
            f"n_matched >= least({config.min_tokens}, {config.min_share} * item_tokens)"
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "item_id",
            "n_matched / item_tokens AS share",
            "n_matched > n_verbatim AS reparameterised",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``n_reparameterised`` for each row.

    ``item_id`` and ``share`` describe the item with the highest coverage, breaking ties by lowest
    id. Null or empty documents and items never match.
    """
    leak_stats_df = (
        find_leaks(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("count_if(reparameterised) AS n_reparameterised"),
            F.expr("min_by(item_id, struct(-share, item_id)) AS item_id"),
            F.expr("max(share) AS share"),
        )
    )
    keys_df = docs.select(*document_key())
    joined_df = Lookup.of(leak_stats_df).join(
        keys_df, DOCUMENT_KEY, "left", match_nulls=["doc_id"]
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(n_reparameterised, 0) AS n_reparameterised",
        "item_id",
        "coalesce(share, 0D) AS share",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving duplicates and all columns."""
    contaminated_keys_df = (
        find_leaks(docs, benchmark, config).select(*DOCUMENT_KEY).distinct()
    )
    return join_on_document_key(
        docs, Lookup.of(contaminated_keys_df), "left_anti"
    ).select("document.*")
