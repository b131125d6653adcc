"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Two base rules are fixed. Each additional rule rejects documents whose signal, a ratio from 0 to 1,
exceeds a cutoff calibrated per stratum on a labelled holdout set. With probability ``confidence``,
simultaneously across all strata, these rules together reject at most ``max_false_rejection`` of the
good documents that pass the base rules, provided the holdout is a random sample of those documents.

The guarantee uses an exact binomial bound. n good holdout documents divide their population into n + 1
statistically equivalent blocks (Tukey, 1947), and a cutoff that rejects k of the documents excludes at
most k + 1 blocks. Any b blocks cover more than a fraction p of the population with probability
P(Binomial(n, p) < b). That probability is capped at (1 - confidence) / strata (Bonferroni correction),
and the resulting budget of b blocks is split equally among the rules. The bound holds for every cutoff
within that budget, so the one that best separates the holdout is selected. Everything runs as Spark SQL.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.functions.sql import double, to_columns, stack, text
from ratewright.llm.corpus import ROW_KEY, TEXT, null_safe_group_key, clean_labels
from ratewright.llm.distributions import binomial_quantile
from ratewright.operators.joins import lookup_join
from ratewright.operators.ranking import top_n_per_group
from ratewright.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SIGNALS = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}

_SPACE = r"\x20\x09-\x0D"
# Signals are quantised into this many bins per unit, which bounds the histogram size per stratum.
_STEPS = 1000


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: the false rejection bound and the rules, as named SQL expressions over ``COUNTS``.

    Within the bound, rejecting one good document costs as much as accepting ``rejection_cost`` bad ones.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: float = 10.0
    signals: Mapping[str, str] = field(default_factory=SIGNALS.copy)

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0 < self.confidence < 1
            and self.signals
        ):
            raise ValueError(
                "The rejection limit and the confidence must lie between 0 and 1, with at least one rule."
            )

    def steps(self) -> dict[str, str]:
        """Return a SQL expression per rule that rounds its signal up to an integer bin index."""
        return {
            name: f"least(ceil({_STEPS} * ({signal})), {_STEPS})"
            for name, signal in self.signals.items()
        }


def count_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the ``COUNTS`` columns and ``base_failed`` per row, using only its text and no shuffle.

    Words are split on ASCII whitespace. A duplicate line is a non-blank line equal to an earlier one.
    Repeated words are those covered by a 5-gram that occurs more than once, including its first occurrence.
    """
    key_cols = "doc_id", "row_key", "stratum", "text_hash"
    # A regex lookahead extracts overlapping n-grams in compiled code, unlike a per-word lambda.
    ngram_pattern = f"(?=({'[^ ]++ ' * WINDOW_WORDS}))[^ ]++ "
    return (
        docs.selectExpr(
            "doc_id",
            ROW_KEY,
            f"string({stratum}) AS stratum",
            "xxhash64(text) AS text_hash",
            TEXT,
        )
        .selectExpr(
            *key_cols,
            f"array_remove(split(text, r'[{_SPACE}]+'), '') AS words",
            rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_SPACE}]') AS lines",
            "regexp_count(text, r'[#*$%&|<>]') AS n_symbols",
            r"regexp_count(text, r'\p{Lu}') AS n_capitals",
        )
        .selectExpr(
            "*",
            rf"regexp_extract_all(concat_ws(' ', words, ''), r'\G{ngram_pattern}') AS windows",
        )
        .selectExpr(
            "*",
            "size(words) AS n_words",
            "length(concat_ws('', words)) AS word_chars",
            "size(lines) AS n_lines",
            "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
            f"IF(size(array_distinct(windows)) = size(windows), 0, {_count_repeated_words('windows')}) AS n_repeat_words",
        )
        .selectExpr(*key_cols, *(f"bigint({name}) AS {name}" for name in COUNTS))
        .selectExpr(
            "*",
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed",
        )
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the ``cutoff`` and holdout rejection counts for each stratum and active rule.

    ``signals`` is the output of ``count_signals``, and label 1 marks good documents. All labelled rows are
    used, but texts are deduplicated because copies are not independent samples. A rule is omitted if it
    has no positive gain, or if the stratum has too few good documents to satisfy the bound.
    """
    unpivot_expr = stack(
        "rule, step",
        ((text(name), bin_expr) for name, bin_expr in config.steps().items()),
    )
    holdout = signals.filter("NOT base_failed").join(clean_labels(labels), "doc_id")
    histogram = materialize(
        holdout.select("stratum", "text_hash", "label", *COUNTS)
        .distinct()
        .selectExpr("stratum", "label", unpivot_expr)
        .groupBy("stratum", "rule", "step")
        .agg(*to_columns("count_if(label = 1) AS good", "count_if(label = 0) AS bad"))
    )
    alpha = (1 - config.confidence) / max(
        1, histogram.select("stratum").distinct().count()
    )
    max_blocks = binomial_quantile(
        "n_good", double(config.max_false_rejection), double(alpha)
    )
    desc_window = "PARTITION BY stratum, rule ORDER BY step DESC"
    candidates = histogram.selectExpr(
        "stratum",
        "rule",
        f"(step + lead(step) OVER ({desc_window})) DIV 2 AS last_step",
        "sum(good) OVER (PARTITION BY stratum, rule) AS n_good",
        f"sum(good) OVER ({desc_window}) AS good_rejected",
        f"sum(bad) OVER ({desc_window}) AS bad_rejected",
    )
    # Evaluate the bound only on each rule's lowest bin, then propagate it across the window partition.
    block_budget = f"max(IF(last_step IS NULL, {max_blocks}, NULL)) OVER (PARTITION BY stratum, rule)"
    valid_cutoffs = candidates.selectExpr(
        "*",
        f"bad_rejected - {double(config.rejection_cost)} * good_rejected AS gain",
        f"{block_budget} DIV {len(config.signals)} - 1 AS allowance",
    ).filter("gain > 0 AND good_rejected <= allowance")
    best_cutoffs = top_n_per_group(
        valid_cutoffs, ["stratum", "rule"], "gain DESC, last_step DESC"
    )
    return best_cutoffs.selectExpr(
        "stratum",
        "rule",
        f"last_step / {_STEPS} AS cutoff",
        "n_good",
        "allowance",
        "good_rejected",
        "bad_rejected",
    )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    config: RiskControl = RiskControl(),
) -> DataFrame:
    """Return ``doc_id``, ``COUNTS``, ``base_failed``, ``kept`` and ``failed_rules`` (calibrated rules only) per row.

    Each text is read once and never truncated. Null and empty texts have no words and fail the base rules.
    Null is treated as a separate stratum, and strata with too few labels use only the base rules. A signal
    equal to its cutoff passes. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input produces empty output. ``row_key`` is included for use with ``corpus.filter_by_verdicts``.
    """
    signals = materialize(count_signals(docs, stratum))
    cutoffs = materialize(
        calibrate_cutoffs(signals, labels, config)
        .groupBy(expr(null_safe_group_key("stratum")))
        .agg(
            *to_columns(
                "map_from_entries(collect_list(struct(rule, cutoff))) AS cutoffs"
            )
        )
    )
    failure_exprs = ", ".join(
        f"IF({bin_expr} / {_STEPS} > try_element_at(cutoffs, {text(name)}), {text(name)}, NULL)"
        for name, bin_expr in config.steps().items()
    )
    return (
        lookup_join(
            signals.selectExpr("*", null_safe_group_key("stratum")),
            cutoffs,
            "group_key",
            "row_key",
        )
        .selectExpr("*", f"concat_ws(',', {failure_exprs}) AS failed_rules")
        .selectExpr(
            "doc_id",
            *COUNTS,
            "base_failed",
            "NOT base_failed AND failed_rules = '' AS kept",
            "failed_rules",
            "row_key",
        )
    )


def _count_repeated_words(ngrams_col: str) -> str:
    """Build SQL that sorts n-grams to find duplicates and counts the words they cover, counting overlaps once."""
    sorted_ngrams = f"sort_array(transform({ngrams_col}, (content, start) -> struct(xxhash64(content), content, start)))"
    is_duplicate = "item.content IN (get(sorted, place - 1).content, get(sorted, place + 1).content)"
    # Bind the sorted array to a lambda variable so it is evaluated once rather than per element.
    starts = f"transform(array({sorted_ngrams}), sorted -> sort_array(filter(sorted, (item, place) -> {is_duplicate}).start))[0]"
    return (
        f"aggregate({starts}, named_struct('n', 0, 'last', -{WINDOW_WORDS}), "
        f"(s, start) -> named_struct('n', s.n + least({WINDOW_WORDS}, start - s.last), 'last', start)).n"
    )
