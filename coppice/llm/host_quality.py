"""Quality rules for documents and their source hosts, using only built-in Spark functions.

If most of a host's documents fail the rules, even those that pass are suspect. Raw failure rates could reject a host
for a single bad page, so each rate is shrunk toward the mean across hosts using a beta prior fitted to the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from coppice.llm.frames import skew_safe_join, unwrap_struct
from coppice.workspace import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_URL_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Short or repetitive documents are rejected outright; other rules only affect the host's rate."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    # Minimum and maximum weight of the prior, as an equivalent number of documents.
    prior_strength: tuple[float, float] = (5.0, 1000.0)


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    source_col: str = "source",
    keep_text: bool = True,
) -> DataFrame:
    """Add the :func:`text_signals` columns, ``host``, ``host_failure_rate`` and the ``kept`` flag.

    ``source_col`` holds a host name or a URL. A document is kept unless it fails the base rules or its host is rejected.
    If ``keep_text`` is false, the text is dropped before the signals are checkpointed for reuse.

    Null text has no words and fails. Documents without a source have no host and are evaluated individually. Every row
    counts, including duplicates; ids are ignored. Empty input gives an empty result.
    """
    signals = text_signals(col("text").cast("string"), rules)
    input_struct = struct("*") if keep_text else struct("*").dropFields("text")
    signals_df = checkpoint(
        docs.select(
            input_struct.alias("row"),
            extract_host(source_col).alias("host"),
            signals.alias("signals"),
        )
    )
    hosts_df = evaluate_hosts(signals_df.select("host", "signals.rule_failed"), rules)
    joined_df = skew_safe_join(
        signals_df,
        hosts_df.select("host", "host_failure_rate", "host_rejected"),
        "host",
        "left",
    )

    is_kept = ~col("signals.base_failed") & ~coalesce("host_rejected", lit(False))
    signal_cols = {
        name: col("signals").getField(name)
        for name in signals_df.schema["signals"].dataType.names
    }
    return unwrap_struct(
        joined_df,
        "row",
        **signal_cols,
        host=col("host"),
        host_failure_rate=col("host_failure_rate"),
        kept=is_kept
    )


def evaluate_hosts(
    outcomes_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate per-document ``rule_failed`` flags by ``host`` into counts, a smoothed rate and a rejection flag."""
    counts_df = checkpoint(
        outcomes_df.filter(isnotnull("host"))
        .groupBy("host")
        .agg(count("*").alias("n_documents"), count_if("rule_failed").alias("n_failed"))
    )
    prior = fit_prior(counts_df, *rules.prior_strength)
    rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_documents") + prior.strength
    )
    return counts_df.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_prior(
    counts_df: DataFrame, min_strength: float, max_strength: float
) -> BetaPrior:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate. Sampling variance is subtracted to estimate
    the true variance between hosts; the lower it is, the stronger the prior.
    """
    rate = col("n_failed") / col("n_documents")
    mean, variance, sampling_noise = counts_df.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def extract_host(source_col: str) -> Column:
    """Extract the lowercase host from a URL or host name, stripping user info, port and ``www.``; null if missing."""
    return nullif(
        regexp_extract(
            lower(trim(col(source_col).cast("string"))), _URL_HOST_PATTERN, 1
        ),
        lit(""),
    )


def text_signals(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of counts and rule outcomes for a whole text. Words are separated by ASCII whitespace.

    - ``n_words``: number of words. ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by n-grams that occur more than once in the text.
    - ``base_failed``: too short or too repetitive. ``rule_failed``: any rule failed, including the base rules.
    """
    text = coalesce(text, lit(""))

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": length(
                concat_ws("", regexp_extract_all(text, lit(_SYMBOL_PATTERN), 0))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words, rules.repeat_window),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def apply_rules(counts: Column) -> Column:
        n_words, (min_mean_length, max_mean_length) = (
            counts["n_words"],
            rules.mean_word_length,
        )
        base_failed = (n_words < rules.min_words) | (
            100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        other_failed = (
            (counts["n_symbols"] > rules.max_symbols_per_word * n_words)
            | (
                counts["n_dup_lines"]
                > rules.max_duplicate_line_share * counts["n_lines"]
            )
            | ~counts["word_chars"].between(
                min_mean_length * n_words, max_mean_length * n_words
            )
        )
        return counts.withField("base_failed", base_failed).withField(
            "rule_failed", base_failed | other_failed
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(
        _let(struct(words.alias("words"), lines.alias("lines")), compute_counts),
        apply_rules,
    )


def _repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Most texts skip the sort because their n-gram hashes are all distinct.
    """
    n_ngrams = size(words) - ngram_size + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )

    def get_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, index - 1)["text"],
                get(sorted_ngrams, index + 1)["text"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, index: least(
                start - get(repeat_starts, index - 1), lit(ngram_size)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            _let(
                _let(sort_array(transform(starts, get_ngram)), find_repeat_starts),
                count_covered_words,
            )
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in an array function, it would be recomputed per element."""
    return transform(array(value), lambda x: body(x))[0]
