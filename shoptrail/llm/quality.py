"""Rule-based quality filtering for documents and their hosts.

A host whose pages mostly fail the rules is a spam farm or an auto-generated listing, and its
other pages are rarely better. A raw failure rate could reject a host for one bad page, so each
rate is shrunk towards a beta prior fitted to the rates of all hosts (empirical Bayes).

Only built-in Spark functions are used. Documents with a null host skip the host check, and
duplicate rows each count towards their host. See :mod:`shoptrail.llm.documents` for other edge
cases.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_parse_url,
    var_pop,
    when,
)

from shoptrail.llm.documents import (
    WORD_CHARACTER,
    document_key,
    join_document_results,
    keyed_rows,
    let,
    text_or_empty,
    split_words,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.storage.scratch import materialize

# Characters that are rare in prose and common in markup, tables and spam.
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = ("too_short", "repetitive", "symbol_heavy", "duplicate_lines", "odd_words")
ANY_RULE = "any_rule"

# Lower and upper bounds on the prior's weight in documents, regardless of variance between hosts.
PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and hosts. A value equal to its threshold passes.

    Only the first two reject a document directly. All violations count against its host.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Return a boolean column per rule that is true when a document's metrics violate it."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        dup_line_limit = self.max_duplicate_line_percent * col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * col("n_dup_lines") > dup_line_limit,
            "odd_words": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by mean and weight (a document pseudo-count)."""

    mean: float
    weight: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit the prior to raw host rates by the method of moments, excluding sampling variance.

        The rate of a host with n documents has variance ``mean * (1 - mean) * (r + (1 - r) / n)``,
        where ``r = 1 / (weight + 1)``.
        """
        min_weight, max_weight = PRIOR_DOCUMENTS
        bernoulli_var = mean * (1 - mean)
        excess_var = variance - bernoulli_var * mean_inverse_size
        weight = (
            bernoulli_var * (1 - mean_inverse_size) / excess_var - 1
            if excess_var > 1e-12
            else max_weight
        )
        return cls(mean, min(max(weight, min_weight), max_weight))

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.weight) / (n_docs + self.weight)


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without ``www.``. Return null if there is none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def evaluate_documents(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the quality metrics, host failure rate and ``kept`` flag for each row of ``docs``."""
    result_cols = ("base_failed", "kept", "host", "host_failure_rate", "host_rejected")
    return _apply_quality_rules(docs, host, thresholds).select(
        "doc.doc_id", *MEASURES, *result_cols
    )


def drop_rejected(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_documents` marks as ``kept``."""
    rejected = (
        _apply_quality_rules(docs, host, thresholds)
        .filter("NOT kept")
        .select("doc")
        .distinct()
    )
    return join_document_results(keyed_rows(docs, host), rejected, "anti").select(
        "row.*"
    )


def evaluate_hosts(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each host's document count, smoothed failure rate per rule and rejection flag."""
    return _aggregate_host_quality(
        _compute_document_metrics(docs, host, thresholds), thresholds
    )


def _apply_quality_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds
) -> DataFrame:
    metrics = materialize(_compute_document_metrics(docs, host, thresholds), "measures")
    hosts = _aggregate_host_quality(metrics, thresholds).select(
        "host", col(f"{ANY_RULE}_rate").alias("host_failure_rate"), "host_rejected"
    )
    return (
        lookup_join(metrics, hosts, ["host"], "left")
        .fillna({"host_rejected": False})
        .withColumn("base_failed", expr("too_short OR repetitive"))
        .withColumn("kept", expr("NOT (base_failed OR host_rejected)"))
    )


def _aggregate_host_quality(
    metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    rules = (*RULES, ANY_RULE)
    n_docs = col("documents")
    counts = [
        F.count("*").alias("documents"),
        *[count_if(rule).alias(rule) for rule in rules],
    ]
    hosts = materialize(
        metrics.dropna(subset="host").groupBy("host").agg(*counts), "hosts"
    )

    def compute_moments(rule: str) -> Column:
        rate = col(rule) / n_docs
        stats = avg(rate), var_pop(rate), avg(1 / n_docs)
        return array(*[coalesce(stat, lit(0.0)) for stat in stats]).alias(rule)

    moments = hosts.agg(*map(compute_moments, rules)).first()
    rates = [
        BetaPrior.from_moments(*moments[rule])
        .shrink(col(rule), n_docs)
        .alias(f"{rule}_rate")
        for rule in rules
    ]
    is_rejected = col(f"{ANY_RULE}_rate") > thresholds.max_host_failure_rate
    return hosts.select("host", "documents", *rates).withColumn(
        "host_rejected", is_rejected
    )


def _compute_document_metrics(
    docs: DataFrame, host: Column, thresholds: QualityThresholds
) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    nested_metrics = docs.select(
        document_key(host),
        host.cast("string").alias("host"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        let(split_words(text), _word_metrics).alias("of_words"),
        let(lines, _line_metrics).alias("of_lines"),
    )
    return (
        nested_metrics.select("doc", "host", "n_symbols", "of_words.*", "of_lines.*")
        .withColumns(thresholds.broken())
        .withColumn(ANY_RULE, greatest(*RULES))
    )


def _word_metrics(all_words: Column) -> Column:
    return _counts(
        n_words=size(all_words),
        word_chars=length(array_join(all_words, "")),
        n_repeat_words=let(_sorted_ngrams(all_words), _count_words_in_repeated_ngrams),
    )


def _line_metrics(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return _counts(n_lines=size(lines), n_dup_lines=n_duplicates)


def _counts(**counts: Column) -> Column:
    return struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def _sorted_ngrams(all_words: Column) -> Column:
    """Return word n-grams suffixed with their position, sorted so that duplicates are adjacent."""

    def build_ngram(first_word: Column, start: Column) -> Column:
        next_words = [all_words[start + offset] for offset in range(1, WINDOW_WORDS)]
        return concat_ws(" ", first_word, *next_words, start.cast("string"))

    n_ngrams = greatest(size(all_words) - WINDOW_WORDS + 1, lit(0))
    return sort_array(transform(F.slice(all_words, 1, n_ngrams), build_ngram))


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    def count_covered_words(ngrams: Column) -> Column:
        def get_repeated_positions(ngram: Column, index: Column) -> Column:
            start = substring_index(windows[index], " ", -1).cast("int")
            is_repeated = (ngram == get(ngrams, index - 1)) | (
                ngram == get(ngrams, index + 1)
            )
            return when(
                is_repeated, array(*[start + offset for offset in range(WINDOW_WORDS)])
            )

        return size(
            array_distinct(
                flatten(array_compact(transform(ngrams, get_repeated_positions)))
            )
        )

    ngrams = transform(
        windows, lambda window: substring_index(window, " ", WINDOW_WORDS)
    )
    return let(ngrams, count_covered_words)
