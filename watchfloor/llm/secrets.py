"""Secret scanning in Spark SQL, using known patterns plus randomness tests for secrets in any other format.

Each long token is assigned its narrowest plausible encoding. Uniformity, runs and serial correlation tests then
check whether its symbols could be independent uniform samples from that alphabet. The first two tests are also
applied to its character classes (uppercase, lowercase and other). Words and identifiers fail these tests; keys pass.
The scan is conservative: a token is flagged as a secret unless randomness is rejected. The Benjamini-Hochberg
procedure sets the threshold to bound the expected fraction of unflagged tokens that are actually random. Test power
grows with token length, so each stratum (encoding and length bin) gets its own threshold, computed from all of its
tokens in the corpus.

The corpus is scanned twice and never shuffled. The only state between scans is one histogram of bounded size.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    exp,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from watchfloor.llm.frames import let, text_or_empty, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known patterns: a value assigned to a credential-like name, an access key id, and a long hexadecimal number.
_ASSIGNMENT_PATTERN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"

_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"

# Encodings, narrowest first, as pairs of an alphabet and a character class that the token must contain.
# Without the required class, a long word would be mistaken for a random string of letters.
_ENCODINGS = (
    (string.digits, r"\d"),
    (string.digits + "abcdef", r"\d"),
    (string.digits + "ABCDEF", r"\d"),
    ("234567" + string.ascii_uppercase, r"\d"),
    (string.digits + string.ascii_uppercase, r"\d"),
    (string.digits + string.ascii_lowercase, r"\d"),
    (string.digits + string.ascii_uppercase + string.ascii_lowercase, "."),
    ("-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase, "."),
    ("+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase, "."),
    ("+/-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase, "."),
)

# In words and identifiers, these character classes are neither evenly mixed nor randomly ordered.
_CHAR_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
_TEST_NAMES = ("uniformity", "runs", "serial", "class_uniformity", "class_runs")

# Five bins give an expected count of four symbols per bin for the shortest token.
_CHI_SQUARED_BINS = 5

# P-values are rounded up to 2 ** (-grade / 8) to keep the histogram of all tokens small.
_GRADES_PER_HALVING = 8
_MAX_GRADE = 512


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) structs sorted by start and then in ``KINDS`` order.

    Offsets are zero-based, end-exclusive and in code points. Spans of the same kind never overlap. An ``assign`` span
    runs from the name to the end of the value. A ``random`` span is omitted if a known-pattern match fully covers it.
    Null and empty texts get an empty array. Every occurrence of a token counts towards the thresholds.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    text = text_or_empty()
    thresholds = _grade_thresholds_by_stratum(docs, false_discovery_rate)

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def is_plausibly_random(token: Column) -> Column:
        return coalesce(
            _significance_grade(token) < try_element_at(thresholds, _stratum_id(token)),
            lit(True),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = concat(
        _find_match_spans(text, _ASSIGNMENT_PATTERN, "assign", is_long_enough),
        _find_match_spans(text, _ACCESS_KEY_PATTERN, "access"),
        _find_match_spans(text, _HEX_PATTERN, "hex"),
        _find_match_spans(text, _TOKEN_PATTERN, "random", is_plausibly_random),
    )
    secrets = transform(let(sort_array(spans), _drop_covered_spans), resolve_kind_name)
    return with_struct_fields(docs, struct(secrets.alias("secrets")), ["secrets"])


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous region of ``text`` covered by ``secrets`` with ``mask``. The spans must be sorted."""

    def apply_mask(max_ends: Column) -> Column:
        def get_preceding_text(span: Column, index: Column) -> Column:
            starts_new_region = (index == 0) | (span["start"] > max_ends[index])
            return when(
                starts_new_region,
                substr(text, max_ends[index] + 1, span["start"] - max_ends[index]),
            )

        return concat_ws(
            mask,
            transform(secrets, get_preceding_text),
            substr(text, element_at(max_ends, -1) + 1),
        )

    ends = array_prepend(transform(secrets, lambda span: span["end"]), 0)
    return when(
        size(secrets) > 0, let(_prefix_scan(ends, greatest), apply_mask)
    ).otherwise(text)


def randomness_tests(token: Column) -> Column:
    """Return a token's p-values under the null hypothesis that it is a random string in its encoding.

    The fields are ``uniformity``, ``runs`` and ``serial`` for its symbols, plus ``class_uniformity`` and ``class_runs``.
    """

    def run_tests(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet)
        tests = {
            "uniformity": _uniformity_test,
            "runs": _runs_test,
            "serial": _serial_test,
        }
        ranks = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - 1
        )
        proportions = lit([_char_class_proportions(chars) for chars, _ in _ENCODINGS])[
            _detect_encoding(token)
        ]

        def compute_p_values(inputs: Column) -> Column:
            symbol_p_values = (
                test(inputs["ranks"], alphabet_size).alias(name)
                for name, test in tests.items()
            )
            return struct(
                *symbol_p_values,
                *_char_class_tests(
                    token, [inputs["shares"][i] for i in range(len(_CHAR_CLASSES))]
                ),
            )

        return let(
            struct(ranks.alias("ranks"), proportions.alias("shares")), compute_p_values
        )

    return let(
        lit([alphabet for alphabet, _ in _ENCODINGS])[_detect_encoding(token)],
        run_tests,
    )


def _uniformity_test(ranks: Column, symbols: Column) -> Column:
    """Run Pearson's chi-squared test over five bins of the alphabet. The tail probability has a closed form."""

    def compute_bin_term(bin_index: Column) -> Column:
        low = floor(bin_index * symbols / _CHI_SQUARED_BINS)
        high = floor((bin_index + 1) * symbols / _CHI_SQUARED_BINS)
        expected = size(ranks) * (high - low) / symbols
        return (
            F.pow(
                size(F.filter(ranks, lambda rank: (rank >= low) & (rank < high)))
                - expected,
                2,
            )
            / expected
        )

    statistic = _array_sum(
        transform(sequence(lit(0), lit(_CHI_SQUARED_BINS - 1)), compute_bin_term)
    )
    return let(statistic / 2, lambda half: exp(-half) * (1 + half))


def _runs_test(ranks: Column, symbols: Column) -> Column:
    """Test the run count. In a random token, each adjacent pair crosses the alphabet's midpoint with probability 1/2."""
    n_pairs = size(ranks) - 1
    crossings = _sum_adjacent_pairs(
        ranks,
        lambda left, right: ((2 * left < symbols) != (2 * right < symbols)).cast("int"),
    )
    return _two_tailed_p_value((crossings - n_pairs / 2) / sqrt(n_pairs / 4))


def _serial_test(ranks: Column, symbols: Column) -> Column:
    """Test the serial correlation of adjacent symbols, using the mean and variance of the uniform distribution."""
    mean = (symbols - 1) / 2
    variance = (symbols * symbols - 1) / 12
    product_sum = _sum_adjacent_pairs(
        ranks, lambda left, right: (left - mean) * (right - mean)
    )
    return _two_tailed_p_value(product_sum / variance / sqrt(size(ranks) - 1))


def _char_class_proportions(alphabet: str) -> list[float]:
    return [
        len(re.findall(char_class, alphabet)) / len(alphabet)
        for char_class in _CHAR_CLASSES
    ]


def _char_class_tests(token: Column, proportions: list[Column]) -> list[Column]:
    """Apply chi-squared and runs tests to the three character classes. A single-class alphabet passes both."""
    length = F.length(token)
    chi_squared_terms = (
        zeroifnull(
            try_divide(
                F.pow(regexp_count(token, lit(char_class)) - length * proportion, 2),
                length * proportion,
            )
        )
        for char_class, proportion in zip(_CHAR_CLASSES, proportions)
    )
    p_same_pair, p_same_triple = (
        sum(F.pow(proportion, power) for proportion in proportions) for power in (2, 3)
    )
    transitions = (
        regexp_count(
            token, lit("|".join(f"{char_class}+" for char_class in _CHAR_CLASSES))
        )
        - 1
    )
    variance = (length - 1) * p_same_pair * (1 - p_same_pair) + 2 * (length - 2) * (
        p_same_triple - p_same_pair * p_same_pair
    )
    z_score = zeroifnull(
        try_divide(transitions - (length - 1) * (1 - p_same_pair), sqrt(variance))
    )
    return [
        exp(-sum(chi_squared_terms) / 2).alias("class_uniformity"),
        _two_tailed_p_value(z_score).alias("class_runs"),
    ]


def _sum_adjacent_pairs(
    ranks: Column, term: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(ranks) - 1
    return _array_sum(
        zip_with(F.slice(ranks, 1, n_pairs), F.slice(ranks, 2, n_pairs), term)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _two_tailed_p_value(z_score: Column) -> Column:
    """Return the two-tailed standard normal p-value, using Lin's approximation (Applied Statistics, 1989)."""
    return let(
        F.abs(z_score), lambda abs_z: exp(-0.717 * abs_z - 0.416 * abs_z * abs_z)
    )


def _detect_encoding(token: Column) -> Column:
    matches = [
        token.rlike(f"^(?=.*{required_class})[{re.escape(alphabet)}]+$")
        for alphabet, required_class in _ENCODINGS
    ]
    return reduce(
        lambda acc, index: acc.when(matches[index], index),
        range(1, len(matches)),
        when(matches[0], 0),
    )


def _stratum_id(token: Column) -> Column:
    """Return the id of a token's (encoding, length bin) pair. There are two bins per doubling of length."""
    return (
        floor(2 * log2(F.length(token))) * len(_ENCODINGS) + _detect_encoding(token)
    ).cast("int")


def _significance_grade(token: Column) -> Column:
    """Grade the evidence against a token being random. The tests are dependent, so a Bonferroni correction is used."""
    min_p_value = let(
        randomness_tests(token),
        lambda p_values: least(*(p_values[name] for name in _TEST_NAMES)),
    )
    adjusted_p_value = greatest(
        least(len(_TEST_NAMES) * min_p_value, lit(1.0)),
        lit(2.0 ** (-_MAX_GRADE / _GRADES_PER_HALVING)),
    )
    return floor(-_GRADES_PER_HALVING * log2(adjusted_p_value)).cast("int")


def _grade_thresholds_by_stratum(
    docs: DataFrame, false_discovery_rate: float
) -> Column:
    """Map each stratum to the minimum grade at which randomness is rejected. There are at most a few hundred strata."""
    tokens = docs.select(
        explode_outer(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)).alias("token")
    ).dropna()
    token = col("token")
    histogram = tokens.groupBy(
        _stratum_id(token).alias("stratum"), _significance_grade(token).alias("grade")
    ).count()
    stratum_window = Window.partitionBy("stratum")
    rejected_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("grade"))
    ) / F.sum("count").over(stratum_window)
    is_significant = (
        F.pow(2.0, -col("grade") / _GRADES_PER_HALVING)
        <= false_discovery_rate * rejected_fraction
    )
    thresholds = dict(
        histogram.withColumn("clears", is_significant)
        .filter("clears")
        .groupBy("stratum")
        .min("grade")
        .collect()
    )
    return map_from_arrays(
        lit([*thresholds]).cast("array<int>"),
        lit([*thresholds.values()]).cast("array<int>"),
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. Offsets are running sums of gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        def build_span(end: Column, match: Column) -> Column:
            start = end - F.length(match)
            span = struct(
                start.alias("start"),
                lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
            )
            return when(predicate(match), span) if predicate else span

        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return array_compact(
            zip_with(
                _prefix_scan(segment_lengths, lambda left, right: left + right),
                matches,
                build_span,
            )
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are fully covered by a known-pattern span earlier in the sort order."""

    def is_known_pattern(span: Column) -> Column:
        return span["kind"] < len(PATTERN_KINDS)

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, index: is_known_pattern(span)
            | (span["end"] > max_ends[index]),
        )

    pattern_ends = transform(
        spans, lambda span: when(is_known_pattern(span), span["end"]).otherwise(0)
    )
    return let(_prefix_scan(pattern_ends, greatest), filter_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with doubling strides. Appending one element at a time would be quadratic."""

    def apply_stride(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")

        def combine_with_earlier(total: Column, index: Column) -> Column:
            return when(
                index >= stride, combine(total, totals[index - stride])
            ).otherwise(total)

        return transform(totals, combine_with_earlier)

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, apply_stride
        )

    return let(values, scan)
