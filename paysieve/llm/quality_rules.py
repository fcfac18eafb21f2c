"""Quality rules in plain Spark SQL: surface statistics, and a likelihood ratio of hashed n-grams.

Unigrams and bigrams of words and punctuation runs are hashed into a fixed number of buckets (Xie et al., 2023).
One multinomial over the buckets is fitted on trusted documents and one on the whole raw corpus. A document's score
is the mean log ratio of the two over its n-grams. Fitting shuffles only bucket counts, and scoring needs no shuffle.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.fitting import bounded_sample
from paysieve.llm.frames import let, null_as_empty, with_fields

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
# Log ratios are quantised to integer multiples of this unit, so that scores do not depend on summation order.
_RATIO_UNIT = 1e-4


@dataclass(frozen=True)
class QualityLimits:
    """``min_log_ratio`` is in nats per n-gram; at -0.1, an n-gram is about 10% less likely in trusted text."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.1


def fit_log_ratios(
    docs: DataFrame,
    trusted_df: DataFrame,
    num_buckets: int = 1 << 14,
    smoothing: float = 10.0,
    max_trusted_rows: int = 500_000,
) -> list[float]:
    """Return, for each bucket, the log ratio of its probability in the trusted documents to that in all ``docs``.

    ``trusted_df`` lists the ``doc_id`` of good documents; at most ``max_trusted_rows`` are sampled and broadcast.
    The raw counts cover every document. They are scaled to the trusted total before ``smoothing`` is added to both
    counts of each bucket, so low-count buckets are neutral. Without trusted text, every log ratio is 0.
    """
    trusted_ids_df = trusted_df.select("doc_id").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = bounded_sample(trusted_ids_df, max_trusted_rows).withColumn(
        "trusted", F.lit(True)
    )
    flagged_df = docs.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id", "left"
    )
    ngrams_df = flagged_df.select(
        "trusted", F.explode(_ngram_hashes(F.col("text"))).alias("hash")
    )
    counts = (
        ngrams_df.groupBy(F.pmod("hash", F.lit(num_buckets)))
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )

    scale = sum(trusted_count for _, trusted_count, _ in counts) / max(
        sum(raw_count for _, _, raw_count in counts), 1
    )
    log_ratios = [0.0] * num_buckets
    for bucket, trusted_count, raw_count in counts:
        log_ratios[bucket] = math.log(
            (trusted_count + smoothing) / (raw_count * scale + smoothing)
        )
    return log_ratios


def apply_quality_rules(
    docs: DataFrame, log_ratios: list[float], limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Evaluate the quality rules on each full ``text``. Words are delimited by ASCII whitespace. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a window of ``repeat_window`` words that occurs more than once in the text;
    - ``base_failed``: too few words, or too many of them repeated;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams, 0 if it has none;
    - ``kept``: not ``base_failed``, and ``log_ratio`` meets its threshold. A value equal to a threshold passes.

    Null is treated as empty text, which has zero counts and fails. Rows are evaluated independently, so duplicate
    rows get the same result and empty input yields empty output.
    """
    text = null_as_empty("text")

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_windows(words, limits.repeat_window),
        }
        return F.struct(
            F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            ).alias("counts"),
            let(
                _ngram_hashes(text), lambda hashes: _mean_log_ratio(hashes, log_ratios)
            ).alias("log_ratio"),
        )

    def apply_thresholds(metrics: Column) -> dict[str, Column]:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        counts = {name: metrics["counts"][name] for name in names}
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > limits.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < limits.min_words) | is_repetitive
        passes_rules = ~base_failed & (metrics["log_ratio"] >= limits.min_log_ratio)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": passes_rules,
            "log_ratio": metrics["log_ratio"],
        }

    return with_fields(docs, let(_split_words(text), compute_metrics), apply_thresholds)


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace. A single-character split is much faster than matching each word with a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _ngram_hashes(text: Column) -> Column:
    def append_bigrams(unigrams: Column) -> Column:
        next_unigrams = F.slice(unigrams, 2, F.size(unigrams))
        return F.concat(
            unigrams,
            F.transform(
                next_unigrams,
                lambda second, index: unigrams[index] * 1_000_003 + second,
            ),
        )

    tokens = _split_words(F.regexp_replace(text, r"\p{Punct}+", " $0 "))
    return let(F.transform(tokens, F.crc32), append_bigrams)


def _mean_log_ratio(hashes: Column, log_ratios: list[float]) -> Column:
    quantised_ratios = F.from_json(
        F.lit(json.dumps([round(ratio / _RATIO_UNIT) for ratio in log_ratios])),
        "array<long>",
    )
    num_buckets = F.lit(len(log_ratios))
    total = F.aggregate(
        hashes,
        F.lit(0).cast("long"),
        lambda acc, x: acc + quantised_ratios[F.pmod(x, num_buckets)],
    )
    return total * _RATIO_UNIT / F.greatest(F.size(hashes), F.lit(1))


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_windows(words: Column, width: int) -> Column:
    """Count the words covered by repeated windows. Only windows with matching checksums are compared as text."""

    def build_window_keys(word_hashes: Column) -> Column:
        """Pack each window into a long, with the checksum in the high 32 bits and the start index in the low 32."""

        def pack_key(last_hash: Column, start: Column) -> Column:
            checksum = sum(
                (
                    word_hashes[start + offset] * (2 * offset + 3)
                    for offset in range(width - 1)
                ),
                last_hash,
            )
            return F.shiftleft(checksum, 32) + start

        return F.transform(F.slice(word_hashes, width, F.size(word_hashes)), pack_key)

    def extract_window(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, width)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(width)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    candidates = _elements_with_duplicate_keys(
        let(F.transform(words, F.crc32), build_window_keys),
        lambda key: F.shiftright(key, 32),
    )
    duplicates = _elements_with_duplicate_keys(
        F.transform(candidates, extract_window), lambda window: window["words"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _elements_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` is not unique. Sorting the elements must also sort their keys."""

    def find_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, index - 1)),
                key(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(F.sort_array(values), find_duplicates)
