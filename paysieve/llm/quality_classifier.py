"""Document quality scoring with a conditional random field (CRF) that labels every line good or bad.

A line's features cover its composition, how much of it is repeated within the document, and the same features of the
adjacent lines. In training, lines inherit their document's label. A document's score is the length-weighted mean
probability that its lines are good. Scoring is a single scan without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.chain_crf import LinearChainCRF, fit_crf
from paysieve.llm.fitting import bounded_sample, hash_to_uniform
from paysieve.llm.frames import null_as_empty, apply_arrow_udf, with_fields

_IN_LINE = arrays.build_byte_class_table(rb"[^\n]")
_SENTENCE_END = arrays.build_byte_class_table(rb"[.!?\"]")
# Byte classes whose proportions are used as line features. Each byte is assigned to the first class it matches.
_BYTE_KINDS = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"\s",
    rb"[\x80-\xFF]",
    rb"[.,;:]",
    rb"[!?]",
    rb"[#*$%&|<>]",
    rb".",
)
_KIND_OF_BYTE = bytes(
    np.argmax(
        [list(arrays.build_byte_class_table(pattern)) for pattern in _BYTE_KINDS],
        axis=0,
    ).tolist()
)
_NUM_FEATURES = 1 + 3 * (len(_BYTE_KINDS) + 9)


@dataclass(frozen=True)
class LineModelConfig:
    """Training uses at most ``sample_rows`` documents and at most ``sample_lines`` consecutive lines from each."""

    sample_rows: int = 5_000
    sample_lines: int = 48
    penalty: float = 0.3
    steps: int = 250


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per non-empty line, the per-text row offsets, and the line lengths."""
    lines, offsets = arrays.split(texts, _IN_LINE)
    data, byte_offsets = arrays.unpack_strings(lines)
    lengths = np.diff(byte_offsets)
    text_ids = arrays.offsets_to_segment_ids(offsets)
    bin_indices = arrays.offsets_to_segment_ids(byte_offsets) * len(
        _BYTE_KINDS
    ) + arrays.translate_bytes(data, _KIND_OF_BYTE)
    class_counts = np.bincount(
        bin_indices, minlength=len(lines) * len(_BYTE_KINDS)
    ).reshape(-1, len(_BYTE_KINDS))

    words, word_offsets = arrays.split(lines, arrays.NOT_WHITE_SPACE)
    word_counts = np.maximum(np.diff(word_offsets), 1)
    word_lengths = np.diff(arrays.unpack_strings(words)[1])
    hashes = arrays.hash_strings(words)
    line_ids = arrays.offsets_to_segment_ids(word_offsets)
    starts = np.flatnonzero(line_ids[:-2] == line_ids[2:])
    trigram_hashes = arrays.chain(
        arrays.chain(hashes[starts], hashes[starts + 1]), hashes[starts + 2]
    )
    is_repeated_trigram = np.zeros(len(words), bool)
    is_repeated_trigram[starts] = (
        _count_occurrences(trigram_hashes, text_ids[line_ids[starts]]) > 1
    )
    line_occurrences = _count_occurrences(arrays.hash_strings(lines), text_ids)

    line_features = np.column_stack(
        [
            np.sqrt(class_counts / lengths[:, None]),
            np.log(lengths) / 5 - 1,
            np.log(lengths / word_counts) - 2,
            arrays.range_sums(word_lengths <= 3, word_offsets) / word_counts,
            arrays.range_sums(
                ~arrays.run_start_mask(hashes) & ~arrays.run_start_mask(line_ids),
                word_offsets,
            )
            / word_counts,
            arrays.range_sums(is_repeated_trigram, word_offsets) / word_counts,
            arrays.translate_bytes(data[byte_offsets[1:] - 1], _SENTENCE_END),
            line_occurrences > 1,
            1 - 1 / line_occurrences,
            (line_occurrences > 1) * np.log(lengths) / 5,
        ]
    )
    is_first = arrays.run_start_mask(text_ids)
    is_last = arrays.run_start_mask(text_ids[::-1])[::-1]
    context_features = [
        np.roll(line_features, 1, axis=0) * ~is_first[:, None],
        np.roll(line_features, -1, axis=0) * ~is_last[:, None],
    ]
    return (
        np.column_stack(
            [np.ones(len(line_features)), line_features, *context_features]
        ),
        offsets,
        lengths,
    )


def _count_occurrences(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each hash within its text."""
    _, inverse, counts = np.unique(
        arrays.chain(text_ids.view(np.uint64), hashes),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse]


def train_line_model(
    docs: DataFrame, labels: DataFrame, config: LineModelConfig = LineModelConfig()
) -> LinearChainCRF:
    """Train the CRF on the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, quality).

    Other labels and null ids are ignored. Rows are deduplicated, and a document with both labels is used for both
    classes. Without training data, the model predicts a probability of 0.5 for every line.
    """

    def sample_line_features(texts: pa.Array, random_values: pa.Array) -> pa.Array:
        features, offsets, _ = extract_line_features(texts)
        counts = np.minimum(np.diff(offsets), config.sample_lines)
        starts = offsets[:-1] + (
            random_values.to_numpy() * (np.diff(offsets) - counts + 1)
        ).astype(np.int64)
        sampled_features = features[arrays.expand_ranges(starts, counts)].astype(
            np.float32
        )
        return arrays.pack_strings(
            sampled_features.ravel(), arrays.lengths_to_offsets(counts * _NUM_FEATURES)
        )

    train_labels_df = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )
    train_labels_df = bounded_sample(
        train_labels_df.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        config.sample_rows,
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(train_labels_df), "doc_id"
    )
    sample_key = hash_to_uniform("doc_id", null_as_empty("text"), "quality")
    features_df = with_fields(
        labelled_df,
        apply_arrow_udf(sample_line_features, "binary", "text", sample_key),
        lambda packed: {"features": packed},
    )
    distinct_df = features_df.select(
        sample_key.alias("chance"), "quality", "features"
    ).distinct()
    sample = distinct_df.orderBy("chance").limit(config.sample_rows).toArrow()

    data, byte_offsets = arrays.unpack_strings(sample["features"])
    features = data.view(np.float32).reshape(-1, _NUM_FEATURES).astype(np.float64)
    offsets = byte_offsets // (4 * _NUM_FEATURES)
    line_labels = np.repeat(
        sample["quality"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    return _fit_standardised(features, offsets, line_labels, config)


def _fit_standardised(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: LineModelConfig,
):
    """Fit on standardised features so they are regularised equally; adjacent-line features are scaled by 0.5."""
    if not len(features):
        return LinearChainCRF(np.zeros(_NUM_FEATURES), np.zeros((2, 2)))
    num_line_features = _NUM_FEATURES // 3
    scales = np.append(
        1,
        np.outer(
            [1, 0.5, 0.5],
            1 / (features[:, 1 : 1 + num_line_features].std(axis=0) + 0.02),
        ),
    )
    means = np.append(0, features[:, 1:].mean(axis=0))
    model = fit_crf(
        (features - means) * scales, offsets, labels, config.penalty, config.steps
    )
    weights = model.weights * scales
    weights[0] -= weights @ means
    return LinearChainCRF(weights, model.transitions)


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``line_scores``, the probability of each non-empty line being good.

    Scores depend only on the full ``text``. Text that is null or contains only newlines scores 0. Duplicate rows get
    the same score, and empty input yields empty output.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features, offsets, lengths = extract_line_features(texts)
        line_scores = model.marginals(features, offsets)
        scores = arrays.range_sums(line_scores * lengths, offsets) / np.maximum(
            arrays.range_sums(lengths, offsets), 1
        )
        return arrays.to_struct_array(
            score=scores.round(12),
            line_scores=arrays.to_list_array(line_scores.round(12), offsets),
        )

    return with_fields(
        docs,
        apply_arrow_udf(score_batch, "score double, line_scores array<double>", "text"),
    )
