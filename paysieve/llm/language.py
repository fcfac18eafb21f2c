"""Language identification with a convolutional network over bytes (after Kim, 2014).

Filters of several widths slide over fixed-length windows of UTF-8 bytes. The max-pooled activations of each window
feed a softmax over languages, and a text's prediction is the length-weighted mean over its windows. The network is
trained in NumPy on a bounded sample and then applied in one scan, without a shuffle.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays
from paysieve.llm.fitting import minimise_with_adam, hash_to_uniform
from paysieve.llm.frames import apply_arrow_udf, stored, unique_column_name, with_fields

UNDETERMINED = "und"
# Inference batch size, small enough for the activations to stay in the CPU cache.
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class NetworkConfig:
    """Network and training hyperparameters.

    Training samples at most ``sample_rows`` excerpts of up to ``excerpt_chars``, with an equal quota per language.
    """

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 24
    window_bytes: int = 64
    sample_rows: int = 16_000
    excerpt_chars: int = 512
    steps: int = 400
    batch_windows: int = 128
    learning_rate: float = 0.03
    seed: int = 0


@dataclass
class LanguageModel:
    """Byte-level CNN classifier. ``taps[k, byte, filter]`` is the kernel weight for a byte at offset k of a filter."""

    languages: list[str]
    window_bytes: int
    taps: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def cut(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Extract lower-cased, space-padded windows, including the trailing bytes that the widest filter needs."""
        size = self.window_bytes + len(self.taps) - 1
        padded = np.append(
            arrays.translate_bytes(data, arrays.ASCII_LOWER), np.zeros(size, np.uint8)
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, size)[starts]
        windows[np.arange(size) >= lengths[:, None]] = ord(" ")
        return windows

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by window, position and filter."""
        return sum(
            tap[windows[:, offset : offset + self.window_bytes]]
            for offset, tap in enumerate(self.taps)
        )

    @cached_property
    def _pair_taps(self) -> np.ndarray:
        """Kernel weights pre-summed for every byte pair, which halves the number of lookups."""
        return (self.taps[0::2, :, None] + self.taps[1::2, None, :]).reshape(
            len(self.taps) // 2, 1 << 16, -1
        )

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Compute :meth:`responses` with ReLU and max pooling over positions, without materialising the full output."""
        byte_pairs = (windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]).T.copy()
        max_activations = np.zeros((len(windows), self.taps.shape[2]), np.float32)
        for position in range(self.window_bytes):
            activations = self._pair_taps[0].take(byte_pairs[position], axis=0)
            for pair_index in range(1, len(self._pair_taps)):
                activations += self._pair_taps[pair_index].take(
                    byte_pairs[position + 2 * pair_index], axis=0
                )
            np.maximum(max_activations, activations, out=max_activations)
        return max_activations

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = arrays.unpack_strings(texts)
        counts = -(-np.diff(offsets) // self.window_bytes)
        starts = np.repeat(
            offsets[:-1], counts
        ) + self.window_bytes * arrays.expand_ranges(0, counts)
        remaining_bytes = np.repeat(offsets[1:], counts) - starts
        windows = self.cut(data, starts, remaining_bytes)
        probs = np.zeros((len(starts), len(self.languages)))
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probs[batch] = self.softmax(self.pooled(windows[batch]))
        probs *= np.minimum(remaining_bytes, self.window_bytes)[:, None]
        probs = (
            arrays.range_sums(probs, arrays.lengths_to_offsets(counts))
            / np.maximum(np.diff(offsets), 1)[:, None]
        )
        predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
        return arrays.to_struct_array(
            lang_pred=predicted_langs, score=probs.max(axis=1).round(9)
        )


def train_language_model(
    labelled_df: DataFrame, config: NetworkConfig = NetworkConfig()
) -> LanguageModel:
    """Train the network on ``text`` and ``lang``, sampling rows by a hash of ``doc_id`` and ``text``.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    sample = _sample_excerpts(labelled_df, config)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    widths = np.repeat(config.widths, config.filters_per_width)
    tap_mask = (np.arange(widths.max() + widths.max() % 2)[:, None] < widths)[
        :, None, :
    ]
    model = LanguageModel(
        languages=languages.tolist(),
        window_bytes=config.window_bytes,
        taps=(rng.normal(0, 0.1, (len(tap_mask), 256, len(widths))) * tap_mask).astype(
            np.float32
        ),
        weights=rng.normal(0, 0.1, (len(widths), len(languages))),
        biases=np.zeros(len(languages)),
    )
    if not model.languages:
        return model

    # Truncate some training windows to mimic the partial window at the end of a text.
    data, offsets = arrays.unpack_strings(sample["text"])
    rows = rng.integers(len(labels), size=config.steps * config.batch_windows)
    lengths = np.minimum(
        rng.integers(4, 3 * config.window_bytes, len(rows)), np.diff(offsets)[rows]
    )
    windows = model.cut(
        data, rng.integers(offsets[rows], offsets[rows + 1] - lengths + 1), lengths
    )
    batches = zip(
        np.split(windows, config.steps),
        np.split(labels[rows], config.steps),
        strict=True,
    )

    def next_gradients() -> list[np.ndarray]:
        tap_grads, weight_grads, bias_grads = loss_gradients(model, *next(batches))
        return [tap_grads * tap_mask, weight_grads, bias_grads]

    minimise_with_adam(
        [model.taps, model.weights, model.biases],
        next_gradients,
        config.steps,
        config.learning_rate,
    )
    return model


def loss_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the taps, weights and biases."""
    activations = model.responses(windows)
    max_pos = activations.argmax(axis=1)
    pooled = np.maximum(activations.max(axis=1), 0)
    logit_grads = (
        model.softmax(pooled) - (labels[:, None] == np.arange(len(model.languages)))
    ) / len(labels)
    pool_grads = (logit_grads @ model.weights.T * (pooled > 0)).astype(np.float32)
    tap_grads = np.zeros_like(model.taps)
    for offset, grad in enumerate(tap_grads):
        np.add.at(
            grad,
            (
                np.take_along_axis(windows, max_pos + offset, axis=1),
                np.arange(grad.shape[1]),
            ),
            pool_grads,
        )
    return [tap_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def _sample_excerpts(labelled_df: DataFrame, config: NetworkConfig) -> pa.Table:
    valid_df = labelled_df.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts = stored(valid_df.groupBy("lang").count(), "languages")
    quota = config.sample_rows / max(lang_counts.count(), 1)
    n_starts = F.greatest(F.length("text") - config.excerpt_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text",
        (hash_to_uniform("text") * n_starts).cast("int") + 1,
        config.excerpt_chars,
    )
    excerpts_df = valid_df.select(
        "lang", excerpt.alias("text"), hash_to_uniform("doc_id", "text").alias("chance")
    )
    sampled_df = (
        excerpts_df.join(lang_counts, "lang")
        .filter(F.col("chance") * F.col("count") < quota)
        .distinct()
    )
    return sampled_df.orderBy("chance", "lang").limit(config.sample_rows).toArrow()


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    predicted = apply_arrow_udf(model.predict, "lang_pred string, score double", "text")
    return F.when(_has_letter(), predicted).otherwise(undetermined)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1), predicted from the full ``text`` only.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows get the same prediction. Empty input gives empty output.
    """
    return with_fields(docs, _predict_language(model))


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the unchanged rows of ``docs`` whose language is identified with a score of at least ``min_score``."""
    accepted_col = unique_column_name(docs, "_accepted")

    def flag_accepted(prediction: Column) -> dict[str, Column]:
        return {
            accepted_col: (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        }

    return (
        with_fields(docs, _predict_language(model), flag_accepted)
        .filter(accepted_col)
        .drop(accepted_col)
    )
