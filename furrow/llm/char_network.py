"""A small character-level convolutional network that classifies a text span in context.

Characters are embedded, convolved, and max-pooled separately over the left context, the span and
the right context. A hidden layer combines the three. A long span is split into several windows,
each with its own context, and receives the maximum window score.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from furrow.llm.learning import sigmoid

Weights = dict[str, np.ndarray]
Span = tuple[str, int, int]

BEFORE, BODY, AFTER = 24, 48, 8
SYMBOLS = 128
EMBEDDING = 12
KERNEL = 5
FILTERS = 32
HIDDEN = 24
# Convolution outputs are assigned to a region by the position of the kernel's center character.
POOLING_REGIONS = (
    slice(0, BEFORE - KERNEL // 2),
    slice(BEFORE - KERNEL // 2, BEFORE + BODY - KERNEL // 2),
    slice(BEFORE + BODY - KERNEL // 2, None),
)
WINDOWS_PER_BATCH = 512


def iter_windows(spans: Sequence[Span]) -> Iterator[tuple[int, str]]:
    """Yield ``(span_index, window)`` for the padded windows that together cover each span."""
    for span_index, (text, start, end) in enumerate(spans):
        for body_start in [*range(start, end - BODY, BODY), max(start, end - BODY)]:
            body_end = min(body_start + BODY, end)
            before = text[max(body_start - BEFORE, 0) : body_start].rjust(BEFORE, "\0")
            after = text[body_end : body_end + AFTER].ljust(AFTER, "\0")
            yield span_index, before + text[body_start:body_end].ljust(
                BODY, "\0"
            ) + after


def encode_windows(windows: Sequence[str]) -> np.ndarray:
    """Encode windows as rows of ASCII codes, mapping non-ASCII characters to the last code."""
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32)
    return np.minimum(code_points, SYMBOLS - 1).reshape(-1, BEFORE + BODY + AFTER)


def init_weights(rng: np.random.Generator) -> Weights:
    def he_normal(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, np.sqrt(2 / fan_in), (fan_in, fan_out))

    weights = {
        "embedding": rng.normal(0, 0.3, (SYMBOLS, EMBEDDING)),
        "filters": he_normal(EMBEDDING * KERNEL, FILTERS),
        "filter_bias": np.zeros(FILTERS),
        "hidden": he_normal(len(POOLING_REGIONS) * FILTERS, HIDDEN),
        "hidden_bias": np.zeros(HIDDEN),
        "output": he_normal(HIDDEN, 1)[:, 0],
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, char_ids: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Return the margin (logit) of each window and the intermediate activations."""
    patches = sliding_window_view(weights["embedding"][char_ids], KERNEL, axis=1)
    patches = patches.transpose(0, 1, 3, 2).reshape(
        len(char_ids), -1, KERNEL * EMBEDDING
    )
    # Use one small matmul per window: a large one spawns threads, which stall under CPU contention.
    conv = patches @ weights["filters"] + weights["filter_bias"]
    pooled = np.maximum(
        np.hstack([conv[:, region].max(axis=1) for region in POOLING_REGIONS]), 0
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden @ weights["output"] + weights["output_bias"], (
        patches,
        conv,
        pooled,
        hidden,
    )


def compute_gradients(
    weights: Weights, char_ids: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss by backpropagation."""
    margins, (patches, conv, pooled, hidden) = forward(weights, char_ids)
    grad_margins = ((sigmoid(margins) - labels) / len(labels)).astype(margins.dtype)
    grad_hidden = np.outer(grad_margins, weights["output"]) * (hidden > 0)
    grad_pooled = grad_hidden @ weights["hidden"].T * (pooled > 0)
    grad_conv = np.zeros_like(conv)
    for region, grad_region in zip(
        POOLING_REGIONS, np.hsplit(grad_pooled, len(POOLING_REGIONS))
    ):
        max_indices = conv[:, region].argmax(axis=1, keepdims=True)
        np.put_along_axis(
            grad_conv[:, region], max_indices, grad_region[:, None], axis=1
        )
    grad_patches = (grad_conv @ weights["filters"].T).reshape(-1, EMBEDDING)
    patch_char_ids = (
        sliding_window_view(char_ids, KERNEL, axis=1).astype(np.intp).ravel()
    )
    return {
        "embedding": np.stack(
            [np.bincount(patch_char_ids, grad, SYMBOLS) for grad in grad_patches.T],
            axis=1,
        ),
        "filters": (patches.swapaxes(1, 2) @ grad_conv).sum(axis=0),
        "filter_bias": grad_conv.sum(axis=(0, 1)),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_margins,
        "output_bias": grad_margins.sum(keepdims=True),
    }


def train(
    spans: Sequence[Span], labels: np.ndarray, steps: int, batch_size: int = 48
) -> Weights:
    """Train with Adam and linear learning rate decay, using a fixed seed for reproducibility."""
    span_indices, windows = zip(*iter_windows(spans))
    char_ids = encode_windows(windows)
    labels = labels[list(span_indices)]
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(weights[name]) for name in weights} for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(labels), size=batch_size)
        step_size = (
            0.015 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, grad in compute_gradients(
            weights, char_ids[indices], labels[indices]
        ).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return weights


def predict_margins(weights: Weights, spans: Sequence[Span]) -> np.ndarray:
    """Return the maximum margin over each span's windows."""
    max_margins = np.full(len(spans), -np.inf)
    window_iter = iter_windows(spans)
    while batch := list(islice(window_iter, WINDOWS_PER_BATCH)):
        span_indices, windows = zip(*batch)
        np.maximum.at(
            max_margins,
            list(span_indices),
            forward(weights, encode_windows(windows))[0],
        )
    return max_margins
