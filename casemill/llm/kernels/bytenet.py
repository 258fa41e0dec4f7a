"""Byte-level CNN classifier: embedding, multi-width convolutions, max pooling and softmax."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from casemill.llm.kernels.arrays import lengths_to_offsets, iter_text_slices
from casemill.llm.kernels.descent import Adam

WINDOW_BYTES = 64
_FILTER_WIDTHS = (1, 2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_WINDOWS_PER_STEP = 64


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and split them into zero-padded windows of `WINDOW_BYTES` bytes.

    Returns the windows and the index of each window's source text.
    """
    encoded = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    padded = [text + bytes(-len(text) % WINDOW_BYTES) for text in encoded]
    text_indices = np.repeat(
        np.arange(len(texts)), np.fromiter(map(len, padded), np.int64) // WINDOW_BYTES
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES),
        text_indices,
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return sliding byte patches with shape (position, window, maximum filter width)."""
    padded = np.zeros((WINDOW_BYTES + max(_FILTER_WIDTHS) - 1, len(windows)), np.intp)
    padded[:WINDOW_BYTES] = windows.T
    return sliding_window_view(padded, max(_FILTER_WIDTHS), axis=0)


class ByteNet:
    """Byte-level CNN. Narrow filters are stored at full width with extra taps masked to zero."""

    def __init__(self, n_classes: int, rng: np.random.Generator):
        widths = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        self._taps = (
            np.repeat(np.arange(max(_FILTER_WIDTHS)), _EMBEDDING_DIM)[:, None] < widths
        )
        initial_params = (
            rng.normal(size=(256, _EMBEDDING_DIM)) / 2,
            rng.normal(size=self._taps.shape)
            * self._taps
            / np.sqrt(widths * _EMBEDDING_DIM),
            np.zeros(len(widths)),
            np.zeros((len(widths), n_classes)),
            np.zeros(n_classes),
        )
        self.parameters = [param.astype(np.float32) for param in initial_params]

    def _forward(self, patches: np.ndarray) -> tuple[np.ndarray, ...]:
        embedding, filters, filter_bias, output_weights, output_bias = self.parameters
        inputs = embedding.take(patches, axis=0).reshape(-1, len(filters))
        conv_out = (inputs @ filters).reshape(WINDOW_BYTES, -1, filters.shape[1])
        pooled = np.maximum(conv_out.max(axis=0) + filter_bias, 0)
        logits = pooled @ output_weights + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (
            inputs,
            conv_out,
            pooled,
            exp_logits / exp_logits.sum(axis=1, keepdims=True),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        chunks = np.array_split(windows, 1 + 2 * len(windows) // _WINDOWS_PER_STEP)
        return np.concatenate(
            [self._forward(_extract_patches(chunk))[-1] for chunk in chunks]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        embedding, filters, _, output_weights, _ = self.parameters
        patches = _extract_patches(windows)
        inputs, conv_out, pooled, grad_logits = self._forward(patches)
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ output_weights.T) * (pooled > 0)
        grad_conv = np.zeros_like(conv_out)
        np.put_along_axis(
            grad_conv, conv_out.argmax(axis=0)[None], grad_pooled[None], axis=0
        )
        grad_conv = grad_conv.reshape(len(inputs), -1)
        grad_inputs = (grad_conv @ filters.T).reshape(-1, _EMBEDDING_DIM)
        byte_ids = patches.ravel()
        return [
            np.column_stack(
                [np.bincount(byte_ids, grad, len(embedding)) for grad in grad_inputs.T]
            ),
            (inputs.T @ grad_conv) * self._taps,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def train(texts: pa.Array, labels: np.ndarray, n_steps: int, seed: int) -> ByteNet:
    """Train a network on text windows using class-balanced sampling.

    About half of the windows are randomly truncated to mimic short texts and final windows.
    """
    rng = np.random.default_rng(seed)
    windows, text_indices = split_into_windows(texts)
    class_counts = np.bincount(labels[text_indices])
    class_order = np.argsort(labels[text_indices], kind="stable")
    offsets = lengths_to_offsets(class_counts)
    network = ByteNet(len(class_counts), rng)
    optimiser = Adam(network.parameters, rate=0.02, n_steps=n_steps)
    for _ in range(n_steps):
        targets = rng.integers(len(class_counts), size=_WINDOWS_PER_STEP)
        batch = windows[
            class_order[offsets[targets] + rng.integers(class_counts[targets])]
        ]
        batch *= np.arange(WINDOW_BYTES) < rng.integers(
            3, 2 * WINDOW_BYTES, size=(len(batch), 1)
        )
        optimiser.step(network.gradients(batch, targets))
    return network


def predictions(
    batches: Iterator[pa.Array],
    network: ByteNet,
    languages: Sequence[str],
    undetermined: str,
) -> Iterator[pa.Array]:
    """Predict each text's language by averaging window probabilities, weighted by letter count."""
    label_names = pa.array([*languages, undetermined])

    def predict(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        votes = np.zeros((len(texts), len(languages)))
        if has_letter.any():
            windows, text_indices = split_into_windows(
                pc.if_else(has_letter, texts, "")
            )
            is_letter_byte = (windows > 127) | (
                (windows >= ord("a")) & (windows <= ord("z"))
            )
            n_letters = np.count_nonzero(is_letter_byte, axis=1, keepdims=True)
            np.add.at(votes, text_indices, network.probabilities(windows) * n_letters)
        labels = np.where(has_letter, votes.argmax(axis=1), len(languages))
        score = votes.max(axis=1) / np.where(has_letter, votes.sum(axis=1), 1)
        return pa.StructArray.from_arrays(
            [label_names.take(labels), score], ["lang_pred", "score"]
        )

    for batch in batches:
        yield pa.concat_arrays([predict(texts) for texts in iter_text_slices(batch)])
