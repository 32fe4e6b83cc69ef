"""A CNN classifier for full texts (Kim, 2014), small enough to train in NumPy.

A word's embedding is the sum of the hashed embeddings of the word and its stems, so unseen
inflections resemble known ones. Filters of several widths are convolved over the words, k-max pooling
keeps each filter's top activations (Kalchbrenner et al., 2014), and a linear layer maps them to a
logit. Using k > 1 distinguishes multiple insults from the single spurious match expected in long texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quayside.llm.training import Adam, sigmoid
from quayside.llm.words import (
    Block,
    iter_blocks,
    hashes_to_buckets,
    mix_hashes,
    windows,
)

_BUCKET_BITS = 19
_EMBEDDING_DIM = 8
_STEM_LENGTHS = range(3, 9)
_KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_POOL_TOP_K = 3
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
_WINDOW, _OVERLAP = 1 << 16, 1 << 10
_DENSE_RATE, _EMBEDDING_RATE = 0.01, 0.1
_SMOOTHING = 2


@dataclass(frozen=True)
class TextCnn:
    """Parameters of the text CNN.

    Each filter is zero-padded to ``_MAX_KERNEL_WIDTH`` and has one ``output`` weight per pooled activation.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the logit of each text.

        Long texts are pooled over overlapping windows. Texts with no words consist only of padding.
        """
        pooled = np.full((len(texts), _POOL_TOP_K, len(self.filters)), -np.inf)
        for block in iter_blocks(windows(texts, _WINDOW, _OVERLAP)):
            patches, starts, _ = self._patches(_word_buckets(block), block.word_counts)
            text_indices, first_windows = np.unique(block.owners, return_index=True)
            # Only the first text can continue from an earlier block, so include its running top-k when pooling.
            activations = np.hstack(
                [
                    pooled[text_indices[0]].T.astype(self.filters.dtype),
                    self.filters @ patches.T,
                ]
            )
            pooled[text_indices] = _k_max_pool(
                activations, np.append(0, starts[first_windows[1:]] + _POOL_TOP_K)
            )
        return (np.maximum(pooled + self.filter_bias, 0) * self.output).sum(
            axis=(1, 2)
        ) + self.output_bias

    def gradients(
        self, texts: Sequence[np.ndarray], targets: np.ndarray
    ) -> tuple[np.ndarray, "TextCnn"]:
        """Return embedding bucket indices and the gradient of the mean logistic loss over encoded texts.

        Only words selected by pooling receive a gradient, so the gradient's ``embeddings`` are sparse,
        with one row per returned bucket index.
        """
        words = np.concatenate(texts)
        patches, starts, positions = self._patches(
            words, np.array([len(text) for text in texts])
        )
        activations = self.filters @ patches.T
        pooled = _k_max_pool(activations.copy(), starts)
        segments = zip(
            starts, np.split(activations, starts[1:], axis=1), pooled, strict=True
        )
        pool_indices = np.array(
            [
                start + (segment == top_k[..., None]).argmax(axis=2)
                for start, segment, top_k in segments
            ]
        )
        hidden = np.maximum(pooled + self.filter_bias, 0)
        errors = (
            sigmoid(np.tensordot(hidden, self.output) + self.output_bias) - targets
        ) / len(texts)
        hidden_grad = errors[:, None, None] * self.output * (hidden > 0)
        patch_grad = (hidden_grad[..., None] * self.filters).reshape(-1, _EMBEDDING_DIM)
        word_by_position = np.full(len(patches) + _MAX_KERNEL_WIDTH, -1)
        word_by_position[positions] = np.arange(len(words))
        word_indices = word_by_position[
            (pool_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH)).ravel()
        ]
        filter_grad = (
            np.einsum("tpf,tpfd->fd", hidden_grad, patches[pool_indices])
            * _kernel_mask()
        )
        embedding_grad = np.repeat(
            patch_grad[word_indices >= 0], words.shape[1], axis=0
        )
        output_grad = np.tensordot(errors, hidden, 1)
        gradient = TextCnn(
            embedding_grad,
            filter_grad,
            hidden_grad.sum(axis=(0, 1)),
            output_grad,
            errors.sum(keepdims=True),
        )
        return words[word_indices[word_indices >= 0]].ravel(), gradient

    def _patches(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding patches (im2col), each text's start offset and each word's padded position."""
        padding = _MAX_KERNEL_WIDTH - 1
        positions = np.arange(len(words)) + padding * np.repeat(
            np.arange(1, len(counts) + 1), counts
        )
        embedded = np.zeros(
            (len(words) + padding * (len(counts) + 1), _EMBEDDING_DIM), np.float32
        )
        embedded[positions] = sum(
            self.embeddings.take(column, axis=0) for column in words.T
        )
        patches = np.lib.stride_tricks.sliding_window_view(
            embedded.ravel(), _MAX_KERNEL_WIDTH * _EMBEDDING_DIM
        )[::_EMBEDDING_DIM]
        return (
            np.ascontiguousarray(patches),
            np.cumsum(counts + padding) - counts - padding,
            positions,
        )


def train_text_cnn(
    texts: Sequence[str], targets: np.ndarray, steps: int = 250, batch_size: int = 32
) -> TextCnn:
    """Train deterministically on texts with binary targets. With no training texts, all logits are negative."""
    rng = np.random.default_rng(0)
    encoded = encode_words(texts)
    network = _init_network(encoded, targets, rng)
    dense_params = ("filters", "filter_bias", "output", "output_bias")
    optimizers = {
        name: Adam(getattr(network, name), _DENSE_RATE) for name in dense_params
    }
    for _ in range(steps if encoded else 0):
        batch = rng.integers(len(encoded), size=batch_size)
        bucket_indices, gradient = network.gradients(
            [encoded[row] for row in batch], targets[batch]
        )
        np.subtract.at(
            network.embeddings,
            bucket_indices,
            (_EMBEDDING_RATE * gradient.embeddings).astype(np.float32),
        )
        for name, optimizer in optimizers.items():
            optimizer.step(getattr(gradient, name))
    # Quantize to multiples of 1/256 so float32 sums are exact and logits do not depend on batch composition.
    for parameters in (network.embeddings, network.filters):
        parameters[:] = np.rint(parameters * 256) / 256
    return network


def encode_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Encode each text as a matrix with one row of embedding bucket indices per word."""
    words = [np.empty((0, 2 + len(_STEM_LENGTHS)), np.int32)]
    counts = np.zeros(len(texts), np.int64)
    for block in iter_blocks(windows(texts, _WINDOW)):
        words.append(_word_buckets(block).astype(np.int32))
        np.add.at(counts, block.owners, block.word_counts)
    return np.split(np.concatenate(words), np.cumsum(counts))[:-1]


def _init_network(
    encoded: Sequence[np.ndarray], targets: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize the network with per-bucket log-count ratios in one embedding dimension (Wang and Manning, 2012).

    Max pooling only backpropagates to the words it selects, so this helps it select informative ones from the start.
    """
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for words, target in zip(encoded, targets, strict=True):
        counts[target, words.ravel()] += 1
    positive_prior = (targets.sum() + 1) / (len(targets) + 2)
    positive = (
        np.maximum(counts[1] - 1, 0) / positive_prior + _SMOOTHING / positive_prior
    )
    negative = counts[0] / (1 - positive_prior) + _SMOOTHING / positive_prior
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    embeddings[:, 0] = np.log(positive / negative).clip(0) / 2
    filters = (
        rng.normal(0, 0.1, _kernel_mask().shape).astype(np.float32) * _kernel_mask()
    )
    filters[:, 0] += 0.5
    output = np.full((_POOL_TOP_K, len(filters)), 0.1 / _POOL_TOP_K)
    return TextCnn(
        embeddings, filters, np.full(len(filters), 0.1), output, np.array([-2.0])
    )


def _k_max_pool(activations: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the top-k distinct values, indexed by (text, rank, filter). Modifies ``activations`` in place.

    Equal values count once, so repeated lines and overlapping windows are not double-counted.
    """
    lengths = np.diff(starts, append=activations.shape[1])
    top_k = [np.maximum.reduceat(activations, starts, axis=1)]
    while len(top_k) < _POOL_TOP_K:
        activations[activations == np.repeat(top_k[-1], lengths, axis=1)] = -np.inf
        top_k.append(np.maximum.reduceat(activations, starts, axis=1))
    return np.transpose(top_k, (2, 0, 1))


def _kernel_mask() -> np.ndarray:
    widths = np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_KERNEL_WIDTH * _EMBEDDING_DIM) < widths[:, None] * _EMBEDDING_DIM
    )


def _word_buckets(block: Block) -> np.ndarray:
    """Return a row of hash buckets per word. The full word gets two so one collision cannot conflate words."""
    word_hashes = block.word_hashes()
    return hashes_to_buckets(
        np.stack(
            [
                word_hashes,
                mix_hashes(word_hashes),
                *map(block.word_hashes, _STEM_LENGTHS),
            ]
        ),
        _BUCKET_BITS,
    ).T
