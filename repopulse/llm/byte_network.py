"""A small convolutional network over the bytes of a text, in numpy.

Learned filters of eight bytes slide over the whole text. Their strongest responses
within each of the overlapping chunks form a description of the chunk, a hidden
layer looks for traits in it, and the strongest trait values over all chunks are
combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH = 8  # bytes a filter sees
STRIDE = 2
HALF = 64  # filter positions in half a chunk; neighbouring chunks share a half
FILTERS = 16
TRAITS = 8


@dataclass
class Network:
    """Weights: per place in the filter and byte value, per chunk trait, and of the combination."""

    table: np.ndarray  # WIDTH x 256 x FILTERS
    traits: np.ndarray  # FILTERS x TRAITS
    trait_bias: np.ndarray
    output: np.ndarray  # TRAITS
    output_bias: np.ndarray

    @classmethod
    def random(cls, seed: int) -> Network:
        random = np.random.default_rng(seed)
        return cls(
            random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            random.normal(0, 0.3, (FILTERS, TRAITS)).astype(np.float32),
            np.zeros(TRAITS, np.float32),
            random.normal(0, 0.3, TRAITS).astype(np.float32),
            np.ones(1, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.table, self.traits, self.trait_bias, self.output, self.output_bias]


def layout(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts padded with zero bytes to whole half chunks, and each text's first half.

    Every text ends with room for a whole filter, and has at least two halves.
    """
    step = HALF * STRIDE
    halves = np.maximum(2, -(-(np.diff(offsets) + WIDTH) // step))
    first = np.concatenate([[0], np.cumsum(halves)])
    padded = np.zeros(first[-1] * step + WIDTH, np.uint8)
    at = np.arange(len(data)) + np.repeat(first[:-1] * step - offsets[:-1], np.diff(offsets))
    padded[at] = data
    return padded, first


def responses(net: Network, padded: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Filter responses: halves x positions x filters.

    The final positions of each text's ``last`` half reach into the next text and do not count.
    """
    count = (len(padded) - WIDTH) // STRIDE
    out = net.table[0][padded[: count * STRIDE : STRIDE]]
    for j in range(1, WIDTH):
        out += net.table[j][padded[j : j + count * STRIDE : STRIDE]]
    out = out.reshape(-1, HALF, FILTERS)
    out[last, 1 - WIDTH // STRIDE :] = -np.inf
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of each whole text."""
    padded, first = layout(data, offsets)
    step, strongest = 512, []
    for begin in range(0, first[-1], step):  # few halves at a time stay in the processor's cache
        end = min(begin + step, first[-1])
        part = padded[begin * HALF * STRIDE : end * HALF * STRIDE + WIDTH]
        last = first[np.searchsorted(first, begin + 1) : np.searchsorted(first, end, side="right")] - 1 - begin
        strongest.append(responses(net, part, last).max(axis=1))
    half = np.concatenate(strongest) if strongest else np.zeros((0, FILTERS), np.float32)
    chunks = np.maximum(half, np.roll(half, -1, axis=0))
    chunks[first[1:] - 1] = half[first[1:] - 1]  # a text's last half has no next one
    chunks[first[1:] - 1] = chunks[first[1:] - 2]
    values = np.maximum(chunks @ net.traits + net.trait_bias, 0)
    values = np.maximum.reduceat(values, first[:-1], axis=0) if len(offsets) > 1 else values[:0]
    return _sigmoid(values @ net.output + net.output_bias).astype(np.float64)


def _gradients(net: Network, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean logistic loss; only the strongest response behind each trait value counts."""
    padded, first = layout(data, offsets)
    everything = responses(net, padded, first[1:] - 1)
    place, half = everything.argmax(axis=1), everything.max(axis=1)
    following = np.roll(half, -1, axis=0)
    later = following > half
    later[first[1:] - 1] = False
    chunks = np.where(later, following, half)
    chunks[first[1:] - 1] = -np.inf
    values = np.where(np.isfinite(chunks), chunks, 0) @ net.traits + net.trait_bias
    values[first[1:] - 1] = -np.inf
    texts = len(labels)
    best = np.stack([first[i] + values[first[i] : first[i + 1]].argmax(axis=0) for i in range(texts)])
    top = np.take_along_axis(values, best, axis=0)
    active = np.maximum(top, 0)
    error = (_sigmoid(active @ net.output + net.output_bias) - labels) / texts
    back = error[:, None] * net.output * (top > 0)  # texts x traits
    table = np.zeros_like(net.table)
    seen = chunks[best]  # texts x traits x filters
    traits = np.einsum("nt,ntf->ft", back, seen)
    pull = back[:, :, None] * net.traits.T  # texts x traits x filters
    at_half = best[:, :, None] + later[best]
    filters = np.broadcast_to(np.arange(FILTERS), pull.shape)
    start = (at_half * HALF + place[at_half, filters]) * STRIDE
    for j in range(WIDTH):
        np.add.at(table[j], (padded[start + j], filters), pull)
    return [table, traits, back.sum(axis=0), error @ active, error.sum(keepdims=True)]


def train(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 7, steps: int = 600, batch: int = 64
) -> Network:
    """Fit by Adam on random batches, half of each batch from either label."""
    net, random = Network.random(seed), np.random.default_rng(seed)
    kinds = [np.flatnonzero(labels == k) for k in np.unique(labels)]
    mean, square = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(k, batch // len(kinds)) for k in kinds])
        pieces = [data[offsets[i] : offsets[i + 1]] for i in chosen]
        ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(
            net.weights, _gradients(net, np.concatenate(pieces), ends, labels[chosen]), mean, square, strict=True
        ):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7) + 0.01 * w)
    return net
