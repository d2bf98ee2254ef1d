"""A small causal self-attention network in NumPy, as one task runs it on its share of the texts.

Token and position embeddings pass through one masked attention head with a residual path and a ReLU, and predict the
class of the next token. The token's share of its class, given the token before it, comes from counts, so the
probabilities of the whole vocabulary sum to one without a softmax over all of it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rankshelf.llm.batches import Ragged, lengths_to_offsets, concat_ranges

# Not a power of two, which would map all rows of the activations to the same cache lines.
WINDOWS_PER_BATCH = 189
MAX_LOGIT = 30
# A single-precision number, read as an integer, is this large at 1 and grows by this much when it doubles.
BITS_OF_ONE = 127 << 23
BITS_PER_DOUBLING = 1 << 23
CLUSTERING_PASSES = 12
# Adam's decay rates, and the number of steps after which the learning rate starts to fall.
GRADIENT_DECAY = 0.9
SQUARE_DECAY = 0.99
STEADY_STEPS = 200


@dataclass(frozen=True)
class ModelConfig:
    """Sizes of the network. Windows of ``context`` tokens start every ``stride`` tokens when a text is scored.

    The defaults are tiny, so that training on a whole corpus and scoring it cost about a microsecond per token.
    """

    slots: int = 2048
    classes: int = 40
    width: int = 8
    key_width: int = 4
    hidden: int = 12
    context: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or self.width % 2:
            raise ValueError("stride must be from 1 to context, and width must be even")

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter."""
        return {
            "token": (self.slots, self.width),
            "position": (self.context, self.width),
            "projection": (2 * self.key_width + 2 * self.hidden, self.width),
            "output": (self.classes, self.hidden + 1),
        }

    def split_projection(self, projected: np.ndarray) -> tuple[np.ndarray, ...]:
        """The queries, keys, values and residual path, which one product computes together."""
        values_from = 2 * self.key_width
        residual_from = 2 * self.key_width + self.hidden
        queries = projected[: self.key_width]
        keys = projected[self.key_width : values_from]
        return (
            queries,
            keys,
            projected[values_from:residual_from],
            projected[residual_from:],
        )

    def unflatten(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """The parameters, as views into the one vector in which they are updated and averaged."""
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self.shapes().values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes().items(), parts)
        }

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Small random weights."""
        size = sum(map(math.prod, self.shapes().values()))
        return (
            np.random.default_rng(seed)
            .normal(0, 0.7 * self.width**-0.5, size)
            .astype(np.float32)
        )


class Layout(NamedTuple):
    """The embedding slot and output class of each id. The last id is the boundary before and after a text."""

    slot_of: np.ndarray
    class_of: np.ndarray

    @classmethod
    def from_ids(
        cls, texts: Ragged, vocabulary_size: int, sizes: ModelConfig
    ) -> "Layout":
        """Frequent ids get slots of their own and rare ones share. Ids that follow the same ids form a class."""
        ids = _insert_boundary_tokens(texts, vocabulary_size)
        inputs, targets = ids[:-1], ids[1:]
        rank = np.argsort(
            np.argsort(
                -np.bincount(targets, minlength=vocabulary_size + 1), kind="stable"
            )
        )
        n_shared = max(sizes.slots // 8, 1)
        slot_of = np.minimum(rank, sizes.slots - n_shared + rank % n_shared)

        before = np.zeros((sizes.slots, sizes.slots), np.float32)
        np.add.at(
            before.ravel(),
            slot_of[targets] * sizes.slots + slot_of[inputs],
            np.float32(1),
        )
        class_of_slot = np.arange(sizes.slots) % sizes.classes
        for _ in range(CLUSTERING_PASSES):
            profiles = (
                np.eye(sizes.classes, dtype=np.float32)[class_of_slot].T @ before + 0.01
            )
            class_of_slot = (
                before @ np.log(profiles / profiles.sum(axis=1, keepdims=True)).T
            ).argmax(axis=1)
        return cls(slot_of, class_of_slot[slot_of])


def _insert_boundary_tokens(texts: Ragged, boundary: int) -> np.ndarray:
    return np.insert(texts.values.astype(np.int32, copy=False), texts.offsets, boundary)


class WindowBatch(NamedTuple):
    """A batch of windows, a row each. Every token of a text, and its end, ``counts`` in exactly one window.

    The first ``overlap`` places of all ``inputs`` are only context; ``targets`` and ``counts`` cover the others.
    """

    text: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counts: np.ndarray
    overlap: int


def iter_window_batches(
    texts: Ragged, boundary: int, context: int, stride: int, shuffle: bool = False
) -> Iterator[WindowBatch]:
    """Cover ``texts`` with windows. The part that a window shares with the one before is only context."""
    # A window may run on into the next text, which the causal mask hides from all places that count.
    views = sliding_window_view(
        np.pad(_insert_boundary_tokens(texts, boundary), (0, context)), context + 1
    )
    n_targets = texts.lengths + 1
    n_windows = 1 + np.maximum(-(-(n_targets - context) // stride), 0)
    text = np.repeat(np.arange(len(n_windows)), n_windows)
    within = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
    order = (
        np.random.default_rng(0).permutation(len(text))
        if shuffle
        else np.argsort(within > 0, kind="stable")
    )
    text, within = text[order], within[order]
    start = lengths_to_offsets(n_targets)[text] + within
    is_before = np.tri(context + 1, context, -1, bool)
    patterns = np.concatenate([is_before, is_before & ~is_before[context - stride]])
    pattern = np.minimum(n_targets[text] - within, context) + (context + 1) * (
        within > 0
    )
    for first in range(0, len(text), WINDOWS_PER_BATCH):
        rows = slice(first, first + WINDOWS_PER_BATCH)
        ids = views[start[rows]].astype(np.intp)
        overlap = context - stride if within[rows].all() else 0
        counts = patterns[:, overlap:].take(pattern[rows], axis=0)
        yield WindowBatch(
            text[rows], ids[:, :-1], ids[:, 1 + overlap :].copy(), counts, overlap
        )


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    """The numerators of a softmax over the first axis.

    In single precision the exponential is linear between powers of two, which takes only a conversion to the bits of
    a float (Schraudolph, 1999). A softmax divides by the sum of these very numbers, so it stays a true distribution.
    """
    logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits, out=logits)
    flat = logits.reshape(-1)
    flat *= BITS_PER_DOUBLING / math.log(2)
    flat += BITS_OF_ONE
    np.copyto(flat.view(np.int32), flat, "unsafe")
    return logits


def _scatter_add_rows(n_rows: int, indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each index, the sum of its ``rows``. Two columns move at once as a complex number."""
    totals = np.zeros((n_rows, rows.shape[1]), rows.dtype)
    pair = np.result_type(rows.dtype, np.complex64)
    for total, column in zip(totals.view(pair).T, rows.view(pair).T):
        np.add.at(total, indices, column)
    return totals


@lru_cache(maxsize=4)
def _causal_mask(n_windows: int, context: int, overlap: int) -> np.ndarray:
    """1 where the place of the row is not after that of the column, for one window after another."""
    return np.tile(np.tri(context, dtype=np.float32).T[:, overlap:], n_windows)


class ForwardPass:
    """The network applied to a batch of windows of slots.

    Activations have a row per feature and a column per place, since NumPy is far faster on a few long rows. The first
    ``overlap`` places of each window are attended to but predict nothing; only a pass without them has a ``gradient``.
    """

    def __init__(
        self,
        sizes: ModelConfig,
        parameters: dict[str, np.ndarray],
        slots: np.ndarray,
        overlap: int = 0,
    ):
        self._sizes = sizes
        self._parameters = parameters
        self._slots = slots
        self._embedded = (
            parameters["token"].take(slots, axis=0) + parameters["position"]
        ).reshape(slots.size, -1)
        self._projected = parameters["projection"] @ self._embedded.T
        queries, keys, values, residual = map(
            self._by_window, sizes.split_projection(self._projected)
        )

        n_places = slots[:, overlap:].size
        self._attention = np.empty((sizes.context, n_places), residual.dtype)
        np.matmul(keys.mT, queries[..., overlap:], out=self._by_window(self._attention))
        _exp_in_place(self._attention)
        self._attention *= _causal_mask(*slots.shape, overlap)
        self._attention *= 1 / self._attention.sum(axis=0)

        # The last row stays 1 and carries the output's bias.
        self._hidden = np.empty((sizes.hidden + 1, n_places), residual.dtype)
        self._hidden[-1] = 1
        mixed = self._by_window(self._hidden[:-1])
        np.matmul(values, self._by_window(self._attention), out=mixed)
        mixed += residual[..., overlap:]
        self._hidden.clip(0, np.inf, out=self._hidden)
        self._odds = _exp_in_place(parameters["output"] @ self._hidden)
        self._total_odds = self._odds.sum(axis=0)

    def _by_window(self, activations: np.ndarray) -> np.ndarray:
        """A view with a matrix of features by places for each window."""
        return activations.reshape(len(activations), len(self._slots), -1).swapaxes(
            0, 1
        )

    def _cells(self, classes: np.ndarray) -> np.ndarray:
        return classes.ravel() * classes.size + np.arange(classes.size)

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """At each place, the natural logarithm of the probability of its entry in ``classes``."""
        return np.log(self._odds.take(self._cells(classes)) / self._total_odds).reshape(
            classes.shape
        )

    def gradient(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of the mean negative log probability at the places that count. This uses up the activations."""
        parameters = self._parameters
        by_window = self._by_window
        share = counts.ravel().astype(self._odds.dtype) / int(np.count_nonzero(counts))
        d_logits = np.multiply(self._odds, share / self._total_odds, out=self._odds)
        d_logits.ravel()[self._cells(classes)] -= share

        queries, keys, values, _ = map(
            by_window, self._sizes.split_projection(self._projected)
        )
        d_projected = np.empty_like(self._projected)
        d_queries, d_keys, d_values, d_mixed = self._sizes.split_projection(d_projected)
        np.matmul(parameters["output"][:, :-1].T, d_logits, out=d_mixed)
        d_mixed *= self._hidden[:-1] > 0

        np.matmul(
            by_window(d_mixed), by_window(self._attention).mT, out=by_window(d_values)
        )
        d_scores = np.empty_like(self._attention)
        np.matmul(values.mT, by_window(d_mixed), out=by_window(d_scores))
        d_scores -= np.einsum("kp,kp->p", d_scores, self._attention)
        d_scores *= self._attention
        np.matmul(keys, by_window(d_scores), out=by_window(d_queries))
        np.matmul(queries, by_window(d_scores).mT, out=by_window(d_keys))

        d_embedded = d_projected.T @ parameters["projection"]
        found = {
            "token": _scatter_add_rows(
                self._sizes.slots, self._slots.ravel(), d_embedded
            ),
            "position": d_embedded.reshape(len(self._slots), -1).sum(axis=0),
            "projection": d_projected @ self._embedded,
            "output": (self._hidden @ d_logits.T).T,
        }
        return np.concatenate([found[name].ravel() for name in parameters])


class AdamTrainer:
    """Trains a copy of ``weights`` with Adam, which already has ``steps_before`` steps behind it."""

    def __init__(
        self,
        sizes: ModelConfig,
        layout: Layout,
        weights: np.ndarray,
        rate: float,
        steps_before: int,
    ):
        self._sizes = sizes
        self._layout = layout
        self._rate = rate
        self._steps_before = steps_before
        self.weights, self.steps = weights.copy(), 0
        self.id_counts = np.zeros(len(layout.slot_of), np.int64)
        self.pair_counts = np.zeros((sizes.slots, sizes.slots), np.uint32)
        self._mean = np.zeros_like(weights)
        self._mean_square = np.zeros_like(weights)

    def learn(self, texts: Ragged, epochs: int = 1) -> None:
        """Learn ``epochs`` times from every token. Count it once, and its slot as the follower of the slot before."""
        boundary = len(self.id_counts) - 1
        context = self._sizes.context
        self._count(_insert_boundary_tokens(texts, boundary))
        parameters = self._sizes.unflatten(self.weights)
        for _ in range(epochs):
            for batch in iter_window_batches(
                texts, boundary, context, context, shuffle=True
            ):
                forward = ForwardPass(
                    self._sizes, parameters, self._layout.slot_of.take(batch.inputs)
                )
                self._step(
                    forward.gradient(
                        self._layout.class_of.take(batch.targets), batch.counts
                    )
                )

    def _count(self, ids: np.ndarray) -> None:
        self.id_counts += np.bincount(ids[1:], minlength=len(self.id_counts))
        slots = self._layout.slot_of.astype(np.int32)[ids]
        np.add.at(
            self.pair_counts.ravel(),
            slots[:-1] * self._sizes.slots + slots[1:],
            np.uint32(1),
        )

    def _step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        # The moments of an unused slot would otherwise decay into subnormal numbers, on which processors crawl.
        gradient += 1e-15
        self._mean += (1 - GRADIENT_DECAY) * (gradient - self._mean)
        self._mean_square += (1 - SQUARE_DECAY) * (
            gradient * gradient - self._mean_square
        )
        rate = (
            self._rate * min(1, STEADY_STEPS / (self._steps_before + self.steps)) ** 0.5
        )
        unbiased = (1 - SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - GRADIENT_DECAY**self.steps
        )
        self.weights -= (
            rate * unbiased * self._mean / (np.sqrt(self._mean_square) + 1e-7)
        )
