"""A bidirectional LSTM in NumPy that classifies each block of a page as article text or boilerplate.

A block is represented by the sum of its tag path embeddings, the mean of its hashed word
embeddings, and a few structural features. Both directions run over the whole page, so each
label uses all preceding and following blocks as context (cf. Leonhardt et al., 2020).
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatledger.llm.html_blocks import Block, Element
from chatledger.llm.tasks import sizes_to_bounds
from chatledger.llm.words import split_words

_EMBEDDING_SHAPES = {"path": (1 << 14, 12), "words": (1 << 12, 4)}
_NUM_SHAPE_FEATURES = 7
_HIDDEN_SIZE = 16
# Most words are too rare in a training sample to be reliable, so word embeddings are clipped. A block's
# mean is also smoothed with neutral pseudo-words, so that a single word cannot dominate a short block.
_WORD_LIMIT, _NEUTRAL_WORDS = 0.15, 8
_DIRECTIONS = np.array([[0], [1]])
_LANDMARKS = {"article", "aside", "footer", "form", "header", "main", "nav"}


@dataclass(frozen=True)
class _EmbeddingBag:
    """Weighted rows of an embedding table, to be summed per block."""

    block: np.ndarray
    row: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class PageBatch:
    """Input features for a batch of pages. Page ``i`` spans the blocks ``bounds[i]:bounds[i + 1]``."""

    bags: dict[str, _EmbeddingBag]
    shapes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> "PageBatch":
        """Build a batch by hashing tag paths and words. The pages must contain at least one block in total."""
        texts, paths, linked, closed, opened = zip(
            *(block for page in pages for block in page)
        )
        path_rows = [_hash_path_features(path) for path in paths]
        path_block = np.repeat(np.arange(len(paths)), [len(rows) for rows in path_rows])
        words = split_words(pc.ascii_lower(pa.array(texts, pa.string())))
        word_block = words.owners()
        word_rows = (words.hashes() % _EMBEDDING_SHAPES["words"][0]).view(np.int64)
        bags = {
            "path": _EmbeddingBag(
                path_block, np.concatenate(path_rows), np.ones(len(path_block))
            ),
            "words": _EmbeddingBag(
                word_block, word_rows, 1 / (words.counts[word_block] + _NEUTRAL_WORDS)
            ),
        }
        ends_sentence = [text[-1] in ".!?。" for text in texts]
        tag_changes = np.minimum([closed, opened], 4) / 2
        log_length = np.log1p(np.minimum(words.counts, 200)) / 2
        bias = np.ones(len(texts))
        shape_features = [
            log_length,
            linked,
            ends_sentence,
            *tag_changes,
            tag_changes[0] > 0.5,
            bias,
        ]
        return cls(
            bags,
            np.column_stack(shape_features),
            sizes_to_bounds([len(page) for page in pages]),
        )


class BlockLabeller:
    """A bidirectional LSTM block classifier, trained by backpropagation through time."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        input_size = (
            sum(dim for _, dim in _EMBEDDING_SHAPES.values()) + _NUM_SHAPE_FEATURES
        )
        # Initialize embeddings to zero, so tags and words unseen in training have no effect.
        self.weights = {
            name: np.zeros(shape) for name, shape in _EMBEDDING_SHAPES.items()
        } | {
            "gates": rng.normal(
                0, 0.2, (2, input_size + _HIDDEN_SIZE, 4 * _HIDDEN_SIZE)
            ),
            "out": rng.normal(0, 0.2, 2 * _HIDDEN_SIZE + input_size),
        }
        self.weights["gates"][:, input_size - 1, :_HIDDEN_SIZE] = 1

    def logits(self, batch: PageBatch) -> np.ndarray:
        """Return the log-odds that each block belongs to the article."""
        return self._read(batch) @ self.weights["out"]

    def fit(
        self,
        batches: Sequence[tuple[PageBatch, np.ndarray]],
        epochs: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train on (batch, block labels) pairs with Adam, decaying the learning rate linearly to zero."""
        m, v = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        total_steps = epochs * len(batches)
        for step in range(1, total_steps + 1):
            step_size = (
                learning_rate
                * (1 - step / total_steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batches[step % len(batches)]).items():
                nonzero = np.flatnonzero(
                    gradient.reshape(len(gradient), -1).any(axis=1)
                )
                m[name][nonzero] += 0.1 * (gradient[nonzero] - m[name][nonzero])
                v[name][nonzero] += 0.01 * (gradient[nonzero] ** 2 - v[name][nonzero])
                self.weights[name][nonzero] -= (
                    step_size * m[name][nonzero] / (np.sqrt(v[name][nonzero]) + 1e-5)
                )
            self.weights["words"] = self.weights["words"].clip(
                -_WORD_LIMIT, _WORD_LIMIT
            )

    def gradients(self, batch: PageBatch, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        tape = []
        w_out = self.weights["out"]
        w_gates = self.weights["gates"]
        features = self._read(batch, tape)
        error = (_sigmoid(features @ w_out) - labels) / len(labels)
        d_forward, d_backward, d_inputs = np.split(
            np.outer(error, w_out), [_HIDDEN_SIZE, 2 * _HIDDEN_SIZE], axis=1
        )
        d_states = np.stack([d_forward, d_backward])
        d_gates = np.zeros_like(w_gates)
        d_hidden, d_cell = np.zeros((2, 2, len(batch.bounds) - 1, _HIDDEN_SIZE))
        for (
            positions,
            step_input,
            (forget_gate, in_gate, out_gate),
            candidate,
            prev_cell,
            cell_tanh,
        ) in reversed(tape):
            num_active = positions.shape[1]
            d_hidden_t = d_states[_DIRECTIONS, positions] + d_hidden[:, :num_active]
            d_cell_t = d_cell[:, :num_active] + d_hidden_t * out_gate * (
                1 - cell_tanh**2
            )
            d_preact = np.concatenate(
                [
                    d_cell_t * prev_cell * forget_gate * (1 - forget_gate),
                    d_cell_t * candidate * in_gate * (1 - in_gate),
                    d_hidden_t * cell_tanh * out_gate * (1 - out_gate),
                    d_cell_t * in_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates += step_input.mT @ d_preact
            d_step_input = d_preact @ w_gates.mT
            for direction in range(2):
                d_inputs[positions[direction]] += d_step_input[
                    direction, :, :-_HIDDEN_SIZE
                ]
            d_hidden[:, :num_active], d_cell[:, :num_active] = (
                d_step_input[..., -_HIDDEN_SIZE:],
                d_cell_t * forget_gate,
            )
        grads = {"out": features.T @ error, "gates": d_gates}
        offset = 0
        for name, (num_rows, dim) in _EMBEDDING_SHAPES.items():
            bag = batch.bags[name]
            grads[name] = _weighted_sums(
                d_inputs[:, offset : offset + dim],
                bag.block,
                bag.weight,
                bag.row,
                num_rows,
            )
            offset += dim
        return grads

    def _read(self, batch: PageBatch, tape: list | None = None) -> np.ndarray:
        """Run the forward pass on all pages at once, returning each block's two hidden states and its input."""
        embedded = [
            _weighted_sums(
                self.weights[name], bag.row, bag.weight, bag.block, len(batch.shapes)
            )
            for name, bag in batch.bags.items()
        ]
        inputs = np.hstack([*embedded, batch.shapes])
        lengths = np.diff(batch.bounds)
        longest_first = np.argsort(-lengths)
        positions = np.stack([batch.bounds[:-1], batch.bounds[1:] - 1])[
            :, longest_first
        ]
        states = np.zeros((2, len(inputs), _HIDDEN_SIZE))
        hidden = cell = np.zeros((2, len(lengths), _HIDDEN_SIZE))
        for num_active in len(lengths) - np.cumsum(np.bincount(lengths))[:-1]:
            positions = positions[:, :num_active]
            prev_cell = cell[:, :num_active]
            step_input = np.concatenate(
                [inputs[positions], hidden[:, :num_active]], axis=2
            )
            preact = (
                (step_input @ self.weights["gates"])
                .reshape(2, num_active, 4, _HIDDEN_SIZE)
                .transpose(2, 0, 1, 3)
            )
            gates = _sigmoid(preact[:3])
            candidate = np.tanh(preact[3])
            cell = gates[0] * prev_cell + gates[1] * candidate
            cell_tanh = np.tanh(cell)
            states[_DIRECTIONS, positions] = hidden = gates[2] * cell_tanh
            if tape is not None:
                tape.append(
                    (positions, step_input, gates, candidate, prev_cell, cell_tanh)
                )
            positions = positions + 1 - 2 * _DIRECTIONS
        return np.hstack([*states, inputs])


@lru_cache(maxsize=1 << 14)
def _hash_path_features(path: tuple[Element, ...]) -> np.ndarray:
    """Hash a path's tags, roles, leaf, landmark bigrams and full landmark sequence to embedding indices."""
    landmarks = [
        element.role or element.tag
        for element in path
        if element.role or element.tag in _LANDMARKS
    ]
    tokens = {part for element in path for part in element if part} | {
        f"leaf {path[-1].tag}"
    }
    tokens |= {f"{outer} > {inner}" for outer, inner in pairwise(["", *landmarks, ""])}
    tokens |= {" / ".join(["", *landmarks]), " / ".join(["", *landmarks, path[-1].tag])}
    return np.array(
        sorted(
            zlib.crc32(token.encode()) % _EMBEDDING_SHAPES["path"][0]
            for token in tokens
        )
    )


def _weighted_sums(
    table: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    bins: np.ndarray,
    size: int,
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(bins, column[rows] * weights, size) for column in table.T]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
