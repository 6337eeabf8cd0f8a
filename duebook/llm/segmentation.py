"""Marginalization over all subword segmentations of a word, using the forward algorithm (Kudo, 2018).

Words of equal length are processed in vectorized batches, so loops run over positions rather than words.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Forward probabilities are rescaled after this many bytes to stay within the range of a double for any word length.
BLOCK_BYTES = 16
MAX_CELLS_PER_BATCH = 1 << 19

# Entry [k][start, word] is the id of the (k + 1)-byte piece at that offset in the word, or -1 if there is none.
Lattice = list[np.ndarray]


class PieceVocabulary:
    """A trie of UTF-8 subword pieces. A leading space marks the start of a word, and every single byte is a piece."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        nodes, edges = {b"": 0}, [-1]
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    nodes[piece[:length]] = len(nodes)
                    edges.append(nodes[piece[: length - 1]] * 256 + piece[length - 1])
        self._edges = pd.Index(edges)
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of piece probabilities."""
        weights = _append_padding_row(probabilities)
        log_probs = np.zeros((len(words), weights.shape[1]))
        for word_indices, lattice in self._lattices(words, weights.shape[1]):
            (last_block,) = deque(_forward_pass(lattice, weights), maxlen=1)
            log_probs[word_indices] = last_block[-1]
        return log_probs

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighted by word count and segmentation probability."""
        weights = _append_padding_row(probabilities[:, None])
        expected = np.zeros(len(probabilities))
        for word_indices, lattice in self._lattices(words, 1):
            forward = np.concatenate([*_forward_pass(lattice, weights)])[:, :, 0]
            backward = np.concatenate(
                [*_forward_pass([pieces[::-1] for pieces in lattice], weights)]
            )[::-1, :, 0]
            for length, pieces in enumerate(lattice, 1):
                start, word = np.nonzero(pieces >= 0)
                context_weights = np.exp(
                    forward[start, word]
                    + backward[start + length, word]
                    - forward[-1, word]
                )
                np.add.at(
                    expected,
                    pieces[start, word],
                    counts[word_indices[word]] * context_weights,
                )
        return expected * probabilities

    def _lattices(
        self, words: pa.Array, n_columns: int
    ) -> Iterator[tuple[np.ndarray, Lattice]]:
        """Yield the word indices and lattice for each batch of equal-length words."""
        prefixed = pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        data = np.frombuffer(prefixed.buffers()[2], np.uint8)
        lengths = pc.binary_length(prefixed).to_numpy()
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            batch_size = max(MAX_CELLS_PER_BATCH // (length * n_columns), 1)
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                yield batch, self._lattice(
                    data[starts[batch] + np.arange(length)[:, None]]
                )

    def _lattice(self, word_bytes: np.ndarray) -> Lattice:
        """Build a lattice by traversing the trie from every offset of every word (one per column) at once."""
        length, n_words = word_bytes.shape
        active = np.arange(word_bytes.size)
        nodes = np.zeros(word_bytes.size, np.int64)
        lattice = []
        for depth in range(length):
            n_cells = (length - depth) * n_words
            active, nodes = active[active < n_cells], nodes[active < n_cells]
            nodes = self._edges.get_indexer(
                nodes * 256 + word_bytes[depth:].ravel()[active]
            )
            active = active[nodes > 0]
            nodes = nodes[nodes > 0]
            if not len(active):
                break
            pieces = np.full(n_cells, -1, np.int32)
            pieces[active] = self._piece_at[nodes]
            lattice.append(pieces.reshape(-1, n_words))
        return lattice


def _append_padding_row(probabilities: np.ndarray) -> np.ndarray:
    """Append a row of zeros so that the lattice's -1 sentinel maps to zero probability."""
    return np.vstack([probabilities, np.zeros(probabilities.shape[1])])


def _forward_pass(lattice: Lattice, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the table of forward log-probabilities in blocks.

    Entry [end, word, column] is the log of the total probability of all segmentations of the first ``end`` bytes.
    Partial sums for pieces that cross a block boundary carry over to the next block, so no segmentation is lost.
    """
    length, n_words = lattice[0].shape
    carry = np.ones((1, n_words, weights.shape[1]))
    log_scale = 0.0
    yield np.log(carry)
    for block_start in range(0, length, BLOCK_BYTES):
        remaining = length - block_start
        block_size = min(BLOCK_BYTES, remaining)
        sums = np.zeros(
            (min(block_size + len(lattice), remaining + 1), *carry.shape[1:])
        )
        sums[: len(carry)] = carry
        for start in range(block_size):
            for size, pieces in enumerate(lattice[: remaining - start], 1):
                sums[start + size] += sums[start] * weights.take(
                    pieces[block_start + start], axis=0
                )
        yield np.log(sums[1 : block_size + 1]) + log_scale
        scale = sums[block_size:].max(axis=0)
        carry = sums[block_size:] / scale
        log_scale = log_scale + np.log(scale)
