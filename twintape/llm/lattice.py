"""Build SentencePiece segmentation lattices and sample paths from them without replacement.

Pieces never cross a word boundary, so a text's lattice is a chain of word lattices, and a batch of texts needs
only one lattice per distinct word. A backward pass computes the exact probability of every edge.

Sampling uses A* search over Gumbel-perturbed scores (Maddison, Tarlow and Minka, "A* Sampling", 2014; Kool, van Hoof
and Welling, "Stochastic Beams and Where to Find Them", 2019). Each priority queue entry is a set of paths with a
common prefix, and its priority is their highest perturbed log probability. The best entry is expanded directly to a
complete path, since its best child always inherits its priority. Alternative branches along that path are queued
with priorities sampled below their parent's.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from twintape.llm.arrays import (
    combine_hashes,
    distinct,
    hash_spans,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    hash_to_uniform,
)
from twintape.llm.text import SPACE

_END = 0
# UTF-8 character length, indexed by leading byte. Continuation bytes count as length 1.
_CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


class Vocabulary(NamedTuple):
    """A byte-level trie of pieces, with each state's piece ID (-1 if none) and each piece's log weight."""

    trie: np.ndarray
    state_pieces: np.ndarray
    byte_pieces: np.ndarray
    log_weights: np.ndarray


class Sample(NamedTuple):
    """A sampled segmentation. `log_inclusion` is the log of its inclusion probability."""

    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class _Branch(NamedTuple):
    """A priority queue entry: the paths that start with `prefix` and leave `node` by an edge not in `barred`."""

    cost: float
    age: int
    prefix: np.ndarray
    node: int
    barred: tuple[int, ...]


class Lattice:
    """Segmentation lattices for a batch of texts, given as a ragged byte array.

    Node 0 is the terminal node of every word. Other nodes are sorted by distance from it, and edges by source node.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        unique_indices, word_codes = distinct(
            hash_spans(data, boundaries[:-1], boundaries[1:])
        )
        lengths = np.diff(boundaries)[unique_indices]
        word_bytes = data[concat_ranges(boundaries[unique_indices], lengths)]
        word_offsets = sizes_to_offsets(lengths)

        remaining = np.repeat(word_offsets[1:], lengths) - np.arange(len(word_bytes))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        nodes = np.zeros(len(word_bytes) + 1, np.int32)
        nodes[positions] = np.arange(1, len(word_bytes) + 1)
        remaining = remaining[positions]

        self._first_edge, self._pieces, edge_lengths = _find_edges(
            word_bytes, positions, remaining, vocabulary
        )
        self._sources = offsets_to_row_indices(self._first_edge)
        ends_word = edge_lengths == remaining[self._sources - 1]
        self._targets = np.where(
            ends_word, _END, nodes[positions[self._sources - 1] + edge_lengths]
        )
        self._word_nodes = nodes[word_offsets[:-1]][word_codes]
        self._first_word = np.searchsorted(boundaries, offsets)
        self._weigh(
            vocabulary.log_weights[self._pieces],
            levels=1 + sizes_to_offsets(np.bincount(remaining)[1:]),
        )

    def draw(self, seeds: np.ndarray, num_samples: int) -> Iterator[list[Sample]]:
        """Yield `num_samples` distinct segmentations per text (all, if fewer), determined only by text and seed."""
        walks = [
            self._walk_all(combine_hashes(seeds, sample_index))
            for sample_index in range(num_samples)
        ]
        for seed, (start_word, end_word) in zip(
            seeds.tolist(), pairwise(self._first_word.tolist()), strict=True
        ):
            if start_word == end_word:
                yield [Sample(np.empty(0, np.int32), 0.0, 0.0)]
            else:
                yield self._search(
                    start_word, end_word, walks, np.random.default_rng(seed)
                )

    def _weigh(self, log_weights: np.ndarray, levels: np.ndarray) -> None:
        """Run the backward pass: sum path weights from each node to its word's end, then derive edge probabilities."""
        edge_offsets = self._first_edge
        log_totals = np.zeros(len(edge_offsets) - 1)
        for low, high in pairwise(levels.tolist()):
            edges = slice(edge_offsets[low], edge_offsets[high])
            log_weights[edges] += log_totals[self._targets[edges]]
            log_totals[low:high] = np.logaddexp.reduceat(
                log_weights[edges], edge_offsets[low:high] - edge_offsets[low]
            )
        self._log_chances = np.minimum(log_weights - log_totals[self._sources], 0)
        with np.errstate(divide="ignore"):
            self._log_others = np.log(-np.expm1(self._log_chances))
        # Use fixed point (units of 2**-32) so that a node's cumulative sum doesn't depend on the rest of the batch.
        cumulative = sizes_to_offsets(
            np.round(np.exp(self._log_chances) * 2**32).astype(np.int64)
        )
        self._thresholds = (
            cumulative[1:] - cumulative[edge_offsets[self._sources]]
        ) / 2**32
        self._thresholds[edge_offsets[2:] - 1] = 1

    def _walk_all(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per word of every text, vectorised across words, and return a ragged array of edges."""
        word_counts = np.diff(self._first_word)
        word_seeds = combine_hashes(
            np.repeat(seeds, word_counts),
            concat_ranges(np.zeros_like(word_counts), word_counts),
        )
        words = np.arange(len(word_seeds))
        nodes = self._word_nodes
        steps = []
        lengths = np.zeros(len(word_seeds), np.int64)
        while len(words):
            edges = self._first_edge[nodes]
            draws = hash_to_uniform(combine_hashes(word_seeds[words], len(steps)))
            pending = np.flatnonzero(draws > self._thresholds[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] > self._thresholds[edges[pending]]]
            steps.append((words, edges))
            lengths[words] = len(steps)
            nodes = self._targets[edges]
            unfinished = np.flatnonzero(nodes)
            words = words[unfinished]
            nodes = nodes[unfinished]
        offsets = sizes_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (words, edges) in enumerate(steps):
            paths[offsets[words] + step] = edges
        return paths, offsets

    def _finish_word(
        self, node: int, excluded_edges: tuple[int, ...], rng: np.random.Generator
    ) -> list[int]:
        path = []
        while node != _END:
            edges = [
                edge
                for edge in range(*self._first_edge[node : node + 2])
                if edge not in excluded_edges
            ]
            path.append(
                edges[(self._log_chances[edges] + rng.gumbel(size=len(edges))).argmax()]
            )
            node = self._targets[path[-1]]
        return path

    def _search(
        self,
        start_word: int,
        end_word: int,
        walks: list[tuple],
        rng: np.random.Generator,
    ) -> list[Sample]:
        """Find the top Gumbel-perturbed paths over words [start_word, end_word), completing each from one walk."""
        tie_breaker, results = count(), []
        queue = [
            _Branch(
                -rng.gumbel(),
                next(tie_breaker),
                np.empty(0, np.int64),
                self._word_nodes[start_word],
                (),
            )
        ]
        while queue and len(results) < len(walks):
            cost, _, prefix, node, excluded_edges = heapq.heappop(queue)
            walk, offsets = walks[len(results)]
            next_word = start_word + np.count_nonzero(self._targets[prefix] == _END) + 1
            suffix = walk[offsets[next_word] : offsets[end_word]]
            path = np.concatenate(
                [prefix, self._finish_word(node, excluded_edges, rng), suffix]
            )
            log_probs = self._log_chances[path]
            cum_log_probs = np.cumsum(log_probs)
            results.append((self._pieces[path], cum_log_probs[-1]))

            depth, excluded_edges = len(prefix), (*excluded_edges, path[len(prefix)])
            alt_log_probs = self._log_others[path[depth:]]
            unused_edges = [
                edge
                for edge in range(*self._first_edge[node : node + 2])
                if edge not in excluded_edges
            ]
            alt_log_probs[0] = np.logaddexp.reduce(self._log_chances[unused_edges])
            # Costs are negated Gumbel samples for branching off at each step. Only the lowest few can ever be needed.
            costs = (
                np.log(rng.standard_exponential(len(alt_log_probs)))
                - alt_log_probs
                - (cum_log_probs - log_probs)[depth:]
            )
            num_branches = min(len(walks) - len(results) + 1, len(costs))
            for step in np.argpartition(costs, num_branches - 1)[
                :num_branches
            ].tolist():
                if costs[step] < math.inf:
                    edge = path[depth + step]
                    branch = (
                        path[: depth + step],
                        self._sources[edge],
                        (edge,) if step else excluded_edges,
                    )
                    heapq.heappush(
                        queue,
                        _Branch(
                            np.logaddexp(cost, costs[step]), next(tie_breaker), *branch
                        ),
                    )
        # A path is sampled if its perturbed score exceeds the best score remaining in the queue.
        cutoff = -queue[0].cost if queue else -math.inf
        return [
            Sample(ids, log_prob, _gumbel_log_survival(log_prob - cutoff))
            for ids, log_prob in results
        ]


def _find_edges(
    word_bytes: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-node edge offsets and each edge's piece ID and byte length. Unknown characters use byte fallback."""
    out_degrees = np.zeros(len(positions), np.int64)
    has_char_piece = np.zeros(len(positions), bool)
    char_lengths = _CHARACTER_BYTES[word_bytes[positions]]
    matches = []

    def add_edges(starts: np.ndarray, pieces: np.ndarray, length: int) -> None:
        out_degrees[starts] += 1
        matches.append((starts, out_degrees[starts], pieces, length))

    active, states, length = (
        np.arange(len(positions)),
        np.zeros(len(positions), np.int64),
        0,
    )
    while len(active):
        states = vocabulary.trie[states, word_bytes[positions[active] + length]]
        length += 1
        pieces = vocabulary.state_pieces[states]
        starts = active[pieces >= 0]
        add_edges(starts, pieces[pieces >= 0], length)
        has_char_piece[starts] |= char_lengths[starts] == length
        continuing = np.flatnonzero((states > 0) & (remaining[active] > length))
        active = active[continuing]
        states = states[continuing]
    fallback_starts = np.flatnonzero(~has_char_piece)
    add_edges(
        fallback_starts,
        vocabulary.byte_pieces[word_bytes[positions[fallback_starts]]],
        1,
    )

    # Put each node's longest edge first, because random walks select it most often.
    ends = np.cumsum(out_degrees)
    edge_pieces, edge_lengths = np.empty((2, out_degrees.sum()), np.int32)
    for starts, ranks, pieces, length in matches:
        edges = ends[starts] - ranks
        edge_pieces[edges], edge_lengths[edges] = pieces, length
    return np.append([0, 0], ends), edge_pieces, edge_lengths


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that `margin` plus a standard Gumbel sample is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
