"""An Aho-Corasick automaton over word IDs, stored in three flat arrays.

See Aho and Corasick, "Efficient string matching", 1975. Using one state per word and no per-state
objects lets all n-grams of a full benchmark suite fit in a single task's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import lengths_to_offsets

UNKNOWN_WORD = -1
STATE_BYTES = 16

_ROOT = 0
_WORD_RANGE = np.int64(1 << 32)
_LANE_WORDS = 128


@dataclass(frozen=True)
class WordAutomaton:
    """Each array has one entry per state. States are numbered by depth, which keeps ``edges`` sorted."""

    edges: np.ndarray  # incoming edge: parent state and word ID packed into one integer
    failures: np.ndarray  # failure link: state of the longest proper suffix
    outputs: (
        np.ndarray
    )  # output link: state of the longest suffix that is a pattern, or the root if none
    depth: int

    @classmethod
    def build(
        cls, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[WordAutomaton, np.ndarray]:
        """Return the automaton for the given non-empty slices of ``word_ids`` and each slice's accepting state."""
        accepting = np.full(len(starts), _ROOT, np.int32)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                accepting[active] * _WORD_RANGE + word_ids[starts[active] + depth]
            )
            unique_edges, inverse_indices = np.unique(edge_keys, return_inverse=True)
            accepting[active] = sum(map(len, levels)) + inverse_indices
            levels.append(unique_edges)

        edges = np.concatenate(levels)
        offsets = lengths_to_offsets([len(level) for level in levels])
        failures, outputs = np.full((2, len(edges)), _ROOT, np.int32)
        outputs[accepting] = accepting
        automaton = cls(edges, failures, outputs, len(levels) - 1)
        for level in map(slice, offsets[2:], offsets[3:]):
            parents, symbols = np.divmod(edges[level], _WORD_RANGE)
            failures[level] = automaton._advanced(failures[parents], symbols)
            outputs[level] = np.where(
                outputs[level] == _ROOT, outputs[failures[level]], outputs[level]
            )
        return automaton, accepting

    def _advanced(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the next state for each state and word, following failure links until an edge matches."""
        next_states = np.full(len(states), _ROOT, np.int32)
        pending = np.flatnonzero(word_ids != UNKNOWN_WORD)
        states = states[pending]
        while len(pending):
            edge_keys = states * _WORD_RANGE + word_ids[pending]
            candidates = self.edges.searchsorted(edge_keys, "right") - 1
            is_match = self.edges[candidates] == edge_keys
            next_states[pending[is_match]] = candidates[is_match]
            needs_fallback = ~is_match & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states

    def _states(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends only on the last ``depth`` words, so the scan is vectorised across chunks (lanes)
        that overlap by that many words.
        """
        num_lanes = -(-len(word_ids) // _LANE_WORDS)
        padded = np.pad(
            word_ids, (self.depth, _LANE_WORDS), constant_values=UNKNOWN_WORD
        )
        states = [np.full(num_lanes, _ROOT, np.int32)]
        for offset in range(self.depth + _LANE_WORDS):
            states.append(
                self._advanced(states[-1], padded[offset::_LANE_WORDS][:num_lanes])
            )
        return np.column_stack(states[-_LANE_WORDS:]).ravel()[: len(word_ids)]

    def matches(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset and accepting state of every match, sorted by end offset."""
        ends = np.arange(1, len(word_ids) + 1)
        states = self.outputs[self._states(word_ids)]
        match_batches = [np.empty((2, 0), np.int64)]
        while (is_accepting := states != _ROOT).any():
            ends = ends[is_accepting]
            states = states[is_accepting]
            match_batches.append(np.stack([ends, states]))
            states = self.outputs[self.failures[states]]
        ends, states = np.hstack(match_batches)
        order = ends.argsort(kind="stable")
        return ends[order], states[order].astype(np.int32)
