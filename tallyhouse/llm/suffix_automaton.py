"""Suffix automata over arbitrary alphabets, with vectorized greedy parsing of texts into longest-match phrases.

Transitions are stored in a perfect hash table, so an automaton's size scales with its text rather than its alphabet.
Each state and symbol has a 64-bit *code*. Their sum is unique to the (state, symbol) pair and is the transition key.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.texts import GOLDEN_GAMMA

# The symbol for characters missing from the reference, and the dead state (no transitions) that it leads to.
FOREIGN = STUCK = 0
# Parses from different offsets converge quickly, so a block's start state is predicted from this many prior symbols.
WARMUP_LENGTH = 32


class Automaton(NamedTuple):
    """A suffix automaton. The sorted ``characters`` map to symbols numbered from 1.

    ``restarts`` holds the state reached when each symbol starts a new phrase. A key's high bits select one of the
    ``multipliers``, and the high bits of the product give its slot in ``keys``.
    """

    n_chars: int
    characters: np.ndarray
    restarts: np.ndarray
    multipliers: np.ndarray
    keys: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: np.ndarray) -> Automaton:
        """Build the automaton that accepts all substrings of ``reference``, a non-empty array of code points."""
        characters, symbols = np.unique(reference, return_inverse=True)
        edges = _build_transitions((symbols + 1).tolist())
        codes = (
            np.arange(1, len(edges) + 1, dtype=np.uint64)
            * np.uint64(len(characters) + 1)
            * GOLDEN_GAMMA
        )
        keys = (
            codes.repeat(list(map(len, edges)))
            + np.fromiter(chain.from_iterable(edges), np.uint64) * GOLDEN_GAMMA
        )
        restarts = np.full(len(characters) + 1, STUCK, np.uint64)
        restarts[list(edges[0])] = codes[list(edges[0].values())]

        multipliers, slots = _build_perfect_hash(keys)
        table = np.ones((2, 2 * len(multipliers)), np.uint64)
        table[:, slots] = (
            keys,
            codes[np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)],
        )
        return cls(len(reference), characters, restarts, multipliers, *table)

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        table = np.full(
            max(self.characters[-1], code_points.max()) + 1,
            FOREIGN,
            np.min_scalar_type(len(self.characters)),
        )
        table[self.characters] = np.arange(1, len(self.characters) + 1)
        return table[code_points]

    def parse(
        self, blocks: np.ndarray, first_blocks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of phrases starting in each block (a column of symbols) and the block's end state.

        The blocks at ``first_blocks`` start a text in the given ``states``; all others continue the previous block.
        Blocks run speculatively from predicted states, and mispredicted ones are rerun, so the result is exact.
        """
        _, start_states = self._run(
            np.roll(blocks[-WARMUP_LENGTH:], 1, axis=1),
            np.full(blocks.shape[1], STUCK, np.uint64),
        )
        start_states[first_blocks] = states
        n_phrases, end_states = self._run(blocks, start_states)
        is_continuation = np.ones(blocks.shape[1] + 1, bool)
        is_continuation[first_blocks] = is_continuation[-1] = False

        def find_mispredicted_blocks() -> np.ndarray:
            return np.flatnonzero(
                is_continuation[:-1] & (start_states != np.roll(end_states, 1))
            )

        if len(to_rerun := find_mispredicted_blocks()):
            start_states[to_rerun] = end_states[to_rerun - 1]
            n_phrases[to_rerun], end_states[to_rerun] = self._run(
                blocks[:, to_rerun], start_states[to_rerun]
            )
        for block in find_mispredicted_blocks():
            while (
                is_continuation[block] and start_states[block] != end_states[block - 1]
            ):
                start_states[block] = end_states[block - 1]
                n_phrases[block], end_states[block] = self._walk(
                    blocks[:, block].tolist(), int(start_states[block])
                )
                block += 1
        return n_phrases, end_states

    def _run(
        self, blocks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_phrases = np.zeros(len(states), np.int32)
        for symbols in blocks:
            keys = states + symbols * GOLDEN_GAMMA
            slots = _places(keys, self.multipliers)
            is_miss = self.keys.take(slots) != keys
            states = self.targets.take(slots)
            states += is_miss * (self.restarts.take(symbols) - states)
            n_phrases += is_miss
        return n_phrases, states

    def _walk(self, symbols: Sequence[int], state: int) -> tuple[int, int]:
        """Scalar version of ``_run`` for a single block, where plain integers are much faster than arrays."""
        restarts, multipliers, keys, targets = map(memoryview, self[2:])
        n_phrases = 0
        gamma = int(GOLDEN_GAMMA)
        shift = 65 - len(multipliers).bit_length()
        for symbol in symbols:
            key = (state + symbol * gamma) % 2**64
            slot = key * multipliers[key >> shift] % 2**64 >> shift - 1
            n_phrases, state = (
                (n_phrases, targets[slot])
                if keys[slot] == key
                else (n_phrases + 1, restarts[symbol])
            )
        return n_phrases, state


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys >> np.uint64(65 - n_buckets.bit_length())).view(np.int64)


def _places(keys: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    return _assign_buckets(
        keys * multipliers.take(_assign_buckets(keys, len(multipliers))),
        2 * len(multipliers),
    )


def _build_perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket multipliers and key slots. Each bucket retries random multipliers until no key collides."""
    rng = np.random.default_rng(0)
    multipliers = np.ones(2 << (3 * len(keys) // 8).bit_length(), np.uint64)
    slot_counts = np.zeros(2 * len(multipliers), np.int32)
    pending_keys = keys
    while len(pending_keys):
        buckets = _assign_buckets(pending_keys, len(multipliers))
        multipliers[buckets] = rng.integers(
            2**64, size=len(pending_keys), dtype=np.uint64
        )
        slots = _places(pending_keys, multipliers)
        np.add.at(slot_counts, slots, 1)
        needs_retry = np.isin(buckets, buckets[slot_counts[slots] > 1])
        np.subtract.at(slot_counts, slots[needs_retry], 1)
        pending_keys = pending_keys[needs_retry]
    return multipliers, _places(keys, multipliers)


def _build_transitions(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Build the minimal suffix automaton of ``symbols`` and return each state's transitions. State 0 is the start."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(state_edges: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(state_edges)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        clone = add_state(dict(edges[target]), suffix_links[target], depths[state] + 1)
        suffix_links[last] = suffix_links[target] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = suffix_links[state]
    return edges
