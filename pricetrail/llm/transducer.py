"""Compile a BPE vocabulary into a deterministic transducer from characters to token counts.

A sequence of pieces is a valid encoding if and only if every adjacent pair encodes to itself. This defines a
nondeterministic automaton that tracks the previous piece and branches on where the next one ends. The subset
construction makes it deterministic: a state is the set of active candidates, and a transition emits the tokens
that all of them have completed (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA").

The full transition table is too large to precompute, so each transition is compiled lazily on first use.
"""

from collections.abc import Mapping

import numpy as np

from pricetrail.llm.vocabulary import SPACE_MARK, merge_by_rank

START_STATE = 0
# Sentinel one past the last Unicode code point. It flushes pending tokens and resets to START_STATE.
END_OF_TEXT = 0x110000

_SYMBOL_BITS = 21
_COUNT_BITS = 24
_SLOT_BITS = 22
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15

# A candidate tokenization: (previous piece, prefix of the next piece, count of tokens completed but not emitted).
Guess = tuple[str, str, int]


class CountingTransducer:
    """Vectorized token counter that caches compiled transitions in an open-addressing NumPy hash table."""

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = ranks
        self._beginnings = {
            piece[:size] for piece in ranks for size in range(1, len(piece))
        }
        self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted token count for each pair of state and code point."""
        keys = states << _SYMBOL_BITS | symbols
        slots = self._home(keys)
        entries = self._table.take(slots, axis=0)
        miss_indices = np.flatnonzero(entries[:, 0] != keys)
        if miss_indices.size:
            slots = self._claim(keys[miss_indices])
            new_slots = np.unique(slots[self._table[slots, 1] < 0])
            self._table[new_slots, 1] = [
                self._compile(key) for key in self._table[new_slots, 0].tolist()
            ]
            self._transitions += new_slots.size
            entries[miss_indices, 1] = self._table[slots, 1]
        return entries[:, 1] >> _COUNT_BITS, entries[:, 1] & (1 << _COUNT_BITS) - 1

    def trim(self, max_states: int) -> None:
        """Bound memory use by resetting the caches when they grow too large. A reset invalidates state IDs."""
        if len(self._states) > max_states or len(self._table) > 1 << _SLOT_BITS:
            self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[Guess, ...]] = [(("", "", 0),)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._guesses: dict[Guess, Guess] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}
        self._table = np.full((1 << _SLOT_BITS, 2), -1, np.int64)
        self._transitions = 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys * _HASH_MULTIPLIER >> 65 - len(self._table).bit_length()
            & len(self._table) - 1
        )

    def _claim(self, keys: np.ndarray) -> np.ndarray:
        """Find or allocate each key's slot by linear probing. A newly allocated slot has a negative value."""
        while self._transitions + keys.size > 0.75 * len(self._table):
            entries = self._table[self._table[:, 0] >= 0]
            self._table, self._transitions = (
                np.full((2 * len(self._table), 2), -1, np.int64),
                0,
            )
            self._table[self._claim(entries[:, 0]), 1] = entries[:, 1]
            self._transitions = len(entries)
        table_keys = self._table[:, 0]
        slots = self._home(keys)
        unresolved = np.arange(keys.size)
        while unresolved.size:
            insertable = unresolved[table_keys[slots[unresolved]] < 0]
            table_keys[slots[insertable]] = keys[insertable]
            unresolved = unresolved[table_keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) % len(table_keys)
        return slots

    def _compile(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        candidates = self._states[state]
        if symbol == END_OF_TEXT:
            return START_STATE << _COUNT_BITS | candidates[-1][2]

        character = SPACE_MARK if symbol == ord(" ") else chr(symbol)
        next_candidates, completed = [], None
        for before, prefix, pending in candidates:
            piece = prefix + character
            if piece in self._beginnings:
                next_candidates.append((before, piece, pending))
            if (
                completed is None
                and (piece in self._ranks or not prefix)
                and self._can_follow(before, piece)
            ):
                completed = (
                    piece,
                    "",
                    pending + (1 if piece in self._ranks else len(piece.encode())),
                )
        # The text so far has a unique encoding, so exactly one candidate ends here. It is always stored last.
        next_candidates.append(completed)

        emitted = min([pending for _, _, pending in next_candidates])
        next_state = tuple(
            [
                (before, prefix, pending - emitted)
                for before, prefix, pending in next_candidates
            ]
        )
        state_id = self._numbers.get(next_state)
        if state_id is None:
            next_state = tuple(
                [
                    self._guesses.setdefault(candidate, candidate)
                    for candidate in next_state
                ]
            )
            state_id = self._numbers[next_state] = len(self._states)
            self._states.append(next_state)
        return state_id << _COUNT_BITS | emitted

    def _can_follow(self, before: str, piece: str) -> bool:
        is_valid = self._neighbours.get((before, piece))
        if is_valid is None:
            is_valid = self._neighbours[before, piece] = (
                merge_by_rank(before + piece, self._ranks)[-1] == piece
            )
        return is_valid
