"""Linear-time byte-pair encoding (BPE) of words without explicitly applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each prefix of a word therefore has a unique last
token: among the Aho-Corasick matches ending at that position, the one compatible with the last token of the
preceding prefix. Backtracking from the end of the word by token length recovers its token IDs.

Encoding is vectorized across words, one symbol per NumPy step, and shared prefixes are computed once. The rare
words that are too long for this are processed individually.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pandas as pd

# Each byte has two symbols: a regular one and an end-of-word variant.
SYMBOL_BITS = 9

_MAX_VECTORIZED_LENGTH = 96
_NO_MERGE_RANK = 2**32
_PAIR_CACHE_SIZE = 2**16


class MergeRules:
    """Token derivations, built from each symbol's token ID and the ``(left, right, merged)`` merges in rank order."""

    def __init__(
        self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self.spellings = {token: chr(symbol) for symbol, token in enumerate(symbols)}
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = [(-1, 0, 0)] * (
            max(*symbols, *(merged for _, _, merged in merges)) + 1
        )
        for rank, (left, right, merged) in enumerate(merges):
            # A merge whose inputs can never be adjacent is unreachable, so its token must not become a candidate.
            if (
                left in self.spellings
                and right in self.spellings
                and self.compatible(left, right, until=rank)
            ):
                self._origins[merged] = (rank, left, right)
                self.spellings[merged] = self.spellings[left] + self.spellings[right]
        self.lengths = np.array(
            [len(self.spellings.get(token, "")) for token in range(len(self._origins))]
        )
        self._pairs, self._pair_ranks = pd.Index(self._ranks, np.int64), np.array(
            [*self._ranks.values(), _NO_MERGE_RANK]
        )
        self._made_at, self._heads, self._tails = np.array(self._origins).T.copy()

    def compatible(self, left: int, right: int, until: int = _NO_MERGE_RANK) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. At each step, the two subtokens at the boundary
        must not merge before either is consumed by a merge on its own side. Equal-rank merges apply left to right.
        """
        while self._ranks.get(left << 32 | right, _NO_MERGE_RANK) >= until:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                right, until = right_head, right_rank + 1
            else:
                return True
        return False

    def compatible_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of ``compatible`` that checks each distinct pair once."""
        inverse, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
        left = pairs >> 32
        right = pairs & 0xFFFFFFFF
        until = _NO_MERGE_RANK
        is_compatible = np.empty(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            is_compatible[pending] = no_merge = (
                self._pair_ranks[self._pairs.get_indexer(left << 32 | right)] >= until
            )
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            is_active = no_merge & (np.maximum(left_rank, right_rank) >= 0)
            left = np.where(undo_left, self._tails[left], left)[is_active]
            right = np.where(undo_left, right, self._heads[right])[is_active]
            until = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            pending = pending[is_active]
        return is_compatible[inverse]


class SuffixAutomaton:
    """Vectorized Aho-Corasick automaton that finds the tokens ending at each symbol.

    ``longest`` maps a state to its longest matching token, and ``shorter`` maps a token to the next shorter match.
    """

    def __init__(self, spellings: Mapping[int, str]) -> None:
        token_ids = {text: token for token, text in spellings.items()}
        prefixes = sorted(
            {text[:end] for text in token_ids for end in range(len(text) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        edges, failure_links, longest = [-1], [0], [-1]
        for prefix in prefixes[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            edges.append(states[prefix[:-1]] << SYMBOL_BITS | ord(prefix[-1]))
            failure_links.append(states[suffix])
            longest.append(token_ids.get(prefix, longest[states[suffix]]))
        self._edges = pd.Index(edges)
        self._fallbacks = np.array(failure_links)
        self.longest = np.array(longest)
        self.shorter = np.full(max(spellings) + 1, -1)
        self.shorter[list(spellings)] = self.longest[
            self._fallbacks[[states[text] for text in spellings.values()]]
        ]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = self._edges.get_indexer(
                states << SYMBOL_BITS | symbols[pending]
            )
            pending = pending[targets < 0]
            states = self._fallbacks[states[targets < 0]]
        return next_states


class PrefixEncoder:
    """Encodes words using a vocabulary's merge rules."""

    def __init__(self, rules: MergeRules) -> None:
        self._rules = rules
        self._automaton = SuffixAutomaton(rules.spellings)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``. Return the token IDs and each word's offset into them."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        last_tokens = np.empty(len(symbols), np.int32)
        is_long = lengths > _MAX_VECTORIZED_LENGTH
        self._solve_in_lockstep(
            symbols, starts[~is_long], lengths[~is_long], last_tokens
        )
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            last_tokens[start:end] = self._solve_alone(symbols[start:end])
        ends = np.flatnonzero(self._trace_back(last_tokens, offsets))
        return last_tokens[ends], np.searchsorted(ends, offsets)

    def _solve_in_lockstep(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        """Write the last token of every word prefix to ``last_tokens``, at the position of the prefix's last symbol."""
        positions, stops = starts, starts + lengths
        prefix_ids = np.zeros(len(positions), np.int64)
        states = np.zeros(1, np.int64)
        for length in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero(positions < stops)
            positions = positions[active]
            stops = stops[active]
            prefix_ids, transitions = pd.factorize(
                prefix_ids[active] << SYMBOL_BITS | symbols[positions]
            )
            states = self._automaton.step(
                states[transitions >> SYMBOL_BITS], transitions & (2**SYMBOL_BITS - 1)
            )
            ends = np.empty(len(transitions), np.int64)
            ends[prefix_ids] = positions
            last_tokens[positions] = self._choose(
                self._automaton.longest[states], ends, length, last_tokens
            )[prefix_ids]
            positions = positions + 1

    def _choose(
        self,
        tokens: np.ndarray,
        ends: np.ndarray,
        prefix_length: int,
        last_tokens: np.ndarray,
    ) -> np.ndarray:
        """Select each prefix's longest matching token that is compatible with the preceding token."""
        pending = np.flatnonzero(self._rules.lengths[tokens] < prefix_length)
        while len(pending):
            ids = tokens[pending]
            pending = pending[
                ~self._rules.compatible_pairs(
                    last_tokens[ends[pending] - self._rules.lengths[ids]], ids
                )
            ]
            tokens[pending] = self._automaton.shorter[tokens[pending]]
        return tokens

    def _solve_alone(self, symbols: np.ndarray) -> list[int]:
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._rules.compatible)
        last_tokens = []
        for end, (token, length) in self._matcher.iter(
            symbols.astype("<u2").tobytes().decode("utf-16-le")
        ):
            if end == len(last_tokens) and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
        return last_tokens

    def _trace_back(self, last_tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of token end positions by backtracking from the end of each word."""
        is_end = np.zeros(len(last_tokens), bool)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        for _ in range(_MAX_VECTORIZED_LENGTH):
            starts, positions = (
                starts[positions >= starts],
                positions[positions >= starts],
            )
            is_end[positions] = True
            positions -= self._rules.lengths[last_tokens[positions]]
        for start, position in zip(starts, positions):
            while position >= start:
                is_end[position] = True
                position -= self._rules.lengths[last_tokens[position]]
        return is_end

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for token, text in self._rules.spellings.items():
            matcher.add_word(text, (token, len(text)))
        matcher.make_automaton()
        return matcher
