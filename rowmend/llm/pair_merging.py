"""Vectorized BPE merging over many words, with the symbols of all words stored in one flat array."""

from dataclasses import dataclass

import numpy as np

from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules, stored as sorted pair ``keys``, their ``ranks``, and merged symbols (``results``) by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    longest_token: int

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]], longest_token: int) -> "MergeTable":
        """Build a table from ``(left, right, result)`` symbol triples in rank order."""
        left, right, results = np.array(merges, np.int64).reshape(-1, 3).T
        # The last key is a sentinel for pairs that have no merge rule.
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        ranks = np.argsort(keys, kind="stable").astype(np.int32)
        return cls(keys[ranks], ranks, results.astype(np.int32), longest_token)

    @property
    def no_merge(self) -> int:
        return len(self.results)

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the rank of the pair starting at each position, using binary search."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_pos]
        indices = np.searchsorted(self.keys, keys)
        is_merge = (
            (self.keys[indices] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (next_pos > positions)
        )
        return np.where(is_merge, self.ranks[indices], self.no_merge)

    def _lowest_nearby(
        self, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return, for each symbol, the minimum rank within the window of its word that can still affect it.

        A pair can only lose a symbol to a token built from a lower-ranked pair, and no token is longer than
        ``longest_token``. This allows a very long word to be merged at many positions in one pass.
        """
        pos_in_word = np.arange(len(ranks)) - np.repeat(starts, lengths)
        block_starts = np.flatnonzero(pos_in_word % self.longest_token == 0)
        block_min = np.minimum.reduceat(ranks, block_starts)
        window_min = block_min.copy()
        continuations = np.flatnonzero(pos_in_word[block_starts])
        window_min[continuations] = np.minimum(
            window_min[continuations], block_min[continuations - 1]
        )
        window_min[continuations - 1] = np.minimum(
            window_min[continuations - 1], block_min[continuations]
        )
        return np.repeat(window_min, np.diff(block_starts, append=len(ranks)))

    def _to_merge(self, ranks: np.ndarray, min_ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the lowest-ranked pairs, resolving overlaps (as in ``aaaa``) from left to right."""
        positions = np.flatnonzero((ranks == min_ranks) & (ranks < self.no_merge))
        is_run_start = np.diff(positions, prepend=-2) > 1
        run_starts = positions[is_run_start][np.cumsum(is_run_start) - 1]
        # Defer runs that begin further left, because their alignment depends on the merges there.
        is_ready = (run_starts == 0) | (ranks[run_starts - 1] != ranks[run_starts])
        return positions[is_ready & ((positions - run_starts) % 2 == 0)]

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each word of the given ``lengths`` until none remain. Return tokens and new lengths."""
        n_words = len(lengths)
        symbols = symbols.copy()
        word_ids = np.repeat(np.arange(n_words, dtype=np.int32), lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(
                np.concatenate([[True], word_ids[1:] != word_ids[:-1]])
            )
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            drop_mask = min_ranks == self.no_merge
            finished.append((symbols[drop_mask], word_ids[drop_mask]))
            if lengths.max() > 2 * self.longest_token:
                min_ranks = self._lowest_nearby(ranks, starts, lengths)
            positions = self._to_merge(ranks, min_ranks)
            symbols[positions] = self.results[ranks[positions]]
            drop_mask[positions + 1] = True
            ranks[positions] = ranks[positions - 1] = -1
            remaining = np.flatnonzero(~drop_mask)
            symbols = symbols.take(remaining)
            word_ids = word_ids.take(remaining)
            ranks = ranks.take(remaining)
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, word_ids)
        tokens, token_word_ids = map(np.concatenate, zip(*finished))
        return tokens[np.argsort(token_word_ids, kind="stable")], np.bincount(
            token_word_ids, minlength=n_words
        )
