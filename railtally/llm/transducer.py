"""Byte-pair encoding as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if each adjacent pair is unchanged when re-encoded
in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The merges therefore compile
to a nondeterministic transducer that matches tokens byte by byte and may end a token wherever it can validly
follow the previous one. A deterministic state is the set of active candidate parses. Tokens are emitted once
all candidates agree on them, and the required lookahead is bounded by the vocabulary, not by the input.

Input after an emitted token is encoded independently of what came before. A state therefore depends only
on the pending bytes (read but not yet emitted), which serve as its cache key.
"""

from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

from railtally.llm.blocks import BoundedCache

# A candidate's completed but not yet emitted tokens, and the bytes of its current partial token.
ParseCandidate = tuple[tuple[bytes, ...], bytes]

INITIAL_STATE: tuple[ParseCandidate, ...] = (((), b""),)
NO_MERGE = float("inf")


class MergeTransducer:
    """BPE encoder whose merge ranks are also its token ids. Ids are returned packed as native 32-bit integers.

    Arcs are built on demand and cached. Beyond `max_arcs`, entries are evicted and rebuilt when needed.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000):
        self._ranks = ranks
        # Intern the prefixes so that all states share one copy of each.
        prefixes = (token[:end] for token in ranks for end in range(1, len(token) + 1))
        self._prefixes = {prefix: prefix for prefix in prefixes}
        self._arcs = BoundedCache(self._arc, max_arcs, longest_key=None)
        self._final_outputs = BoundedCache(
            self._final_output, max_arcs // 3, longest_key=None
        )
        self._states = BoundedCache(self._state, max_arcs // 4, longest_key=None)
        self._is_stable = BoundedCache(self._survives_merging, max_arcs // 4)
        self._output = lru_cache(max_arcs // 10)(self._measured)

    def encode(self, piece: bytes) -> bytes:
        """Encode one match of the split pattern. A piece that is in the vocabulary maps directly to its id."""
        return (
            self._packed([piece])
            if piece in self._ranks
            else b"".join([ids for _, ids in self.emissions(piece)])
        )

    def emissions(self, piece: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield (bytes read so far, packed ids) for each output of the transducer."""
        arcs, bytes_emitted = self._arcs, 0
        for bytes_read in range(1, len(piece) + 1):
            if output := arcs[piece[bytes_emitted:bytes_read]]:
                bytes_emitted += output[0]
                yield bytes_read, output[1]
        yield len(piece), self._final_outputs[piece[bytes_emitted:]]

    def _arc(self, pending: bytes) -> tuple[int, bytes] | None:
        """Return (byte length, packed ids) of the tokens all candidates agree on after the last byte, or None."""
        common_prefix = []
        for choices in zip(
            *[
                tokens
                for tokens, _ in self._advanced(
                    self._states[pending[:-1]], pending[-1:]
                )
            ]
        ):
            if len(set(choices)) > 1:
                break
            common_prefix.append(choices[0])
        return self._output(*common_prefix) if common_prefix else None

    def _final_output(self, pending: bytes) -> bytes:
        return self._packed(self._ended(self._states[pending]) or ())

    def _state(self, pending: bytes) -> tuple[ParseCandidate, ...]:
        cached_length = next(
            (
                end
                for end in range(len(pending) - 1, 0, -1)
                if pending[:end] in self._states
            ),
            0,
        )
        candidates = (
            self._states[pending[:cached_length]] if cached_length else INITIAL_STATE
        )
        for position in range(cached_length, len(pending)):
            candidates = self._advanced(candidates, pending[position : position + 1])
        return candidates

    def _advanced(
        self, candidates: tuple[ParseCandidate, ...], byte: bytes
    ) -> tuple[ParseCandidate, ...]:
        next_candidates = [
            (tokens, extended)
            for tokens, prefix in candidates
            if (extended := self._prefixes.get(prefix + byte))
        ]
        if completed_tokens := self._ended(candidates):
            next_candidates.append((completed_tokens, byte))
        return tuple(next_candidates)

    def _ended(
        self, candidates: tuple[ParseCandidate, ...]
    ) -> tuple[bytes, ...] | None:
        """Return the tokens of the candidate that can end a token here. Encodings are unique, so at most one can."""
        for tokens, prefix in candidates:
            if prefix in self._ranks and self._is_stable[(*tokens[-1:], prefix)]:
                return (*tokens, prefix)
        return None

    def _survives_merging(self, tokens: tuple[bytes, ...]) -> bool:
        """Return whether merging the tokens' bytes (lowest rank first, leftmost on ties) reproduces the tokens."""
        get_rank = self._ranks.get
        parts = [bytes([byte]) for token in tokens for byte in token]
        ranks = [
            get_rank(left + right, NO_MERGE) for left, right in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks, default=NO_MERGE)) != NO_MERGE:
            merge_index = ranks.index(min_rank)
            parts[merge_index] += parts.pop(merge_index + 1)
            del ranks[merge_index]
            for left in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(ranks))
            ):
                ranks[left] = get_rank(parts[left] + parts[left + 1], NO_MERGE)
        return tuple(parts) == tokens

    def _measured(self, *tokens: bytes) -> tuple[int, bytes]:
        return sum(map(len, tokens)), self._packed(tokens)

    def _packed(self, tokens: Iterable[bytes]) -> bytes:
        return array("i", [self._ranks[token] for token in tokens]).tobytes()
