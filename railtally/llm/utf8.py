"""Incremental UTF-8 decoding, for tokens that end in the middle of a character."""

from collections.abc import Iterable, Iterator

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Well-formed sequences per the Unicode standard: lead bytes, and the allowed range of each continuation byte.
_VALID_SEQUENCES = [
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
]
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: continuations
    for lead_bytes, continuations in _VALID_SEQUENCES
    for byte in lead_bytes
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """State machine that buffers an incomplete trailing character. Invalid bytes are replaced with U+FFFD."""

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk and return the characters it completes."""
        data = self._unfinished + data
        # Every lead byte resets the state machine, so the last three bytes determine its final state.
        expected_ranges, num_pending = (), 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                num_pending = num_pending + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                num_pending = 1
        complete_length = len(data) - num_pending if expected_ranges else len(data)
        self._unfinished = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def close(self) -> str:
        """Flush any buffered bytes and reset the decoder for reuse."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")


def streamed(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the characters completed by each chunk, then flush the decoder."""
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.close()
