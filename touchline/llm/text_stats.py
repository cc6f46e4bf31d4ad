"""Statistics of one whole text, computed on demand.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
DIGITS = b"0123456789"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a character


def count_of(text: bytes, chars: bytes) -> int:
    """How many bytes of ``text`` are among ``chars``."""
    return len(text) - len(text.translate(None, chars))


def words_in_repeated_windows(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more, the
    first occurrence included.  Windows are compared by 64-bit hashes."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, zip(*[words[i:] for i in range(width)], strict=False)),
                         np.int64, n)
    in_order = np.sort(hashes)
    again = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(again):
        return 0
    repeated = np.isin(hashes, again)
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i:i + n] |= repeated
    return int(covered.sum())


class TextStats:
    """The statistics of one text; NULL counts as an empty text."""

    def __init__(self, text: bytes | None):
        self.text = text or b""
        self.words = self.text.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text.translate(None, WHITE_SPACE + CONTINUATION))

    @cached_property
    def n_symbols(self) -> int:
        return count_of(self.text, SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return words_in_repeated_windows(self.words)

    @cached_property
    def n_letters(self) -> int:
        return count_of(self.text, LETTERS)

    @cached_property
    def n_upper(self) -> int:
        return count_of(self.text, UPPER)

    @cached_property
    def n_digits(self) -> int:
        return count_of(self.text, DIGITS)

    @cached_property
    def n_exclamations(self) -> int:
        return count_of(self.text, b"!")

    @cached_property
    def n_distinct(self) -> int:
        return len(set(self.words))

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))
