"""Token ids of whole texts from a word-based tokenizer file, with a cache.

Such a tokenizer lower-cases a text, drops white space and encodes letters,
digits and punctuation apart, so the ids of a text are those of its parts in
turn.  Most parts repeat in a corpus; only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"

# Texts of these characters can be taken apart here; other words go to the tokenizer whole.
_PLAIN = re.compile(r"[ \t-\r!-;=-~À-ÖØ-öø-ÿ]*")
# The tokenizer's own split of a lower-cased text, for those characters.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t-\ra-zß-öø-ÿ0-9]+")


def tokenizer_path(folder: str | None = None, name: str = WORD_BPE) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: the
    character itself where it is visible, else the next one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def split(text: str) -> list[str]:
    """The lower-cased parts of a text.  Words with other than plain characters stay whole."""
    if _PLAIN.fullmatch(text):
        return _PARTS.findall(text.lower())
    words = [w.decode() for w in text.encode().lower().split()]
    return [part for w in words for part in (_PARTS.findall(w.lower()) if _PLAIN.fullmatch(w) else [w])]


class CachedTokenizer(dict):
    """Packed ids by lower-cased part.

    Words share their parts, so far fewer entries are kept than there are different words
    with their punctuation: at most about ``most``, and none over ``longest`` characters.
    """

    def __init__(self, path: str, most: int = 300_000, longest: int = 64):
        super().__init__()
        self.tokenizer, self.most, self.longest = Tokenizer.from_file(path), most, longest
        self.tokenize, self.letters = self.tokenizer.model.tokenize, _byte_letters()

    def __missing__(self, part: str) -> bytes:
        if _PLAIN.fullmatch(part):
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        packed = pack(ids)
        if len(part) <= self.longest:
            self[part] = packed
        return packed

    def encode(self, text: bytes | None) -> bytes:
        """The packed ids of ``text``; NULL and empty texts have none."""
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, split((text or b"").decode("utf-8", "replace"))))


_loaded: dict[str, CachedTokenizer] = {}


def cached_tokenizer(path: str) -> CachedTokenizer:
    """The tokenizer of ``path``, kept with its cache for later tasks of this Python worker."""
    if path not in _loaded:
        _loaded[path] = CachedTokenizer(path)
    return _loaded[path]
