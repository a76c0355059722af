"""Token ids of whole texts, with the ids of words kept between batches."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: A text may be cut before a space that follows other than white space: no token of a byte-level BPE spans that place.
_CUT = re.compile(r"(?<=\S) ")
_WHITE_RUN = re.compile(r"\s ")
_LONGEST_KEPT = 64
#: Words whose ids a job keeps unless it has little memory: about 200 MB in each Python worker.
KEPT_WORDS = 500_000
#: Words of these characters alone are split here as the vocabulary's own pattern splits them: ASCII and Latin letters, digits, signs, white space.
_PLAIN = re.compile(r"[\n!-~À-ÖØ-öø-ɏ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ɏ0-9]+|\s+(?!\S)|\s+")
#: A byte-level BPE writes bytes that don't print as characters from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNPRINTED = [b for b in range(256) if b not in _PRINTED]
_BYTE_NAMES = [chr(b if b in _PRINTED else 256 + _UNPRINTED.index(b)) for b in range(256)]
_NAME_OF_BYTE = dict(enumerate(_BYTE_NAMES))


class _WordIds(dict):
    """The ids of words that each follow a space, found when first asked for."""

    def __init__(self, tokenizer, added: list[str], older: dict[str, bytes]):
        self.tokenizer, self.model, self.added, self.older = tokenizer, tokenizer.model, added, older
        self.parts: dict[str, bytes] = {}  # signs and endings within words, which follow no space

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._find(word)
        if len(word) <= _LONGEST_KEPT:
            self[word] = ids
        return ids

    def _find(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._part(_BYTE_NAMES[32] + word)
        if not _PLAIN.fullmatch(word) or any(token in word for token in self.added):
            return whole_ids(self.tokenizer, [" " + word])[0]
        first, *rest = _PARTS.findall(" " + word)
        if not rest:
            return self._part(_byte_names(first))
        return self[first[1:]] + b"".join([self.parts.get(part) or self._ending(part) for part in rest])

    def _ending(self, part: str) -> bytes:
        ids = self._part(_byte_names(part))
        if len(part) <= _LONGEST_KEPT:
            self.parts[part] = ids
        return ids

    def _part(self, named: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(named)]).tobytes()


def _byte_names(part: str) -> str:
    return part.encode().decode("latin-1").translate(_NAME_OF_BYTE)


def whole_ids(tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of texts that the library encodes as they are."""
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordCachingEncoder:
    """Encodes texts by a byte-level BPE of the tokenizers library.

    Words repeat, and so do their parts. Each goes through the library once and its
    ids are kept. When ``keep`` words and parts are held, they become the older ones: those that
    come up again move back, and the rest go at the next change. So up to twice ``keep`` are held. The ids are those of the whole text,
    where an added token such as an end mark has its own id. Added tokens hold no space.
    """

    def __init__(self, path: str, keep: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keep = keep
        self.words = _WordIds(self.tokenizer, self.added, {})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; none for a null or empty text."""
        if len(self.words) > self.keep:
            self.words.older = {}
            self.words = _WordIds(self.tokenizer, self.added, self.words)
        rows = [_CUT.split(t) if _WHITE_RUN.search(t) else t.split(" ") for t in (t or "" for t in texts)]
        heads = whole_ids(self.tokenizer, [row.pop(0) for row in rows])
        ids_of = self.words.__getitem__
        return [head + b"".join(map(ids_of, row)) for head, row in zip(heads, rows)]


@lru_cache(maxsize=1)
def encoder(path: str, keep: int = KEPT_WORDS) -> WordCachingEncoder:
    """The encoder of a vocabulary file, one for each Python worker."""
    return WordCachingEncoder(path, keep)


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
