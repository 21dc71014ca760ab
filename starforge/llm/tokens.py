"""Byte-level BPE ids of whole texts, encoding every distinct word once.

A byte-level BPE never merges across the words of its split pattern, so a text's ids are
its words' ids put together. Most words of a corpus repeat; looking them up costs a
fraction of encoding them again. The pieces kept here are runs of the tokenizer's own
split: a piece starts at a space that follows a word, or where letters end, or is white space
as that pattern cuts it. The ids are therefore those of the ``tokenizers`` library for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice, zip_longest
from operator import itemgetter

import numpy as np

#: Characters that the split pattern takes for white space (Unicode's White_Space).
_SPACE = "\t-\r \x85\xa0  -     　"
#: Letters that most words are made of, and what else may follow them at the end of a split word.
_LETTERS, _AFTER = "A-Za-zÀ-ÖØ-öø-ÿ", "\\x00-@\\[-`{-\\x7f" + _SPACE
_PIECES = re.compile(f" ?[{_LETTERS}]++(?![^{_AFTER}])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SPACES = frozenset("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

#: Distinct pieces a task remembers; beyond it, those not met since are forgotten (about 100 MB).
REMEMBERED_PIECES = 500_000
#: Of them, those that a worker keeps for its next task (about 50 MB): the first ones met, which are the most frequent.
KEPT_PIECES = 250_000
#: Pieces that are put together and encoded as one text.
JOINED_PIECES = 1000


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_PIECES):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        #: Tokens that the library finds in a text before it splits the rest into words.
        self._added = {name: np.array([i], "<u4").tobytes() for name, i in added.items()}
        self._is_added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._tokenizer.model._resize_cache(0)  # new pieces come once: its own memory would only cost time
        self._remembered = remembered
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin with a space, written Ġ
        self._opens[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        pieces = [self._pieces(t) if t else [] for t in texts]
        seen = set().union(*pieces)
        new = seen.difference(self._ids)
        if len(self._ids) + len(new) > self._remembered // 2:
            self._older, self._ids, new = self._ids, {}, seen
        again = new.intersection(self._older)
        self._ids.update((p, self._older[p]) for p in again)
        self._learn(new.difference(again))
        # One call looks all pieces of a text up; for a single piece it would return no tuple.
        return [b"".join(itemgetter(*p)(self._ids)) if len(p) > 1 else b"".join(map(self._ids.__getitem__, p)) for p in pieces]

    def _pieces(self, text: str) -> list[str]:
        if not any(name in text for name in self._added):
            return _PIECES.findall(text)
        self._ids.update(self._added)
        found = []
        for part, name in zip_longest(self._is_added.split(text), self._is_added.findall(text)):
            found += _PIECES.findall(part)
            if name:
                found.append(name)
        return found

    def _learn(self, new: set[str]) -> None:
        """Encode pieces. Those of a space and a word are put together, as a text has them:
        in their ids, only the first one of each piece begins with a space."""
        words = [p for p in new if p[0] == " " and p[-1] not in _SPACES]
        others = [p for p in new if p[0] != " " or p[-1] in _SPACES]
        joined = [words[k:k + JOINED_PIECES] for k in range(0, len(words), JOINED_PIECES)]
        for part, encoded in zip(joined, self._tokenizer.encode_batch_fast(list(map("".join, joined)), add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            raw, starts = ids.tobytes(), (4 * np.flatnonzero(self._opens[ids])).tolist()
            self._ids.update(zip(part, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))))
        for piece, encoded in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._ids[piece] = np.array(encoded.ids, "<u4").tobytes()

    def forget(self, kept: int = 0) -> None:
        """Forget all pieces but the first ``kept``."""
        self._ids = dict(islice((self._older or self._ids).items(), kept))
        self._older = {}


_encoders: dict[str, TextEncoder] = {}


@contextmanager
def encoder(tokenizer_file: str) -> Iterator[TextEncoder]:
    """This worker's encoder for a tokenizer file. The tokenizer is kept between tasks, most
    pieces aren't: the worker may have other work to do next."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    try:
        yield _encoders[tokenizer_file]
    finally:
        _encoders[tokenizer_file].forget(KEPT_PIECES)
