"""SentencePiece encoding with seeded merge-dropout, and decoding.

A word starts as single characters. Its agenda holds every neighbouring pair whose joined
text is a piece of the model; the best-scored merge is done first, the leftmost of equals.
Before a merge is done, a hash keyed with the seed, the task, the stream, the word and the
two parts' places decides whether this candidate is skipped for good; with ``dropout`` 0
none is, and the result is the model's own. Another seed gives another segmentation of the same pieces,
which trains a model on many spellings of a text; every one decodes to the same text.

All words of a batch work through their agendas side by side. Each text draws one of its
task's ``streams`` sets of decisions, so a task works through a frequent word that many
times, not once for each time it occurs. Every task has sets of its own: the more tasks a
corpus fills, the more segmentations a word gets. A task that runs again decides the same.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from starforge.llm.batches import text_parts

SPACE = "▁"
#: Stands for a ▁ of the text itself, which is then spelled in bytes; no valid text has this code.
_LITERAL = "\ud800"
#: Words, counted once a stream, whose ids a task remembers before it starts anew.
REMEMBERED_WORDS = 300_000
#: No piece of a model reads over the start of a word: spaces, then everything up to the next one.
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(*parts) -> np.ndarray:
    h = np.uint64(0)
    for part in parts:
        h = (h ^ part) * _ODD
        h = h ^ (h >> np.uint64(31))
    return h


class DropoutEncoder:
    def __init__(self, model_file: str, dropout: float, seed: int, streams: int):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.plain = [t.replace(SPACE, " ") for t in self.text]
        ordinary = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.piece = {self.text[i]: i for i in ordinary}
        if any(SPACE in p.lstrip(SPACE) for p in self.piece):
            raise ValueError("the model has pieces over more than one word")
        self.bytes = [self.piece_id(model, f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.bytes)}
        # Characters outside the model stand for themselves until the end, numbered after the pieces.
        self.first_other = len(self.text)
        left, right, to = [], [], []
        for text, i in self.piece.items():
            for cut in range(1, len(text)):
                a, b = self.piece.get(text[:cut]), self.piece.get(text[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), to.append(i)
        pair = np.array(left, np.int64) * self.first_other + np.array(right, np.int64)
        order = np.argsort(pair)
        self.pairs, self.to = pair[order], np.array(to, np.int32)[order]
        self.slots = 1 << 22
        self.filter = np.zeros(self.slots, bool)  # most neighbours aren't a merge: a cheap first look
        self.filter[self._slot(self.pairs)] = True
        self.score = np.array([model.get_score(i) for i in ids], np.float32)
        self.key, self.streams = np.uint64((zlib.crc32(str(seed).encode()) + 1) * int(_ODD) % (1 << 64)), streams
        self.skip_below = np.uint64(min(int(dropout * 2.0 ** 32), (1 << 32)))
        self.task = 0
        self.forget()

    def forget(self) -> None:
        self.known: list[dict[str, bytes]] = [{} for _ in range(self.streams)]

    @staticmethod
    def piece_id(model, text: str) -> int:
        found = model.piece_to_id(text)
        if model.id_to_piece(found) != text:
            raise ValueError(f"the model has no piece {text}: characters that it lacks would be lost")
        return found

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return ((pair.astype(np.uint64) * _ODD) >> np.uint64(42)).astype(np.int64)

    def _merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that joins a and b, or -1."""
        out = np.full(a.shape, -1, np.int32)
        pair = a.astype(np.int64) * self.first_other + b
        likely = (a >= 0) & (b >= 0) & (a < self.first_other) & (b < self.first_other)
        likely &= self.filter[self._slot(np.where(likely, pair, 0))]
        wanted = pair[likely]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        out[likely] = np.where(self.pairs[at] == wanted, self.to[at], -1)
        return out

    def _segment(self, words: list[str], stream: int) -> list[bytes]:
        """Ids, 4 bytes each, of words of about one length; all agendas side by side."""
        width, n = max(map(len, words)), len(words)
        codes = np.zeros((n, width), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, n)
        inside = np.arange(width) < lengths[:, None]
        codes[inside] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        distinct, where = np.unique(codes, return_inverse=True)
        as_piece = np.array([self.piece.get(chr(c), self.first_other + int(c)) for c in distinct], np.int32)
        symbol = np.where(inside, as_piece[where.reshape(codes.shape)], np.int32(-1))
        # The same for a word in any company, so that a task decides the same when it runs again.
        powers = np.cumprod(np.full(width, _ODD))
        word = _mixed(codes.astype(np.uint64) @ powers ^ self.key ^ np.uint64(self.task * self.streams + stream))
        columns = np.arange(width + 1)
        start = np.minimum(columns, lengths[:, None]).astype(np.int32)  # where each symbol begins
        symbol = np.concatenate([symbol, np.full((n, 1), -1, np.int32)], axis=1)

        def candidate(rows, at):
            to = self._merged(symbol[rows, at], symbol[rows, at + 1])
            found = np.flatnonzero(to >= 0)
            r, c = rows[found], at[found]
            end = np.where(c + 2 <= width, start[r, np.minimum(c + 2, width)], lengths[r])
            drawn = _mixed(word[r], start[r, c].astype(np.uint64), start[r, c + 1].astype(np.uint64), end.astype(np.uint64)) >> np.uint64(32)
            to[found[drawn < self.skip_below]] = -1
            return to

        rows, at = np.nonzero(inside[:, 1:])
        merge = np.full((n, width + 1), -1, np.int32)
        merge[rows, at] = candidate(rows, at)
        worst = np.float32(-np.inf)
        value = np.where(merge >= 0, self.score[merge], worst)
        active = np.flatnonzero((merge >= 0).any(axis=1))
        while len(active):
            at = value[active].argmax(axis=1)
            symbol[active, at] = merge[active, at]
            source = np.minimum(columns + (columns > at[:, None]), width)  # what follows the merged pair moves up
            source += active[:, None] * (width + 1)
            for table in (symbol, start, merge, value):
                table[active] = table.take(source)
            for rows, place in ((active, at), (active[at > 0], at[at > 0] - 1)):
                to = candidate(rows, np.minimum(place, width - 1))
                merge[rows, place], value[rows, place] = to, np.where(to >= 0, self.score[to], worst)
            active = active[(value[active] > worst).any(axis=1)]
        kept = symbol >= 0
        ends = np.cumsum(kept.sum(axis=1) * 4).tolist()
        raw = symbol[kept].astype("<i4").tobytes()
        out = [raw[i:j] for i, j in zip([0, *ends], ends)]
        for row in np.flatnonzero((symbol >= self.first_other).any(axis=1)).tolist():
            pieces: list[int] = []
            for s in symbol[row][kept[row]].tolist():
                pieces.extend([s] if s < self.first_other else [self.bytes[b] for b in self._spelled(s - self.first_other)])
            out[row] = np.array(pieces, "<i4").tobytes()
        return out

    @staticmethod
    def _spelled(code: int) -> bytes:
        return (SPACE if code == ord(_LITERAL) else chr(code)).encode()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; NULL and '' have none."""
        split = [_WORDS.findall(SPACE + t.replace(SPACE, _LITERAL).replace(" ", SPACE)) if t else [] for t in texts]
        drawn = [(zlib.crc32(t.encode()) if t else 0) % self.streams for t in texts]
        if sum(map(len, self.known)) > REMEMBERED_WORDS:
            self.forget()
        for stream, known in enumerate(self.known):
            new = set().union(*(w for w, d in zip(split, drawn) if d == stream)).difference(known)
            self._learn(sorted(new, key=len), stream)
        return [np.frombuffer(b"".join(map(self.known[d].__getitem__, w)), "<i4") for w, d in zip(split, drawn)]

    def _learn(self, new: list[str], stream: int) -> None:
        first = 0
        while first < len(new):  # words of like length together, and a bounded table
            size = max(1, min(20_000, 400_000 // max(8, 2 * len(new[first]))))
            part = new[first:first + size]
            if len(part[-1]) > 2 * len(part[0]) + 4:
                part = [w for w in part if len(w) <= 2 * len(part[0]) + 4]
            self.known[stream].update(zip(part, self._segment(part, stream)))
            first += len(part)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, whatever merges were skipped."""
        text = "".join(map(self.plain.__getitem__, ids))
        if "<0x" in text and not self.byte_of.keys().isdisjoint(ids):
            text = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.plain[i].encode() for i in ids).decode("utf-8", "replace")
        return text[1:]


_encoders: dict[tuple, DropoutEncoder] = {}


@contextmanager
def _encoder(*settings) -> Iterator[DropoutEncoder]:
    """This worker's encoder; the words it has learned go when the task ends."""
    if settings not in _encoders:
        _encoders.clear()
        _encoders[settings] = DropoutEncoder(*settings)
    task = TaskContext.get()
    _encoders[settings].task = task.partitionId() if task else 0
    try:
        yield _encoders[settings]
    finally:
        _encoders[settings].forget()


def _id_lists(found: list[np.ndarray], texts: list[str | None]) -> pa.ListArray:
    """Ids of each text; NULL where the text is."""
    offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32(), mask=np.array([*(t is None for t in texts), False]))
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def encode(documents: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, streams: int = 4) -> DataFrame:
    """doc_id, ids and n_tokens of every row's whole text; NULL gives NULL, an empty text no ids."""
    schema = documents.select("doc_id").schema.add("ids", ArrayType(IntegerType())).add("n_tokens", "long")

    def encoded(batches):
        with _encoder(model_file, dropout, seed, streams) as coder:
            for batch in text_parts(batches):
                texts = batch.column(1).to_pylist()
                found = coder.encode(texts)
                sizes = pa.array([None if t is None else len(i) for t, i in zip(texts, found)], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(found, texts), sizes], ["doc_id", "ids", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(encoded, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with a column ``text`` made from its ids; NULL ids give NULL."""
    kept = encoded.drop("text")
    schema = StructType([*kept.schema.fields, StructField("text", StringType())])

    def decoded(batches):
        with _encoder(model_file, 0.0, 0, 1) as coder:
            for batch in batches:
                texts = [None if i is None else coder.decode(i) for i in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return kept.mapInArrow(decoded, schema)


def round_trip(documents: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, streams: int = 4) -> DataFrame:
    """What ``encode`` returns, and lossless: whether the ids decode to the very text."""
    schema = documents.select("doc_id").schema.add("ids", ArrayType(IntegerType())).add("n_tokens", "long").add("lossless", "boolean")

    def checked(batches):
        with _encoder(model_file, dropout, seed, streams) as coder:
            for batch in text_parts(batches):
                texts = batch.column(1).to_pylist()
                found = coder.encode(texts)
                sizes = pa.array([None if t is None else len(i) for t, i in zip(texts, found)], pa.int64())
                same = pa.array([None if t is None else coder.decode(i.tolist()) == t for t, i in zip(texts, found)], pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column(0), _id_lists(found, texts), sizes, same],
                                                 ["doc_id", "ids", "n_tokens", "lossless"])

    return documents.select("doc_id", "text").mapInArrow(checked, schema)
