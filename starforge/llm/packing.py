"""Packing texts into fixed windows of tokens by the sum-of-squares rule.

Texts arrive one by one. Whole windows are cut off first; the rest of a text goes where it
keeps the partly filled windows most evenly spread over the fill levels: ``count[h]`` is
how many open windows are filled to level h, and the text takes the level (or a new
window) after which the sum of the squared counts is smallest. That keeps partners for
every length in stock, so few texts are cut. Windows still open at the end of a partition,
or when too many are open, are filled up from each other; the last rest becomes windows
whose lengths are powers of two, which need no padding.

Every partition packs its own texts in the order in which it reads them, so nothing is
shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starforge.llm.batches import text_parts
from starforge.llm.tokens import encoder

WINDOW_TOKENS = 1024
#: Open windows that a partition keeps at most.
OPEN_WINDOWS = 4096
#: Sequence ids of a partition start at its number times this.
SEQUENCES_PER_PARTITION = 1 << 36
END = b"\0\0\0\0"

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Sum-of-squares packing of one stream of texts. A piece is [doc_id, start, ids, doc_tokens]."""

    def __init__(self, window: int = WINDOW_TOKENS, first_sequence: int = 0, open_windows: int = OPEN_WINDOWS):
        self.window, self.sequence, self.limit = window, first_sequence, open_windows
        self.count = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)  # fill level: windows, each a list of pieces
        self.opened = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """ids: 4 bytes a token."""
        tokens = len(ids) // 4
        whole = tokens - tokens % self.window
        for start in range(0, whole, self.window):
            self._close([[doc_id, start, ids[4 * start:4 * (start + self.window)], tokens]])
        size = tokens - whole
        if not size:
            return
        # Change of the sum of squares, halved and without what all choices share.
        level = int(self._change(size).argmin())
        pieces = [] if level == 0 else self.open[level].pop()
        if level:
            self.count[level] -= 1
            self.opened -= 1
        pieces.append([doc_id, whole, ids[4 * whole:], tokens])
        if level + size == self.window:
            self._close(pieces)
            return
        self.open[level + size].append(pieces)
        self.count[level + size] += 1
        self.opened += 1
        if self.opened > self.limit:
            self.settle(last=False)

    def _change(self, size: int) -> np.ndarray:
        """Per level that has room for ``size`` tokens (0: a new window), how the sum of squares changes."""
        after = 2.0 * self.count[size:] + 1
        after[-1] = 0  # a full window is no longer open
        change = after + 1 - 2.0 * self.count[:len(after)]
        change[self.count[:len(after)] == 0] = np.inf
        change[0] = after[0]
        return change

    def settle(self, last: bool = True) -> None:
        """Fill the open windows up from each other, the fullest from the emptiest."""
        windows = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        self.open.clear()
        self.count[:] = 0
        self.opened = 0
        rest: list[list] = []
        while windows:
            target = windows.pop(0) if not rest else rest
            rest = []
            room = self.window - sum(len(p[2]) for p in target) // 4
            while room and windows:
                room -= self._move(windows[-1], target, room)
                if not windows[-1]:
                    windows.pop()
            if room:
                rest = target
            else:
                self._close(target)
        size = sum(len(p[2]) for p in rest) // 4
        if size and not last:
            self.open[size].append(rest)
            self.count[size] += 1
            self.opened = 1
        elif size:
            for bit in range(size.bit_length() - 1, -1, -1):
                if size >> bit & 1:
                    part: list[list] = []
                    room = 1 << bit
                    while room:
                        room -= self._move(rest, part, room)
                    self._close(part)

    @staticmethod
    def _move(source: list[list], target: list[list], room: int) -> int:
        """Move the last piece, or its first ``room`` tokens; returns how many tokens moved."""
        doc_id, start, ids, tokens = source[-1]
        if len(ids) // 4 <= room:
            target.append(source.pop())
            return len(ids) // 4
        target.append([doc_id, start, ids[:4 * room], tokens])
        source[-1] = [doc_id, start + room, ids[4 * room:], tokens]
        return room

    def _close(self, pieces: list[list]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), tokens, self.sequence, offset))
            offset += len(ids) // 4
        self.sequence += 1

    def take(self) -> pa.RecordBatch:
        """The pieces of the windows closed since the last call."""
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        columns = zip(*self.rows) if self.rows else [()] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
        self.rows = []
        return batch


def pack(documents: DataFrame, tokenizer_file: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """One row per piece of a text: where it starts in the text, and where it lies in which sequence.

    A text is its ids and an end id 0; NULL is an empty text, so every row is packed, rows
    with the same id or text included. start, length, doc_tokens and offset count tokens;
    ids_crc32 is the checksum of the piece's ids as little-endian 32-bit integers.
    """
    def packed(batches):
        packer = Packer(window, TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION)
        with encoder(tokenizer_file) as texts:
            for batch in text_parts(batches):
                for doc_id, ids in zip(batch.column(0).to_pylist(), texts.encode(batch.column(1).to_pylist())):
                    packer.add(doc_id, ids + END)
                yield packer.take()
        packer.settle()
        yield packer.take()

    return documents.select("doc_id", "text").mapInArrow(packed, SCHEMA)
