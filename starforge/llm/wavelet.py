"""Token ids of a corpus in wavelet-matrix files.

A shard holds the ids of neighbouring texts as a wavelet matrix: one plane of bits for
each bit of an id, from the highest down. After each plane the ids are dealt anew, those
with bit 0 before those with bit 1, each in their old order. With the number of ones before
every block of a plane (``rank``), any id can be read in place, its copies counted and
its n-th occurrence found, without unpacking the shard. A shard is one compressed Parquet
file with a single row, so Spark writes and reads it wherever the cluster keeps its data.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.batches import text_parts
from starforge.llm.tokens import encoder

#: Ids after which a shard is closed; a text is never cut.
SHARD_TOKENS = 1 << 22
BLOCK = 512
END = b"\0\0\0\0"

SHARD_SCHEMA = ("partition int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "zeros array<long>, planes array<binary>, ranks array<binary>")


@dataclass
class WaveletMatrix:
    """Ids with access, rank and select."""

    size: int
    zeros: list[int]  # per plane: ids with bit 0
    planes: list[bytes]  # per plane: its bits, eight to a byte
    ranks: list[bytes]  # per plane: ones before each block, as 32-bit integers

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        zeros, planes, ranks = [], [], []
        for bit in range(bits - 1, -1, -1):
            one = (ids & ids.dtype.type(1 << bit)).astype(bool)
            packed = np.packbits(one)
            planes.append(packed.tobytes())
            words = np.concatenate([packed, np.zeros(-len(packed) % (BLOCK // 8), np.uint8)]).view(np.uint64)
            in_block = np.bitwise_count(words).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
            ranks.append(np.concatenate([[0], np.cumsum(in_block)]).astype("<u4").tobytes())
            left = np.flatnonzero(~one)
            ids = np.concatenate([ids.take(left), ids.take(np.flatnonzero(one))])
            zeros.append(len(left))
        return cls(len(ids), zeros, planes, ranks)

    def ids(self) -> np.ndarray:
        """All ids in order, dealing them back plane by plane."""
        out = np.zeros(self.size, np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~one)] = out[:zeros]
            above[np.flatnonzero(one)] = out[zeros:] | np.uint32(1 << bit)
            out = above
        return out

    def _bit(self, plane: int, at: int) -> int:
        return self.planes[plane][at >> 3] >> (7 - (at & 7)) & 1

    def _ones(self, plane: int, before: int) -> int:
        """Ones of a plane before a position."""
        block = before // BLOCK
        known = int.from_bytes(self.ranks[plane][4 * block:4 * block + 4], "little")
        rest = before - block * BLOCK
        part = int.from_bytes(self.planes[plane][block * BLOCK // 8:][:BLOCK // 8].ljust(BLOCK // 8, b"\0"), "big")
        return known + (part >> (BLOCK - rest)).bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit, ones = self._bit(plane, at), self._ones(plane, at)
            value = value << 1 | bit
            at = zeros + ones if bit else at - ones
        return value

    def _range(self, token: int, first: int, end: int) -> tuple[int, int]:
        for plane, zeros in enumerate(self.zeros):
            low, high = self._ones(plane, first), self._ones(plane, end)
            one = token >> (len(self.zeros) - 1 - plane) & 1
            first, end = (zeros + low, zeros + high) if one else (first - low, end - high)
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end``."""
        if token >> len(self.zeros):
            return 0
        first, last = self._range(token, 0, self.size if end is None else end)
        return last - first

    def find(self, token: int, n: int) -> int:
        """Position of the n-th occurrence (from 0) of an id."""
        if not 0 <= n < self.count(token):
            raise IndexError(n)
        at = self._range(token, 0, self.size)[0] + n
        for plane in range(len(self.zeros) - 1, -1, -1):
            one = at >= self.zeros[plane]
            wanted = at - self.zeros[plane] if one else at
            low, high = 0, self.size  # the position with `wanted` equal bits before it
            while high - low > 1:
                middle = (low + high) // 2
                ones = self._ones(plane, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= wanted else (low, middle)
            at = low
        return at


def write_token_shards(documents: DataFrame, tokenizer_file: str, bits: int, folder: str) -> None:
    """Write the ids of all texts, each with an end id 0, in ascending doc_id order.

    NULL is an empty text and a row without an id comes first; rows with the same id are all
    written. ``folder`` must not exist. ``bits`` is how many bits an id of the tokenizer takes.
    """
    def shards(batches):
        partition, shard = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        tokens = 0

        def closed():
            ids = np.frombuffer(b"".join(texts), "<u4")
            small = np.uint16 if bits <= 16 else np.uint32
            m = WaveletMatrix.build(ids.astype(small), bits)
            return pa.RecordBatch.from_pylist([{
                "partition": partition, "shard": shard, "n_tokens": m.size, "doc_ids": doc_ids,
                "lengths": [len(t) // 4 for t in texts], "zeros": m.zeros, "planes": m.planes, "ranks": m.ranks}],
                schema=pa.schema([("partition", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                                  ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                                  ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                                  ("ranks", pa.list_(pa.binary()))]))

        with encoder(tokenizer_file) as coder:
            for batch in text_parts(batches):
                for doc_id, ids in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids + END)
                    tokens += len(texts[-1]) // 4
                    if tokens >= SHARD_TOKENS:
                        yield closed()
                        doc_ids, texts, tokens, shard = [], [], 0, shard + 1
        if doc_ids:
            yield closed()

    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Per text of the files: doc_id, start (ids of all texts before it), n_tokens with the
    end id, and ids_crc32, the checksum of its ids as little-endian 32-bit integers."""
    order = Window.orderBy("partition", "shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("partition", "shard", "n_tokens").select(
        "partition", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))  # a row per file
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, partition int, shard int"

    def texts(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                r = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = WaveletMatrix(r["n_tokens"], r["zeros"], r["planes"], r["ranks"]).ids().astype("<u4").tobytes()
                ends = np.cumsum(r["lengths"])
                starts = ends - r["lengths"]
                crc = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(crc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(starts), pa.array(r["lengths"], pa.int64()), pa.array(crc, pa.int64()),
                     pa.array([r["partition"]] * n, pa.int32()), pa.array([r["shard"]] * n, pa.int32())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "partition", "shard"])

    return (shards.mapInArrow(texts, schema).join(F.broadcast(before), ["partition", "shard"])
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
