"""SimHash near-duplicates by a self-join of binary tries.

A text's fingerprint has a bit for each bit of its shingles' hashes, set where more than
half of them have it. Two fingerprints link when at most ``max_bits`` bits differ.

Fingerprints form a binary trie. Two nodes of the trie are traversed together, child with
child; where the two children differ, one bit of the error budget is used, and a pair of
nodes over the budget is dropped with everything below it. To deal the work out, the bits
are cut into ``max_bits + 1`` blocks and the trie is built once with each block on top:
fingerprints within the budget agree on at least one block, so only equal top nodes are
paired. Node pairs that still hold too many fingerprints go down another eight levels on
Spark, again and again, before tasks traverse what is left below them.
"""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import text_parts
from starforge.llm.bloom import join_few
from starforge.llm.links import smallest_linked
from starforge.operators.components import connected_components
from starforge.operators.materialize import materialize

SEED = 42
#: Node pairs with more fingerprints than this go down another STEP levels before a task takes them.
NODE_ROWS = 2048
STEP = 8


def fingerprints_of(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """SimHash of each UTF-8 text; 0 for a text without words."""
    hashes = []
    for text in texts:
        words = text.lower().split() if text else []  # for bytes: A-Z, and the six ASCII white-space characters
        joined = b" ".join(words)
        ends = list(accumulate(len(w) + 1 for w in words))
        starts = [0, *ends[:-1]]
        if len(words) > shingle_words:
            shingles = map(joined.__getitem__, map(slice, starts, (e - 1 for e in ends[shingle_words - 1:])))
        else:
            shingles = [joined] if words else []
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64))
    size = np.fromiter(map(len, hashes), np.int64, len(hashes))
    out = np.zeros(len(texts), np.uint64)
    if not size.any():
        return out
    raw = np.concatenate(hashes)
    filled = np.flatnonzero(size)
    ends = np.cumsum(size[filled])
    for low in range(0, 64, 8):  # eight bits at a time bound the memory
        one = np.unpackbits(((raw >> np.uint64(low)) & np.uint64(255)).astype(np.uint8)[:, None], axis=1, bitorder="little")
        count = np.add.reduceat(one, ends - size[filled], axis=0, dtype=np.int64)
        bits = np.packbits(2 * count > size[filled][:, None], axis=1, bitorder="little")[:, 0]
        out[filled] |= bits.astype(np.uint64) << np.uint64(low)
    return out


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (64 bits in a long) of every row's whole text."""
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = documents.select("doc_id").schema.add("fingerprint", "long")

    def hashed(batches):
        for batch in text_parts(batches):
            found = fingerprints_of(batch.column("text").to_pylist(), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, schema)


def paired_leaves(value: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Traverse pairs of trie nodes down to single fingerprints.

    ``value`` holds the fingerprints; each row of ``nodes`` is a pair (first, end, first,
    end) of ranges, sorted within; both ranges are equal for a node paired with itself.
    Returns positions of the pairs that differ in at most ``max_bits`` bits.
    """
    left, right = [], []
    budget = np.full(len(nodes), max_bits)
    for bit in range(63, -1, -1):
        if not len(nodes):
            break
        a0, a9, b0, b9 = nodes.T
        single = (a9 - a0 == 1) & (b9 - b0 == 1)  # nothing to share below: count the bits at once
        if single.any():
            near = single & (a0 != b0)
            near[near] = np.bitwise_count(value[a0[near]] ^ value[b0[near]]) <= max_bits
            left.append(a0[near])
            right.append(b0[near])
            nodes, budget = nodes[~single], budget[~single]
            a0, a9, b0, b9 = nodes.T
        ones = np.concatenate([[0], np.cumsum((value >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a5, b5 = a9 - (ones[a9] - ones[a0]), b9 - (ones[b9] - ones[b0])
        same = a0 == b0
        below = [(a0, a5, b0, b5, budget), (a5, a9, b5, b9, budget), (a0, a5, b5, b9, budget - 1)]
        below.append(tuple(x[~same] for x in (a5, a9, b0, b5, budget - 1)))  # of a node with itself: the same pair again
        joined = [np.concatenate(x) for x in zip(*below)]
        kept = (joined[1] > joined[0]) & (joined[3] > joined[2]) & (joined[4] >= 0)
        nodes, budget = np.stack([x[kept] for x in joined[:4]], axis=1), joined[4][kept]
    a0, a9, b0, b9 = nodes.T if len(nodes) else np.zeros((4, 0), np.int64)
    far = a0 != b0  # after all bits: equal fingerprints of two tries
    return np.concatenate([*left, a0[far]]), np.concatenate([*right, b0[far]])


def _linked(batches, max_bits: int):
    """Links within each node pair of a partition sorted by pair, side and fingerprint."""
    columns = ("pair", "side", "fingerprint", "id")
    parts = [[b.column(c).to_numpy(zero_copy_only=False) for c in columns] for b in batches]
    if not parts:
        return
    pair, side, value, ids = (np.concatenate(x) for x in zip(*parts))
    value = value.view(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
    end = np.append(first[1:], len(pair))
    rights = np.concatenate([[0], np.cumsum(side == 2)])
    middle = end - (rights[end] - rights[first])
    itself = middle == end
    nodes = np.stack([first, middle, np.where(itself, first, middle), end], axis=1)
    full = (end - first > 1) & (itself & (side[first] == 0) | (middle > first) & ~itself)
    nodes = nodes[full]
    work = np.cumsum((nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2])) // (2 * NODE_ROWS * NODE_ROWS)
    for part in np.split(nodes, np.flatnonzero(np.diff(work)) + 1):  # so many possible pairs at a time
        if not len(part):
            continue
        low, high = part[:, 0].min(), part[:, 3].max()
        a, b = paired_leaves(value[low:high], part - low, max_bits)
        if len(a):
            own = ids[low:high]
            distinct, at = np.unique(np.concatenate([own[a], own[b]]), return_inverse=True)
            root = smallest_linked(len(distinct), at[:len(a)], at[len(a):])
            far = np.flatnonzero(root != np.arange(len(distinct)))
            yield pa.RecordBatch.from_arrays([pa.array(distinct[far]), pa.array(distinct[root[far]])], ["src", "dst"])


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per fingerprint: id, fingerprint. Not every near pair is
    listed, but any two of them are connected.
    """
    blocks = max_bits + 1
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    turned = []
    for low, high in zip(edges, edges[1:]):  # the block on top, then the other bits
        bits = F.col("fingerprint") if low == 0 else F.shiftleft("fingerprint", low).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - low))
        turned.append(F.struct(bits.alias("fingerprint"), F.lit(high - low).alias("depth"),
                               F.xxhash64(F.lit(low), F.shiftrightunsigned(bits, 64 - high + low)).alias("pair")))
    rows = (distinct.select("id", F.explode(F.array(*turned)).alias("t"))
            .select("id", "t.*", F.lit(0).alias("side"), F.lit(0).alias("used")))
    rows = materialize(rows, "trie")
    small = []
    while True:
        large = materialize(rows.groupBy("pair").count().where(F.col("count") > NODE_ROWS).select("pair"), "nodes")
        if large.isEmpty():
            small.append(rows)
            break
        small.append(rows.join(large, "pair", "left_anti").select(rows.columns))
        deep = rows.join(large, "pair", "left_semi").where(F.col("depth") < 64)
        if deep.isEmpty():
            break
        masks = [m for m in range(1 << STEP) if m.bit_count() <= max_bits]
        child = F.shiftrightunsigned(F.expr("shiftleft(fingerprint, depth)"), 64 - STEP)
        other = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(m.bit_count()).alias("bits")) for m in masks])
        below = deep.withColumn("child", child).withColumn("m", F.explode(F.filter(other, lambda x: x["bits"] + F.col("used") <= max_bits)))
        partner = F.col("child").bitwiseXOR(F.col("m.mask"))
        side = F.when(F.col("side") > 0, F.col("side")).when(F.col("m.mask") == 0, 0).when(F.col("child") < partner, 1).otherwise(2)
        rows = materialize(below.select(
            "id", "fingerprint", (F.col("depth") + STEP).alias("depth"),
            F.xxhash64("pair", F.when(side == 2, partner).otherwise(F.col("child")), "m.mask").alias("pair"),
            side.alias("side"), (F.col("used") + F.col("m.bits")).alias("used")), "trie")
    found = None
    for part in small:
        sorted_ = part.repartition("pair").sortWithinPartitions("pair", "side", F.col("fingerprint") < 0, "fingerprint")
        links = sorted_.select("pair", "side", "fingerprint", "id").mapInArrow(
            lambda batches: _linked(batches, max_bits), "src long, dst long")
        found = links if found is None else found.unionByName(links)
    return found.distinct()


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest doc_id that links reach, the row's own included. Texts
    that are NULL, empty or without words have fingerprint zero and link like any other.
    Rows that repeat an id are each returned; a row without an id gets its component too.
    """
    rows = materialize(fingerprints(documents, shingle_words), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct")
    own = distinct.where(F.col("id").isNotNull())
    links = materialize(near_links(own, max_bits), "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    components = connected_components(ends, links)
    groups = materialize(distinct.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")), "groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of ``documents`` for each group of near-duplicates, that of the smallest doc_id, with all its columns.

    Rows are told apart by id and text, so a text isn't lost for sharing its id with a copy, and
    copies without an id go too. Of rows with the same id and text one stays.
    """
    own = F.xxhash64("doc_id", "text")
    found = near_duplicates(documents.select(own.alias("doc_id"), "text"), shingle_words, max_bits)
    names = documents.select(own.alias("__row"), "doc_id").distinct()
    members = materialize(found.groupBy(F.col("doc_id").alias("__row")).agg(F.min("component_id").alias("group"), F.count(F.lit(1)).alias("n"))
                          .join(names, "__row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    stays = materialize(members.groupBy("group").agg(first.alias("first")).select("group", F.col("first.__row").alias("stays")), "stays")
    copies = materialize(members.join(stays, "group").withColumn("__gone", F.col("__row") != F.col("stays"))
                         .where(F.col("__gone") | (F.col("n") > 1)).select("__row", "__gone"), "copies")
    joined, others = join_few(documents.withColumn("__row", own), copies, ["__row"])
    once = joined.where(~F.coalesce("__gone", F.lit(False))).dropDuplicates(["__row"])
    return once.unionByName(others).select(documents.columns)
