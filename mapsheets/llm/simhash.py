"""SimHash near-duplicates, compared on vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mapsheets.llm.common import components, map_batches, stored

FULL = np.uint64(2**64 - 1)
LANES = 64
# Members of one bucket that are compared in one piece of work.
CHUNK = 4096
# Shingles whose hashes are held at once.
SLICE = 255 * 256


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    Texts are cut into words at ASCII white space, with A-Z in lower case. A bit is set if
    more than half of the shingles' hashes (XXH64, seed 42) have it. A text shorter than one
    shingle is one shingle; a text without words has the fingerprint 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    if len(parts) <= words:
        return xxh64_intdigest(joined, 42)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    end = np.cumsum(size + 1) - 1
    begin, end = (end - size)[:len(parts) - words + 1].tolist(), end[words - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begin), SLICE):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(begin[at:at + SLICE], end[at:at + SLICE])], np.uint64)
        ones += _ones(hashes)
    return int(np.packbits(ones * 2 > len(begin), bitorder="little").view("<u8")[0])


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, counted in eight byte-wide lanes per word."""
    hashes = np.pad(hashes, (0, -len(hashes) % 255)).reshape(-1, 255)
    out = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        out[:, bit] = lanes.sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 8).sum(axis=0)
    return out.ravel()


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row; a null text is empty."""
    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc, text in zip(ids, texts):
            value = fingerprint(text or b"", words)
            yield doc, value - (value >> 63 << 64)

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), rows,
                       "doc_id long, fingerprint long")


def near_copies(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``radius`` bits.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    reachable, for every row. Rows with equal fingerprints, texts without words included, are
    one class from the start, so copies never multiply the comparisons. Rows with the same id
    and different texts tie their classes together only by what their fingerprints show. A
    null id is never the smallest; where a class has no other, its ``component_id`` is null.
    """
    prints = stored(fingerprints(docs, words))
    classes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(linked(classes, radius))
    named = classes.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        "fingerprint", F.coalesce("root", "first").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def masks(count: int, radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree under at least one.

    The 64 bits are cut into blocks, more than ``radius`` of them; ``radius`` changed bits
    leave all but ``radius`` blocks equal. With more fingerprints, more blocks are used and
    the masks grow, which keeps the buckets of unrelated fingerprints small.
    """
    blocks = radius + 1
    while blocks < radius + 4 and count > 64 * 2 ** (64 * (blocks - radius) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(each, blocks - radius)]


def linked(classes: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all classes (``fingerprint, first``) within ``radius`` bits.

    Fingerprints that agree under a mask share a bucket. A bucket with more than ``CHUNK``
    members is cut into chunks and every pair of chunks becomes its own piece of work. A piece
    returns a spanning forest of its links, so at most one row per member.
    """
    signed = [m - (m >> 63 << 64) for m in masks(classes.count(), radius)]
    members = classes.select("fingerprint", "first", F.posexplode(F.array(*map(F.lit, signed))).alias("i", "mask")).select(
        "fingerprint", "first", F.xxhash64("i", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
    large = stored(members.groupBy("bucket").count().where(F.col("count") > CHUNK))
    chunks = F.coalesce(F.ceil(F.col("count") / CHUNK), F.lit(1))
    members = members.join(large, "bucket", "left").select(
        "fingerprint", "first", "bucket", chunks.alias("chunks"),
        F.pmod(F.xxhash64("fingerprint"), chunks).alias("chunk"))
    other = F.explode(F.when(F.col("chunks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), F.col("chunk"))))
    work = members.select("fingerprint", "first", "bucket", "chunk", other.alias("other")).select(
        "fingerprint", "first", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("piece"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (full := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(full)
        prints, first, piece = (c.to_numpy() for c in table.columns)
        order = np.lexsort((prints, piece))
        root = forest(prints[order].view(np.uint64), piece[order], radius)
        first = first[order]
        tied = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(first[tied]), pa.array(first[root[tied]])], ["a", "b"])

    return work.repartition("piece").mapInArrow(compare, "a long, b long")


def forest(prints: np.ndarray, piece: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the index of one that it is connected with, the same for all of a class.

    The rows are sorted by piece and cut into blocks of 64 lanes, one machine word per bit
    plane. Each row of a block is compared with all 64 lanes of that block and of the later
    blocks that its piece reaches. Links between pieces are true as well and do no harm.
    """
    n = len(prints)
    blocks = -(-n // LANES)
    padded = np.pad(prints, (0, blocks * LANES - n))
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    empty = np.zeros(blocks, np.uint64)
    if n % LANES:
        empty[-1] = FULL << np.uint64(n % LANES)
    root, lane = np.arange(n), np.arange(LANES, dtype=np.uint64)
    for start in range(0, blocks, 256):
        mine = np.arange(start, min(start + 256, blocks))
        ahead = 0
        while len(mine):
            asked = (mine[:, None] * LANES + np.arange(LANES)).ravel()
            other = np.repeat(mine + ahead, LANES)
            out = empty[other]
            if not ahead:  # a row meets only the lanes after its own
                out = out | np.tile((np.uint64(2) << lane) - np.uint64(1), len(mine))
            inside = asked < n
            a, b = near_lanes(padded, planes, asked[inside], other[inside], out[inside], radius)
            _tie(root, a, b)
            ahead += 1
            mine = mine[mine + ahead < blocks]
            mine = mine[piece[mine * LANES + LANES - 1] == piece[(mine + ahead) * LANES]]
    return root


def near_lanes(prints: np.ndarray, planes: np.ndarray, asked: np.ndarray, block: np.ndarray, out: np.ndarray,
               radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs within ``radius`` bits: row ``asked[i]`` against the 64 lanes of ``block[i]``.

    ``planes[j]`` holds bit j of all lanes. Each plane's differences are added to bitwise
    counters, one bit of every lane's distance per word, carrying to the next counter. Lanes
    whose carry leaves the last counter are ``out``; a block is abandoned once all are.
    """
    counters = [np.zeros(len(asked), np.uint64) for _ in range(radius.bit_length())]
    value = prints[asked]
    for j in range(64):
        carry = planes[j][block] ^ (np.uint64(0) - ((value >> np.uint64(j)) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        out = out | carry
        if j % 8 == 7:
            live = np.flatnonzero(out != FULL)
            if len(live) < len(out):
                asked, block, out, value = asked[live], block[live], out[live], value[live]
                counters = [c[live] for c in counters]
            if not len(live):
                break
    hits = np.unpackbits((~out).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    i, lane = np.nonzero(hits)
    a, b = asked[i], block[i] * LANES + lane
    near = np.bitwise_count(prints[a] ^ prints[b]) <= radius  # the counters hold up to 2^k - 1
    return a[near], b[near]


def _tie(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the classes of ``a`` and ``b`` in place; every class points to its smallest index."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]
