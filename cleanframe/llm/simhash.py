"""Near-duplicate documents by SimHash.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints
link when they differ in few bits, and linked documents form groups.

Links are found in a coarser space. A fingerprint is cut into 32 segments of
two bits and each segment is replaced by its number of set bits. The Manhattan
distance of two such count vectors never exceeds the number of differing bits,
so fingerprints within ``max_bits`` lie within ``max_bits`` there too. The
segments form 8 groups; vectors that close agree on all but ``max_bits`` of the
groups, so they share a grid cell for at least one choice of the remaining
groups. Only fingerprints that share a cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.llm.components import connected_components
from cleanframe.llm.storage import Scratch

GROUPS = 8
GROUP_BITS = 64 // GROUPS
LOW_BITS = 0x5555555555555555
HIGH_BITS = 0xAAAAAAAAAAAAAAAA
HASH_SEED = 42
# Shingles whose bits are counted at once: counts of up to 255 fit into a byte.
ROWS = 255
BLOCK = 256 * ROWS


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _column_sums(bits: np.ndarray) -> np.ndarray:
    whole = len(bits) - len(bits) % ROWS
    blocks = bits[:whole].reshape(-1, ROWS, 64).sum(axis=1, dtype=np.uint8)
    return blocks.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.uint8)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    first, last = starts[: len(words) - span].tolist(), ends[span:].tolist()
    shingles = map(joined.__getitem__, map(slice, first, last))
    hashed = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), BLOCK):
        hashes = np.fromiter(islice(hashed, BLOCK), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += _column_sums(bits)
    majority = np.packbits(2 * ones > len(first), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text as a signed ``fingerprint`` bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_signed(fingerprint(t.as_py(), shingle_words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _cell_masks(max_bits: int) -> list[int]:
    """The masks that keep every choice of ``GROUPS - max_bits`` groups of segments."""
    if not 0 <= max_bits < GROUPS:
        raise ValueError(f"max_bits must be from 0 to {GROUPS - 1}")
    group = (1 << GROUP_BITS) - 1
    return [_signed(sum(group << GROUP_BITS * g for g in kept))
            for kept in combinations(range(GROUPS), GROUPS - max_bits)]


def segment_counts(fingerprint: np.ndarray) -> np.ndarray:
    """The number of set bits of each two-bit segment, kept in the segment's own two bits."""
    both = fingerprint & (fingerprint << np.uint64(1)) & np.uint64(HIGH_BITS)
    one = (fingerprint ^ (fingerprint >> np.uint64(1))) & np.uint64(LOW_BITS)
    return both | one


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect ``values`` just as all pairs within ``max_bits`` would.

    Searches outward from one value at a time and compares it only with values
    not reached yet, so a dense group costs few comparisons and gives one pair
    per value.
    """
    rest = np.arange(len(values))
    parents, children = [], []
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= max_bits
            if near.any():
                reached = rest[near]
                rest = rest[~near]
                parents.append(np.full(len(reached), at))
                children.append(reached)
                frontier.extend(reached)
    if not parents:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(parents), np.concatenate(children)


def _links_in_cells(masks: list[int], max_bits: int):
    """Link the fingerprints of a partition that share a grid cell."""
    keep = np.array(masks, np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[np.asarray(c) for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        choice, value, node = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        value = value.view(np.uint64)
        cell = segment_counts(value) & keep[choice]
        order = np.lexsort((cell, choice))
        choice, cell, value, node = choice[order], cell[order], value[order], node[order]
        fresh = np.flatnonzero((choice[1:] != choice[:-1]) | (cell[1:] != cell[:-1])) + 1
        starts = np.concatenate(([0], fresh))
        sizes = np.diff(np.concatenate((starts, [len(value)])))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= max_bits]
        a, b = [node[pairs]], [node[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            i, j = spanning_links(value[start:start + size], max_bits)
            a.append(node[start + i])
            b.append(node[start + j])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))],
                                         names=["a", "b"])

    return run


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are chained by small differences.

    Args:
        documents: needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.
        shingle_words: words per shingle; a shorter text is one shingle.
        max_bits: fingerprints link when at most this many of 64 bits differ.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` that links lead to.
    A null, empty or wordless text has fingerprint zero and links like any
    other. An empty table gives an empty result.

    Equal fingerprints are merged before the search, so copies add no
    comparisons. A partition of the search holds 18 bytes per fingerprint and
    cell; more shuffle partitions make it smaller.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    prints = scratch.save(fingerprints(documents, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    masks = _cell_masks(max_bits)
    choices = F.explode(F.array(*[F.struct(F.lit(i).cast("smallint").alias("choice"), F.lit(m).cast("bigint").alias("mask"))
                                  for i, m in enumerate(masks)]))
    counts = F.expr(f"(fingerprint & shiftleft(fingerprint, 1) & {_signed(HIGH_BITS)}L)"
                    f" | ((fingerprint ^ shiftrightunsigned(fingerprint, 1)) & {LOW_BITS}L)")
    cells = (nodes.select("fingerprint", "node", counts.alias("counts"), choices.alias("c"))
             .select("c.choice", "fingerprint", "node", F.col("counts").bitwiseAND(F.col("c.mask")).alias("cell"))
             .repartition(F.col("choice"), F.col("cell"))
             .select("choice", "fingerprint", "node"))
    edges = cells.mapInArrow(_links_in_cells(masks, max_bits), "a bigint, b bigint")
    labels = connected_components(edges, scratch)
    groups = (nodes.join(labels, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group, with all its columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    return documents.join(kept, documents["doc_id"] == kept["_kept"], "left_semi")
