"""Token ids packed into rows of equal length, ready for training."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern fails on white space of about a million characters, so it is cut after so many.
LONG_SPACE = re.compile(r"\s{100000}")
# Tokens that a task collects before it packs them.
POOL_TOKENS = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """The rank file of a byte-level BPE vocabulary; the id after the last one ends each document."""

    ranks: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a rank file: one with a scheme through Spark, any other from this machine."""
        if "://" in path:
            return cls(bytes(spark.read.format("binaryFile").load(path).first()["content"]))
        return cls(Path(path).read_bytes())


class Tokenizer:
    """Encode texts as arrays of ids."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        self.end = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end < 1 << 16 else "<u4")
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        cuts = [0, *(space.end() for space in LONG_SPACE.finditer(text)), len(text)]
        parts = [self._encoding.encode_ordinary(text[start:end]) for start, end in zip(cuts, cuts[1:])]
        return np.concatenate([np.array(ids, self.dtype) for ids in parts])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that ``encode`` returned."""
        return self._encoding.decode(ids.tolist())


class OpenRows:
    """Rows with room left, found by the least room that suffices.

    A segment tree over the amounts of room from 0 to ``capacity`` marks the
    amounts that some row has.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._marked = bytearray(2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, room: int) -> None:
        self._rows[room].append(row)
        node = self._leaves + room
        while node and not self._marked[node]:
            self._marked[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least ``length``, and its room."""
        marked, node = self._marked, self._leaves + length
        while not marked[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if marked[2 * node] else 2 * node + 1
        room = node - self._leaves
        row = self._rows[room].pop()
        if not self._rows[room]:
            while node and not (node < self._leaves and (marked[2 * node] or marked[2 * node + 1])):
                marked[node] = 0
                node >>= 1
        return row, room


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: put pieces of ``lengths`` into rows of ``capacity``, the longest first."""
    rows: list[list[int]] = []
    still_open = OpenRows(capacity)
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = still_open.take(lengths[piece])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, room = found
        rows[row].append(piece)
        still_open.add(row, room - lengths[piece])
    return rows


PACKED = ("input_ids binary, cumulative_lengths array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, doc_offsets array<bigint>")


def _packed_rows(pieces: list[tuple[int, int, np.ndarray]], capacity: int, tokenizer: Tokenizer) -> pa.RecordBatch:
    columns: list[list] = [[], [], [], [], []]
    for row in pack([len(ids) for _, _, ids in pieces], capacity):
        held = [pieces[i] for i in row]
        ends = np.cumsum([len(ids) for _, _, ids in held])
        filling = np.full(capacity - ends[-1], tokenizer.end, tokenizer.dtype)
        values = (np.concatenate([*(ids for _, _, ids in held), filling]).tobytes(), [0, *ends],
                  [0, *ends[:-1]], [doc_id for doc_id, _, _ in held], [offset for _, offset, _ in held])
        for column, value in zip(columns, values):
            column.append(value)
    kinds = (pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[field.split()[0] for field in PACKED.split(", ")])


def pack_tokens(documents: DataFrame, vocabulary: Vocabulary, row_tokens: int = 2048) -> DataFrame:
    """Encode whole texts and pack them into rows of ``row_tokens`` ids with little filling.

    Args:
        documents: needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
        vocabulary: the tokenizer's rank file.
        row_tokens: ids per row.

    Every document ends with the vocabulary's end id. A document longer than a
    row is cut into pieces, and nothing of it is lost. White space is encoded
    100,000 characters at a time. A null or empty text has
    no ids and does not appear. Each task packs about two million ids at a time.

    Returns one row per packed row:

    * ``input_ids``: ``row_tokens`` little-endian unsigned integers of 2 bytes (4 if the vocabulary has over
      65,535 ids), filled up with the end id;
    * ``cumulative_lengths``: 0 and where each piece ends;
    * ``position_resets``: where positions start again from 0, which is where each piece starts;
    * ``doc_ids``, ``doc_offsets``: each piece's document, and the place of its first id there.
    """
    if row_tokens < 1:
        raise ValueError("row_tokens must be positive")
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        end = np.array([tokenizer.end], tokenizer.dtype)
        pool, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not (text := text.as_py()):
                    continue
                ids = np.concatenate((tokenizer.encode(text), end))
                pool.extend((doc_id, at, ids[at:at + row_tokens]) for at in range(0, len(ids), row_tokens))
                size += len(ids)
                if size >= POOL_TOKENS:
                    yield _packed_rows(pool, row_tokens, tokenizer)
                    pool, size = [], 0
        if pool:
            yield _packed_rows(pool, row_tokens, tokenizer)

    return documents.select("doc_id", "text").mapInArrow(run, PACKED)
