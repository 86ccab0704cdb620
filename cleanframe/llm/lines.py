"""Removal of lines that repeat an earlier line, also when they differ a little.

Lines are compared in lower case without punctuation. Each distinct line gets a
SimHash: every hashed character n-gram votes on 64 bits, and the majority wins.
Two lines are compared if a block agrees (pigeonhole principle). Blocks are

* the SimHashes of three pieces of the line: changes in one or two places leave
  a piece as it was;
* the halves of the whole line's SimHash: changes all over the line turn the
  bits with the closest votes first, so each half also counts with any of its
  closest votes turned.

Lines that share a block and have close fingerprints are compared by edit
distance. In a large block each is first compared with the nearest only, and then
with all those that this left in another group. Of each connected group the first
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cleanframe.llm.characters import code_points, letters_and_digits
from cleanframe.llm.components import connected_components
from cleanframe.llm.storage import Scratch
from cleanframe.llm.words import mix

# Characters per n-gram.
GRAM = 6
PIECES = 3
# Characters of the shortest piece that lines can be found by.
SHORTEST = 8
HALF = 32
# Votes that are turned in each half.
TURNED = 3
# With a neighbour this near, a line needs no others: they are the neighbour's, too.
NEAR_BITS = 3
# Members of a block in which all pairs are compared at once.
ALL_PAIRS = 16
# Neighbours on each side that the lines of a block are compared with at first.
WINDOW = 64
# Documents whose lines a task holds at once.
TEXTS_AT_ONCE = 1000
LINES_AT_ONCE = 5000
# Characters whose n-grams are hashed at once.
CHARACTERS_AT_ONCE = 1 << 16
# Votes that fit into one byte, and the lowest bit of every byte of a long.
VOTES = 255
LOWEST_BITS = np.uint64(0x0101010101010101)
PLACE = "struct<doc_id:bigint,line_no:int>"
LINES = "doc_id bigint, line_no int, line binary, size int, fingerprint bigint, closest int, pieces array<bigint>"


def normalised_lines(text: str) -> list[str]:
    """The words of each line in lower case, joined by one space."""
    codes = code_points(text.lower())
    kept = letters_and_digits()[codes] | (codes == ord("\n"))
    words = np.where(kept, codes, np.uint32(ord(" "))).tobytes().decode("utf-32-le", "surrogatepass")
    return [" ".join(line.split()) for line in words.split("\n")]


def line_votes(lines: list[str]) -> np.ndarray:
    """For each normalised line, none of them empty, the votes for each bit less those against it."""
    # A line break marks the start of a line and spaces its end, so a line has as many n-grams as characters.
    end = " " * (GRAM - 2)
    codes = code_points("\n" + f"{end}\n".join(lines) + end)
    votes = np.zeros((len(lines), 64), np.int32)
    before = -1
    for at in range(0, len(codes) - GRAM + 1, CHARACTERS_AT_ONCE):
        part = codes[at:at + CHARACTERS_AT_ONCE + GRAM - 1].astype(np.uint64)
        line = before + np.cumsum(part == ord("\n"))
        before = int(line[-GRAM])
        three = part[:-2] | part[1:-1] << np.uint64(21) | part[2:] << np.uint64(42)
        hashes = mix(three[:-3] * np.uint64(0x9E3779B97F4A7C15) + mix(three[3:]))
        whole = line[:1 - GRAM] == line[GRAM - 1:]
        hashes, line = hashes[whole], line[:1 - GRAM][whole]
        if not len(hashes):
            continue
        # Eight bits of a hash are counted at once, one in each byte.
        starts = np.union1d(np.flatnonzero(np.diff(line, prepend=-1)), np.arange(0, len(hashes), VOTES))
        counts = [np.add.reduceat(hashes >> np.uint64(i) & LOWEST_BITS, starts).view(np.uint8).reshape(-1, 8) for i in range(8)]
        np.add.at(votes, line[starts], np.stack(counts, axis=2).reshape(-1, 64))
    return 2 * votes - np.fromiter(map(len, lines), np.int32, len(lines))[:, None]


def line_fingerprints(votes: np.ndarray) -> np.ndarray:
    """The bits with more votes for them than against."""
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def pieces(line: str) -> list[str]:
    """The line's first and last third of words and those between, or the line itself if it has too few."""
    words = line.split(" ")
    third = len(words) // PIECES
    return [" ".join(part) for part in (words[:third], words[third:-third], words[-third:])] if third else [line]


def _closest_votes(votes: np.ndarray) -> np.ndarray:
    """The places of the closest votes in both halves, five bits each."""
    places = np.argsort(np.abs(votes).reshape(-1, HALF), axis=1, kind="stable")[:, :TURNED].reshape(-1, 2 * TURNED)
    return (places << 5 * np.arange(2 * TURNED)).sum(axis=1).astype(np.int32)


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """The SimHash of each normalised line, the places of its closest votes, and the hashes of its pieces."""
    cut = [pieces(line) for line in lines]
    counts = np.fromiter(map(len, cut), np.int64, len(cut))
    parts = [piece for line in cut for piece in line]
    of_parts = line_votes(parts)
    starts = np.cumsum(counts) - counts
    votes = np.add.reduceat(of_parts, starts, axis=0)
    owner = np.repeat(np.arange(len(lines)), counts)
    number = np.arange(len(parts)) - starts[owner]
    found = (np.fromiter(map(len, parts), np.int64, len(parts)) >= SHORTEST) & (counts[owner] > 1)
    hashes = mix(line_fingerprints(of_parts[found]) + number[found].astype(np.uint64))
    first = np.append(0, np.cumsum(np.bincount(owner[found], minlength=len(lines))))
    return line_fingerprints(votes), _closest_votes(votes), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))


def half_keys(fingerprints: np.ndarray, closest: np.ndarray) -> np.ndarray:
    """Both halves of each fingerprint, as they are and with each choice of their closest votes turned."""
    halves = np.arange(2)
    keys = (fingerprints[:, None] >> (halves * HALF).astype(np.uint64) & np.uint64((1 << HALF) - 1)).astype(np.int64)
    keys = (keys | halves << HALF)[:, :, None]
    for i in range(TURNED):
        place = closest[:, None].astype(np.int64) >> 5 * (halves * TURNED + i) & 31
        keys = np.concatenate((keys, keys ^ (1 << place)[:, :, None]), axis=2)
    return keys.reshape(len(fingerprints), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint with each block under which it meets similar ones."""
    for batch in batches:
        fingerprints, sizes, closest = (batch[name].to_numpy() for name in ("fingerprint", "size", "closest"))
        halves = half_keys(fingerprints.view(np.uint64), closest)
        owner = np.concatenate((np.repeat(np.arange(len(halves)), halves.shape[1]), pc.list_parent_indices(batch["pieces"]).to_numpy()))
        keys = np.concatenate((halves.ravel(), batch["pieces"].flatten().to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fingerprints[owner]), pa.array(sizes[owner])],
                                         names=["block", "fingerprint", "size"])


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
        found = [(doc_id, number, line) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                 for number, line in enumerate(normalised_lines(text or "")) if line]
        for at in range(0, len(found), LINES_AT_ONCE):
            doc_ids, numbers, lines = zip(*found[at:at + LINES_AT_ONCE])
            digests = [xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")) for line in lines]
            sizes = np.fromiter(map(len, lines), np.int32, len(lines))
            fingerprints, closest, hashes = line_features(lines)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(digests, pa.binary()), pa.array(sizes),
                 pa.array(fingerprints.view(np.int64)), pa.array(closest), hashes],
                names=["doc_id", "line_no", "line", "size", "fingerprint", "closest", "pieces"])


def differing_parts(a: str, b: str) -> tuple[str, str]:
    """What is left of two texts without their common start and end."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    return a[start:len(a) - end], b[start:len(b) - end]


def edit_distance(a: str, b: str, allowed: float = float("inf")) -> int:
    """The Levenshtein distance, by the bit-parallel method of Myers (1999).

    Stops once the distance must exceed ``allowed`` and then returns a smaller number above it.
    """
    a, b = differing_parts(a, b)
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = full, 0
    for left_over, character in zip(range(len(b) - 1, -1, -1), b):
        match = places.get(character, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & last) - bool(left & last)
        # Each further character takes away one edit at most.
        if distance - left_over > allowed:
            return distance - left_over
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
    return distance


def similar(a: str, b: str, similarity: float) -> bool:
    """Whether the edit distance leaves at least ``similarity`` of the longer line."""
    longer = max(len(a), len(b))
    allowed = longer * (1 - similarity) + 1e-9
    if abs(len(a) - len(b)) > allowed:
        return False
    # Rewriting the words that differ in place takes no fewer edits than the distance.
    words, others = a.split(" "), b.split(" ")
    if len(words) == len(others) and sum(max(len(x), len(y)) for x, y in zip(words, others) if x != y) <= allowed:
        return True
    a, b = differing_parts(a, b)
    return max(len(a), len(b)) <= allowed or edit_distance(a, b, allowed) <= allowed


def differing_bits(size: np.ndarray) -> np.ndarray:
    """In how many bits the fingerprints of similar lines of so many characters may differ; the longer, the fewer."""
    return 10 + 640 // size


def may_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether fingerprints and numbers of characters allow two lines to be similar."""
    longer = np.maximum(size_a, size_b)
    return (np.bitwise_count(a ^ b) <= differing_bits(longer)) & (np.abs(size_a - size_b) <= longer * (1 - similarity) + 1e-9)


def all_links(block: np.ndarray, fingerprint: np.ndarray, size: np.ndarray, group: np.ndarray,
              similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Link all fingerprints of a block that may belong to similar lines and are not in one group yet, in parts."""
    order = np.argsort(block, kind="stable")
    block, fingerprint, size, group = block[order], fingerprint[order], size[order], group[order]
    at, distance = np.arange(len(block)), 0
    while len(at):
        distance += 1
        at = at[at >= distance]
        at = at[block[at] == block[at - distance]]
        other = at - distance
        linked = (group[at] != group[other]) & may_be_similar(fingerprint[at], fingerprint[other], size[at], size[other], similarity)
        yield fingerprint[at[linked]], fingerprint[other[linked]]


def nearest_links(block: np.ndarray, fingerprint: np.ndarray, size: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint with the nearest smaller one of its block that may belong to a similar line.

    Neighbours in numerical order are compared first. Fingerprints that found a very near one are then left out, so
    a dense group costs few comparisons, and the rest are compared ever further until all have met.
    """
    order = np.lexsort((fingerprint, block))
    block, fingerprint, size = block[order], fingerprint[order], size[order]
    a, b, done, window = [], [], 0, WINDOW
    while True:
        best = np.full(len(block), 65, np.uint8)
        partner = np.zeros(len(block), np.int64)
        at = np.arange(len(block))
        for distance in range(1, window + 1):
            at = at[at >= distance]
            at = at[block[at] == block[at - distance]]
            if not len(at):
                break
            if distance <= done:
                continue
            other = at - distance
            bits = np.bitwise_count(fingerprint[at] ^ fingerprint[other])
            longer = np.maximum(size[at], size[other])
            near = (bits < best[at]) & (bits <= differing_bits(longer)) & (np.abs(size[at] - size[other]) <= longer * (1 - similarity) + 1e-9)
            best[at[near]], partner[at[near]] = bits[near], other[near]
        found = np.flatnonzero(best < 65)
        a.append(fingerprint[found])
        b.append(fingerprint[partner[found]])
        if not len(at):
            return np.concatenate(a), np.concatenate(b)
        # Only blocks with more members than the window go on.
        wide = np.isin(block, block[at]) & (best > NEAR_BITS)
        done = window if wide.sum() == len(block) else 0
        block, fingerprint, size = block[wide], fingerprint[wide], size[wide]
        window *= 2


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    parts = [[np.asarray(c) for c in b.columns] for b in batches if b.num_rows]
    return [np.concatenate(x) for x in zip(*parts)]


def _links_in_blocks(similarity: float):
    """All links of small blocks, and the nearest ones of large blocks together with their members, which have no ``b``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches)
        if not columns:
            return
        block, fingerprint, size = columns
        fingerprint = fingerprint.view(np.uint64)
        _, number, members = np.unique(block, return_inverse=True, return_counts=True)
        small = members[number] <= ALL_PAIRS
        links = list(all_links(block[small], fingerprint[small], size[small], np.arange(small.sum()), similarity))
        block, fingerprint, size = block[~small], fingerprint[~small], size[~small]
        if len(block):
            links.append(nearest_links(block, fingerprint, size, similarity))
        for a, b in links:
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.nulls(len(a), pa.int64()),
                                              pa.nulls(len(a), pa.int32())], names=["a", "b", "block", "size"])
        yield pa.RecordBatch.from_arrays([pa.array(fingerprint.view(np.int64)), pa.nulls(len(block), pa.int64()), pa.array(block),
                                          pa.array(size)], names=["a", "b", "block", "size"])

    return run


def _links_between_groups(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches)
        if columns:
            block, fingerprint, size, doc_id, line_no = columns
            _, group = np.unique(np.stack((doc_id, line_no.astype(np.int64)), axis=1), axis=0, return_inverse=True)
            for links in all_links(block, fingerprint.view(np.uint64), size, group, similarity):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], names=["a", "b"])

    return run


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The normalised lines with the given numbers."""
    for batch in batches:
        for doc_id, text, numbers in zip(*(c.to_pylist() for c in batch.columns)):
            raw = text.split("\n")
            lines = normalised_lines("\n".join(raw[i] for i in numbers))
            yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(lines), pa.int64()), pa.array(numbers, pa.int32()), pa.array(lines)],
                                             names=["doc_id", "line_no", "text"])


def _similar_pairs(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similar(a.as_py(), b.as_py(), similarity) for a, b in zip(batch["text_a"], batch["text_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return run


def _similar_links(pairs: DataFrame, texts: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The pairs of places (``a``, ``b``) whose lines are similar."""
    # Written first, so that Spark knows their size and moves the texts only if these are too large to broadcast.
    numbers = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("place")).select("place.*")
                           .groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers")), "numbers")
    wanted = scratch.save(texts.join(numbers, "doc_id").select("doc_id", "text", "numbers")
                          .mapInArrow(_wanted_lines, "doc_id bigint, line_no int, text string")
                          .select(F.struct("doc_id", "line_no").alias("place"), "text"), "wanted")
    compared = (pairs.join(wanted.select(F.col("place").alias("a"), F.col("text").alias("text_a")), "a")
                .join(wanted.select(F.col("place").alias("b"), F.col("text").alias("text_b")), "b"))
    links = scratch.save(compared.mapInArrow(_similar_pairs(similarity), f"a {PLACE}, b {PLACE}"), "links")
    scratch.discard(numbers)
    scratch.discard(wanted)
    return links


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove every line that is similar to a line further up or in a document with a smaller id.

    Args:
        documents: needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.
        similarity: lines link when their edit distance leaves at least this share of the longer one.
            Candidates come from their fingerprints. That finds nearly all lines of 32 characters or more that
            differ in a letter or in one or two words, and most with one word more or less. Of those with wrong
            letters all over, it finds few once more than one in 50 is wrong.

    Of each group of linked lines the first occurrence stays. Lines without a
    letter or digit always stay. Returns one row per document: ``doc_id``,
    ``n_lines``, ``n_removed`` and ``text``, the remaining lines as they were. A
    null text counts as empty, which is one line. An empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "lines")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = scratch.save(texts.mapInArrow(_read_lines, LINES), "lines")
    place = F.struct("doc_id", "line_no")
    features = ["size", "fingerprint", "closest", "pieces"]
    distinct = scratch.save(lines.groupBy("line").agg(F.min(F.struct(place.alias("place"), *features)).alias("first"))
                            .select("line", "first.*"), "distinct")

    # Lines with equal fingerprints are compared with the first of them, which stands for all in the search.
    first = scratch.save(distinct.groupBy("fingerprint").agg(F.min(F.struct("place", "size", "closest", "pieces")).alias("first"), F.count("*").alias("lines"))
                         .select("fingerprint", "first.*", "lines").withColumnRenamed("place", "first"), "first")
    blocks = (first.select("fingerprint", "size", "closest", "pieces")
              .mapInArrow(_blocks, "block bigint, fingerprint bigint, size int").repartition("block"))
    found = scratch.save(blocks.mapInArrow(_links_in_blocks(similarity), "a bigint, b bigint, block bigint, size int"), "found")
    near = found.where("b is not null").select("a", "b").distinct()
    pairs = scratch.save(
        near.join(first.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a")), "a")
        .join(first.select(F.col("fingerprint").alias("b"), F.col("first").alias("first_b")), "b")
        .select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
        .unionByName(distinct.select("fingerprint", "place").join(first.select("fingerprint", "first"), "fingerprint").where("place != first")
                     .select(F.col("place").alias("a"), F.col("first").alias("b"))), "pairs")
    links = _similar_links(pairs, texts, similarity, scratch)
    groups = connected_components(links, scratch)

    # What is left: lines of large blocks, and lines with equal fingerprints, that are still in different groups.
    grouped = (distinct.select("fingerprint", "place").join(groups, F.col("place") == F.col("node"), "left")
               .select("fingerprint", "place", F.coalesce("component", "place").alias("component")))
    members = (found.where("b is null").select("block", F.col("a").alias("fingerprint"), "size").join(grouped, "fingerprint")
               .select("block", "fingerprint", "size", "component.*").distinct().repartition("block"))
    several = first.where("lines > 1").select("fingerprint")
    far = (members.mapInArrow(_links_between_groups(similarity), "a bigint, b bigint")
           .unionByName(near.join(several, F.col("a") == F.col("fingerprint"), "left_semi"))
           .unionByName(near.join(several, F.col("b") == F.col("fingerprint"), "left_semi"))
           .unionByName(several.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))).distinct())
    of = {x: grouped.select(F.col("fingerprint").alias(x), F.col("place").alias(f"place_{x}"), F.col("component").alias(f"component_{x}"))
          for x in "ab"}
    rest = scratch.save(far.join(of["a"], "a").join(of["b"], "b").where("component_a != component_b")
                        .select(F.greatest("place_a", "place_b").alias("a"), F.least("place_a", "place_b").alias("b")).distinct()
                        .join(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(_similar_links(rest, texts, similarity, scratch)), scratch)

    kept = (distinct.select("line", "place").join(groups, F.col("place") == F.col("node"), "left")
            .select("line", F.coalesce("component", "place").alias("kept")))
    removed = scratch.save(lines.select("doc_id", "line_no", "line").join(kept, "line").where(place != F.col("kept"))
                           .groupBy("doc_id").agg(F.collect_set("line_no").alias("removed")), "removed")
    for table in (lines, distinct, first, found, pairs, links, rest):
        scratch.discard(table)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, left = [], [], []
            for text, numbers in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw, numbers = text.split("\n"), set(numbers or ())
                counts.append(len(raw))
                gone.append(len(numbers))
                left.append("\n".join(line for i, line in enumerate(raw) if i not in numbers) if numbers else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(left, pa.string())],
                names=["doc_id", "n_lines", "n_removed", "text"])

    return (texts.join(removed, "doc_id", "left").select("doc_id", "text", "removed")
            .mapInArrow(rebuild, "doc_id bigint, n_lines bigint, n_removed bigint, text string"))
