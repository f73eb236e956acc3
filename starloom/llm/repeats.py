"""Removal of long strings that a corpus repeats, in one text or across texts.

Every string of ``length`` bytes that starts in more than one place is removed, byte by
byte. Suffix sorting finds them (:mod:`starloom.llm.suffixes`), over shards in which
all copies of a string meet:

1. Each string is led by one short gram within it, the one with the smallest hash. Equal
   strings have the same leader at the same place, so strings of different leaders are
   never equal. Neighbouring strings mostly share theirs: they form one stretch of text.
2. A leader that occurs once repeats nothing. Stretches that are equal as a whole repeat
   all their strings, which their hashes tell without their text.
3. What is left are different stretches with one leader: the borders of copied passages.
   One of each is sent to the shard of its leader and sorted there.

Texts are told apart by their MD5, so equal texts count as copies, and ids don't matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import in_small_batches, stored
from starloom.llm.suffixes import END, repeated
from starloom.llm.textarrays import mix

# Text that is hashed or sorted at once; leaders that occur very often may exceed it.
HASHED_BYTES = 1 << 22
SORTED_BYTES = 1 << 22
_PLACE_BITS = 28
_BASE = 0x9E3779B97F4A7C15 | 1
_STRETCH = "text_key binary, first int, last int, leader bigint, print bigint"


class _Hashes:
    """Hashes of the bytes of an array from any place up to any other."""

    _up = _down = np.ones(1, np.uint64)
    _byte = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

    def __init__(self, data: np.ndarray):
        cls = type(self)
        if len(cls._up) <= len(data):
            size = max(len(data), HASHED_BYTES) + 1
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        self._sums = np.r_[np.uint64(0), np.cumsum(self._byte[data] * self._down[:len(data)], dtype=np.uint64)]

    def all(self, size: int) -> np.ndarray:
        """Of the ``size`` bytes from each place on."""
        return mix((self._sums[size:] - self._sums[:-size]) * self._up[:len(self._sums) - size])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._up[start] + (end - start).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    back = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], back[width - 1:width - 1 + count])


def _portions(sizes: np.ndarray, most: int):
    """Ranges of neighbours with at most ``most`` bytes together, or one alone."""
    first, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and held + size > most:
            yield first, i
            first, held = i, 0
        held += size
    if first < len(sizes):
        yield first, len(sizes)


def stretches(data: np.ndarray, bounds: np.ndarray, length: int):
    """Over the texts of ``data`` between ``bounds``: for each stretch its text, the
    starts of its first and last string, its leader's hash and its own."""
    gram = max(1, length * 8 // 25)
    sizes = np.diff(bounds)
    long = np.flatnonzero(sizes >= length)
    if not len(long):
        return [np.zeros(0, np.int64)] * 5
    hashes = _Hashes(data)
    leaders = hashes.all(gram)
    # The place behind the hash tells which gram is the smallest, the first among equals.
    low = np.uint64((1 << _PLACE_BITS) - 1)
    place = (_least((leaders & ~low) | np.arange(len(leaders), dtype=np.uint64), length - gram + 1) & low).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[bounds[long]] = 1
    inside[bounds[long + 1] - length + 1] -= 1
    inside = np.cumsum(inside[:len(place)], dtype=np.int8).astype(bool)
    begins = inside & np.r_[True, place[1:] != place[:-1]]
    begins[bounds[long]] = True
    first = np.flatnonzero(begins)
    text = np.searchsorted(bounds, first, side="right") - 1
    last = np.minimum(np.r_[first[1:] - 1, len(data)], bounds[text + 1] - length)
    return text, first - bounds[text], last - bounds[text], leaders[place[first]], hashes.between(first, last + length)


def _stretch_rows(length: int):
    def run(batches):
        for batch in batches:
            column = batch.column(1)
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
            for start, end in _portions(np.diff(offsets), HASHED_BYTES):
                low, high = offsets[start], offsets[end]
                if high - low < length:
                    continue
                data = np.frombuffer(column.buffers()[2], np.uint8, high - low, low)
                text, first, last, leader, mark = stretches(data, offsets[start:end + 1] - low, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + start)), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                     pa.array(leader.view(np.int64)), pa.array(mark.view(np.int64))],
                    ["text_key", "first", "last", "leader", "print"])
    return run


def _slices(length: int):
    """(text_key, text, stretches) to the text of each stretch."""
    def run(batches):
        for batch in batches:
            wanted = batch.column(2)
            of, rows = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy()), wanted.flatten()
            first, last = rows.field("first"), rows.field("last")
            texts = [text.as_buffer() for text in batch.column(1)]
            parts = [texts[i][a:b + length].to_pybytes() for i, a, b in zip(of.tolist(), first.to_pylist(), last.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), first, rows.field("leader"), pa.array(parts, pa.binary())],
                ["text_key", "first", "leader", "part"])
    return run


def _sort_shards(length: int):
    """Rows of :func:`_slices`, those of a leader together, to ranges of repeated strings."""
    def answer(rows: pa.Table):
        parts = rows["part"].to_pylist()
        ends = np.cumsum([len(p) + 1 for p in parts])
        text = np.frombuffer(b"".join(p + bytes([END]) for p in parts), np.uint8)
        found = np.r_[False, repeated(text, length), False]
        edges = np.flatnonzero(found[1:] != found[:-1]).reshape(-1, 2)
        of = np.searchsorted(ends, edges[:, 0], side="right")
        start = rows["first"].to_numpy()[of] - np.r_[0, ends][of]
        return pa.RecordBatch.from_arrays(
            [rows["text_key"].combine_chunks().take(pa.array(of)), pa.array(edges[:, 0] + start, pa.int32()),
             pa.array(edges[:, 1] - 1 + start, pa.int32())], ["text_key", "first", "last"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            leader = batch.column(2).to_numpy()
            if held and size >= SORTED_BYTES:
                # Go on to the first row of another leader than the last one held.
                other = np.flatnonzero(leader != held[-1].column(2)[-1].as_py())
                cut = int(other[0]) if len(other) else len(leader)
                held.append(batch[:cut])
                size += batch[:cut].nbytes
                if cut == len(leader):
                    continue
                yield answer(pa.Table.from_batches(held))
                held, size, batch = [], 0, batch[cut:]
            held.append(batch)
            size += batch.nbytes
        if held:
            yield answer(pa.Table.from_batches(held))
    return run


def _cut(length: int, columns: int):
    """(kept columns, text, ranges of string starts) to removed spans and what is left."""
    def run(batches):
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch.column(columns), batch.column(columns + 1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                merged: list[list[int]] = []
                if ranges.is_valid:
                    first, last = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(first)
                    ends = np.maximum.accumulate(last[order] + length)
                    new = np.r_[True, first[order][1:] > ends[:-1]]
                    merged = list(zip(first[order][new].tolist(), ends[np.r_[new[1:], True]].tolist()))
                places = [0, *[p for span in merged for p in span], len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(places[::2], places[1::2])))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:columns], pa.array([0 if t.as_buffer() is None else t.as_buffer().size for t in batch.column(columns)], pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                [*batch.schema.names[:columns], "n_bytes", "removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` of its text in UTF-8,
    ``removed`` (spans of bytes, end exclusive, neither touching nor overlapping) and
    ``kept``, the bytes left, in which a character may be cut.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else in the
    corpus, judged on the texts as they are given. Texts never run into each other. A null
    text counts as empty; shorter texts keep everything; repeated rows are copies of each
    other. Other columns are not read. An empty table gives no rows."""
    rows = in_small_batches(docs).select(F.col(doc_id).alias("row_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.withColumn("text_key", F.unhex(F.md5("text")))
    found = stored(keyed.where(F.octet_length("text") >= length).select("text_key", "text")
                        .mapInArrow(_stretch_rows(length), _STRETCH), "stretches")
    # Counts of stretches first: copies combine before they move.
    kinds = stored(found.groupBy("leader", "print").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first", "last")).alias("one")), "kinds")
    copied = kinds.where("n > 1").select("leader", "print")
    whole = found.join(copied, ["leader", "print"], "left_semi").select("text_key", "first", "last")
    mixed = kinds.groupBy("leader").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("leader")
    wanted = (kinds.join(mixed, "leader").select("one.*", "leader").groupBy("text_key")
                   .agg(F.collect_list(F.struct("first", "last", "leader")).alias("wanted")))
    texts = keyed.select("text_key", "text").join(wanted, "text_key").dropDuplicates(["text_key"])
    slices = texts.select("text_key", "text", "wanted").mapInArrow(
        _slices(length), "text_key binary, first int, leader bigint, part binary")
    partly = (slices.repartition("leader").sortWithinPartitions("leader")
                    .mapInArrow(_sort_shards(length), "text_key binary, first int, last int"))
    ranges = stored(whole.distinct().unionByName(partly).groupBy("text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges")), "repeated-ranges")
    id_type = docs.schema[doc_id].dataType.simpleString()
    return keyed.join(ranges, "text_key", "left").select("row_id", "text", "ranges").mapInArrow(
        _cut(length, 1), f"row_id {id_type}, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    ).withColumnRenamed("row_id", doc_id)
