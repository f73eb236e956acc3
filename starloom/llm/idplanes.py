"""Token ids in files, shuffled into planes.

A corpus is stored as a Parquet table of chunks, so that Spark's writers commit
it, on any store, also when executors are lost. A chunk holds the ids of
consecutive whole documents in order of their id. Its ids are cut into blocks of a
fixed size; each block is transposed, so that the first byte (or bit) of all its
ids comes first, then the second, and every such plane is compressed with
zstandard. ``plane_sizes`` indexes the planes of all blocks within ``planes``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.storage import in_small_batches, sized
from starloom.llm.tokens import encoder


@dataclass(frozen=True)
class PlaneFormat:
    """``by_bit``: planes of bits, not bytes; ``block``: ids in a block;
    ``chunk``: ids after which a chunk ends with its current document."""

    by_bit: bool = False
    block: int = 1 << 16
    chunk: int = 1 << 20
    level: int = 1


def to_planes(ids: np.ndarray, like: PlaneFormat) -> tuple[bytes, list[int]]:
    """The compressed planes of all blocks, joined, and the size of each."""
    pack = zstandard.ZstdCompressor(level=like.level).compress
    planes = []
    for at in range(0, len(ids), like.block):
        rows = ids[at:at + like.block].astype(ids.dtype.newbyteorder("<")).view(np.uint8).reshape(-1, ids.itemsize)
        if like.by_bit:
            rows = np.unpackbits(rows, axis=1, bitorder="little")
            planes += [pack(np.packbits(p, bitorder="little").tobytes()) for p in rows.T]
        else:
            planes += [pack(p.tobytes()) for p in rows.T]
    return b"".join(planes), [len(p) for p in planes]


def from_planes(data: bytes, sizes: list[int], count: int, width: int, like: PlaneFormat) -> np.ndarray:
    """The ``count`` ids of ``width`` bytes that :func:`to_planes` was given."""
    unpack, ends = zstandard.ZstdDecompressor().decompress, np.cumsum([0, *sizes])
    planes = [np.frombuffer(unpack(data[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:])]
    each, out = width * (8 if like.by_bit else 1), []
    for k, at in enumerate(range(0, count, like.block)):
        rows = np.stack(planes[k * each:(k + 1) * each], axis=1)
        if like.by_bit:
            n = min(like.block, count - at)
            rows = np.stack([np.unpackbits(p, count=n, bitorder="little") for p in rows.T], axis=1)
            rows = np.packbits(rows, axis=1, bitorder="little")
        out.append(np.ascontiguousarray(rows).view(f"<u{width}").ravel())
    return np.concatenate(out) if out else np.zeros(0, f"<u{width}")


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text",
              like: PlaneFormat = PlaneFormat()) -> None:
    """Encode every text with the tokenizer file ``tokenizer``, end each with
    ``end_id`` and write the ids to the new folder ``path``, documents in ascending
    order of ``doc_id`` (null first; equal ids by text).

    A null text counts as empty and has its end id only. Repeated rows stay, other
    columns are not read, an empty table gives a table without chunks."""
    id_type = docs.schema[doc_id].dataType

    def chunks(batches):
        part, before, code = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        end, names, parts, held = np.array([end_id], code.dtype).tobytes(), [], [], 0

        def chunk():
            ids = np.frombuffer(b"".join(parts), code.dtype)
            planes, sizes = to_planes(ids, like)
            row = {"part": part, "before": before, "n_ids": len(ids), "width": code.dtype.itemsize, "doc_ids": names,
                   "lengths": [len(p) // code.dtype.itemsize for p in parts], "plane_sizes": sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()),
                ("doc_ids", pa.list_(batch.schema.field(0).type)), ("lengths", pa.list_(pa.int64())),
                ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])
            for name, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = code.encode(t.as_py() or "") + end
                names.append(name)
                parts.append(ids)
                held += len(ids) // code.dtype.itemsize
                if held >= like.chunk:
                    yield chunk()
                    before, names, parts, held = before + held, [], [], 0
        if parts:
            yield chunk()

    (in_small_batches(docs).select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
         .repartitionByRange("_doc").sortWithinPartitions("_doc", "_text")
         .mapInArrow(chunks, "part int, before bigint, n_ids bigint, width int, "
                             f"doc_ids array<{id_type.simpleString()}>, lengths array<bigint>, plane_sizes array<int>, "
                             "planes binary")
         .write.option("compression", "none").parquet(path))


def read_ids(spark: SparkSession, path: str, like: PlaneFormat = PlaneFormat()) -> DataFrame:
    """The documents of a folder that :func:`write_ids` wrote with the same
    format: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit integers."""
    chunks = spark.read.parquet(path)
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["plane_sizes"], row["n_ids"], row["width"], like).astype("<u4")
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(ends[:-1] + row["first"]), pa.array(row["lengths"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (chunks.join(sized(parts), "part")
                  .select((F.col("first") + F.col("before")).alias("first"), "n_ids", "width", "doc_ids", "lengths",
                          "plane_sizes", "planes")
                  .mapInArrow(documents, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary"))
