"""Mixture-controlled packing of documents into training windows.

Each source is a queue of tokens. Deficit round-robin serves the queues: every
window credits each queue with its share of the window, the queue gives as many
whole tokens as its credit covers, and the fraction that is left is carried to the
next window. Documents may be cut anywhere, so a queue always spends its credit
and what it has given after w windows is a closed formula. Every task can
therefore place its documents by itself; carried deficits cross windows and
partitions without a pass over them. When a queue runs dry, the others share its
part (a new phase of the plan).

Sources too small for a part of every window share one queue. In it, documents are
ordered by the share of its credit at which their source has tokens to give: a
source that gave a long document waits until the others have caught up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import in_small_batches, sized, stored
from starloom.llm.tokens import encoder

# A source with less than this share of the weights, or of four tokens a window,
# joins the queue of small ones.
LEAST_SHARE = 1 / 64
_REST = -1
# Shares are kept as whole parts of this.
_PARTS = 1 << 20


@dataclass(frozen=True)
class Phase:
    """Windows ``first`` to ``first + windows - 1``, shared by the queues in
    ``bounds``: queue -> (parts of all queues before it, parts up to it, tokens it
    gave before this phase)."""

    first: int
    windows: int
    bounds: dict[int, tuple[int, int, int]]


@dataclass(frozen=True)
class Plan:
    """All phases; and for each queue, where its last tokens begin and their place
    among the last tokens of all queues, which follow the last phase."""

    size: int
    phases: list[Phase]
    last: dict[int, tuple[int, int]]
    first_last: int


def _part(windows, parts: int, size: int):
    """``windows * size * parts // _PARTS``, by steps that 64 bits hold as long as
    they hold the number of tokens."""
    return windows // _PARTS * size * parts + windows % _PARTS * size * parts // _PARTS


def given(windows, before: int, upto: int, size: int):
    """Tokens that a queue has given after so many windows. The differences of two
    rounded running totals, so that all queues together fill each window."""
    return _part(windows, upto, size) - _part(windows, before, size)


def shared_steps(sources: list[tuple[float, int]]) -> list[tuple[int, float]]:
    """(tokens, weight) of the shared queue, one step after another, for (weight,
    tokens) of the sources in it: its weight falls as they run dry."""
    steps, given_, time, gone = [], 0, 0.0, 0.0
    active = sum(w for w, _ in sources)
    for weight, tokens in sorted(sources, key=lambda s: s[1] / s[0]):
        gone += active * (tokens / weight - time)
        steps.append((round(gone) - given_, active))
        given_, time, active = round(gone), tokens / weight, active - weight
    if steps:
        steps[-1] = (steps[-1][0] + sum(n for _, n in sources) - given_, steps[-1][1])
    return steps


def plan_windows(tokens: dict[int, int], weights: dict[int, float], size: int, steps: list[tuple[int, float]] = ()) -> Plan:
    """The phases for queues with so many ``tokens`` and target ``weights``;
    ``steps`` are those of the shared queue."""
    # At two tokens a window or more, rounding never takes tokens back.
    least = 2 * _PARTS // size
    left, used = {q: n for q, n in tokens.items() if n}, dict.fromkeys(tokens, 0)
    active, phases, first = sorted(left), [], 0
    weights, steps = dict(weights), list(steps)
    if steps:
        left[_REST], weights[_REST] = steps.pop(0)
    while active:
        total, upto, bounds = sum(weights[q] for q in active), 0, {}
        for rest, q in zip(reversed(range(len(active))), active):
            end = max(upto + least, upto + int(weights[q] / total * _PARTS)) if rest else _PARTS
            bounds[q] = upto, min(end, _PARTS - rest * least), used[q]
            upto = bounds[q][1]
        windows = min(left[q] * _PARTS // (size * (b[1] - b[0])) for q, b in bounds.items()) + 1
        while any(given(windows, b[0], b[1], size) > left[q] for q, b in bounds.items()):
            windows -= 1
        if windows:
            phases.append(Phase(first, windows, bounds))
            first += windows
            for q, b in bounds.items():
                gone = given(windows, b[0], b[1], size)
                left[q] -= gone
                used[q] += gone
        # The queue that is nearest its end can't fill its part of another window.
        ended = min(active, key=lambda q: left[q] / (bounds[q][1] - bounds[q][0]))
        if ended == _REST and steps:
            more, weights[_REST] = steps.pop(0)
            left[_REST] += more
        else:
            active.remove(ended)
    last, at = {}, 0
    for q in sorted(tokens):
        last[q] = (used[q], at)
        at += tokens[q] - used[q]
    return Plan(size, phases, last, first * size)


def pieces(plan: Plan, queue: int, start: int, count: int) -> np.ndarray:
    """Rows (first token, length, sequence, offset) for the document that holds
    tokens ``start`` to ``start + count - 1`` of a queue."""
    found, size, start, count = [], plan.size, int(start), int(count)
    for phase in plan.phases:
        if queue not in phase.bounds:
            continue
        before, upto, used = phase.bounds[queue]
        low = max(start, used)
        high = min(start + count, used + given(phase.windows, before, upto, size))
        if low >= high:
            continue
        parts = size * (upto - before)
        w = np.arange(max(0, (low - used) * _PARTS // parts - 1),
                      min(phase.windows, (high - used) * _PARTS // parts + 2) + 1)
        ends = used + given(w, before, upto, size)
        a, b = np.clip(ends[:-1], low, high), np.clip(ends[1:], low, high)
        offset = _part(w[1:], before, size) - _part(w[:-1], before, size) + a - ends[:-1]
        found.append(np.stack([a - start, b - a, phase.first + w[:-1], offset], axis=1)[b > a])
    used, at = plan.last[queue]
    if start + count > used:
        low = max(start, used)
        place, high = plan.first_last + at + low - used, plan.first_last + at + start + count - used
        cuts = np.unique(np.concatenate([[place], np.arange(place // size + 1, -(-high // size)) * size, [high]]))
        found.append(np.stack([cuts[:-1] - place + low - start, np.diff(cuts), cuts[:-1] // size, cuts[:-1] % size], axis=1))
    return np.concatenate(found)


def _shared_starts(encoded: DataFrame, begin: DataFrame, sources: DataFrame) -> DataFrame:
    """``_start`` in the shared queue for each document of the sources in ``begin``."""
    # Each source begins at another point of its first document, so that sources of
    # one document are spread over the whole queue.
    phase = F.pmod(F.xxhash64("_source"), F.lit(1 << 20)) / (1 << 20)
    turn = (F.col("_begin") + F.col("_before") + phase * F.col("_count")) / F.col("_weight")
    order = ["_turn", "_source", "_part", "_before"]
    rows = (encoded.select("_part", "_source", "_before", "_count").join(sized(begin), ["_part", "_source"])
                   .join(sized(sources), "_source").select("_part", "_source", "_before", "_count", turn.alias("_turn")))
    # Ranges of turns are numbered in order; running sums within each need no other.
    ranges = stored(stored(rows, "turns").repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.groupBy("_range").agg(F.sum("_count").alias("n"))
                     .select("_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_within", F.coalesce(F.sum("_count").over(within), F.lit(0))).join(F.broadcast(offsets), "_range")
                  .select("_part", "_source", "_before", (F.col("_offset") + F.col("_within")).alias("_start")))


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, doc_id: str = "doc_id", text: str = "text",
         source: str = "source", weights: dict[str, float] | None = None) -> DataFrame:
    """Cut all documents into pieces and give each its place in a sequence of
    ``size`` tokens: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Every token, a document's ``end_id`` included,
    lies in one piece; every sequence but the last is full.

    ``weights`` gives target proportions by source (1 for sources it doesn't
    name); by default each source's share of all tokens, so that every window
    looks like the whole. Sources with under 1/64 of all weights get theirs over several
    windows, in whole documents.

    A null text counts as empty and is packed as its end id; a null source is the
    source "". Repeated rows are packed each; other columns are not read; an empty
    table gives no pieces."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def encode(batches):
        part, code, before = TaskContext.get().partitionId(), encoder(tokenizer), {}
        end = np.array([end_id], code.dtype).tobytes()
        for batch in batches:
            starts, counts, ids = [], [], []
            sources = batch.column(1).to_pylist()
            for s, t in zip(sources, batch.column(2)):
                ids.append(code.encode(t.as_py() or "") + end)
                counts.append(len(ids[-1]) // code.dtype.itemsize)
                starts.append(before.get(s, 0))
                before[s] = starts[-1] + counts[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), batch.column(0), batch.column(1), pa.array(starts, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["_part", "_doc", "_source", "_before", "_count", "_ids"])

    encoded = stored(in_small_batches(docs).select(F.col(doc_id).alias("_doc"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
                                 F.col(text).alias("_text"))
                     .mapInArrow(encode, f"_part int, _doc {id_type}, _source string, _before bigint, _count bigint, _ids binary"),
                     "encoded")
    runs = stored(encoded.groupBy("_part", "_source").agg(F.sum("_count").alias("n")), "runs")
    weight = F.col("_tokens").cast("double")
    if weights:
        named = F.create_map(*[F.lit(x) for s, w in weights.items() for x in (s, float(w))])
        weight = F.greatest(F.coalesce(named[F.col("_source")], F.lit(1.0)), F.lit(1e-9))
    elif weights is not None:
        weight = F.lit(1.0)
    sources = stored(runs.groupBy("_source").agg(F.sum("n").alias("_tokens")).withColumn("_weight", weight), "sources")
    least = max(LEAST_SHARE, 4 / size) * (sources.agg(F.sum("_weight")).first()[0] or 0)
    large = sorted(tuple(r) for r in sources.where(F.col("_weight") >= least).collect())
    # Small sources that run dry at about the same time count as one here.
    small = [(r["w"], r["n"]) for r in sources.where(F.col("_weight") < least)
             .groupBy(F.floor(F.log2(F.col("_tokens") / F.col("_weight"))).alias("dry"))
             .agg(F.sum("_weight").alias("w"), F.sum("_tokens").alias("n")).collect()]
    tokens, targets = {k: n for k, (_, n, _) in enumerate(large)}, {k: w for k, (_, _, w) in enumerate(large)}
    if small:
        tokens[_REST] = sum(n for _, n in small)
    plan = plan_windows(tokens, targets, size, shared_steps(small))
    number = F.create_map(*[F.lit(x) for k, (s, _, _) in enumerate(large) for x in (s, k)]) if large else None
    queue = F.coalesce(number[F.col("_source")], F.lit(_REST)) if large else F.lit(_REST)
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begin = stored(runs.select("_part", "_source", queue.alias("_queue"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_begin")),
                   "queues")
    placed = (encoded.join(sized(begin.where(F.col("_queue") != _REST)), ["_part", "_source"])
                     .select("_doc", "_queue", (F.col("_begin") + F.col("_before")).alias("_start"), "_count", "_ids"))
    if small:
        starts = stored(_shared_starts(encoded, begin.where(F.col("_queue") == _REST), sources), "shared")
        placed = placed.unionByName(encoded.join(sized(starts), ["_part", "_source", "_before"])
                                           .select("_doc", F.lit(_REST).alias("_queue"), "_start", "_count", "_ids"))

    def place(batches):
        width = encoder(tokenizer).dtype
        for batch in batches:
            rows, docs_at, ids = [], [], []
            columns = [batch.column(c).to_numpy() for c in ("_queue", "_start", "_count")]
            for i, (q, start, count) in enumerate(zip(*columns)):
                own = pieces(plan, int(q), int(start), int(count))
                whole = np.frombuffer(batch.column("_ids")[i].as_buffer(), width).astype("<u4")
                rows.append(own)
                docs_at += [i] * len(own)
                ids += [whole[a:a + n].tobytes() for a, n in own[:, :2].tolist()]
            if not rows:
                continue
            first, length, sequence, offset = np.concatenate(rows).T.copy()
            at = pa.array(docs_at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_doc").take(at), pa.array(first), pa.array(length), pa.array(ids, pa.binary()),
                 batch.column("_count").take(at), pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(place, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                    "sequence_id bigint, offset bigint")
