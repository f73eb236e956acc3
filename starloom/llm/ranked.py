"""Ranked lexical search over all documents with a length-stratified index.

Documents of equal length normaliser form a stratum. Within it the postings of a term
are kept by its frequency, so that the impact of a term is computed once for all
documents of a stratum that hold it equally often. The largest impacts of a query's
terms bound what any document of a stratum can score: strata are visited from the
highest bound down, until no bound reaches the results found so far.

Each task indexes blocks of documents and answers all queries on them; the best of all
blocks are the result. Postings are therefore never shuffled, and no term is too
frequent. All documents are counted before the first score is computed.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.storage import in_small_batches, stored
from starloom.operators.keys import assign_keys

# Queries that are answered together, and postings that a task indexes at once.
QUERIES_AT_ONCE = 5000
BLOCK_POSTINGS = 4_000_000
_NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case; none for a null."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def _count(vocabulary: dict[bytes, int]):
    """Arrow batches of (id, text) to the number of terms of each document and the
    frequencies of those in ``vocabulary``."""
    def run(batches):
        for batch in batches:
            sizes, found, often, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms(text.as_py())
                sizes.append(len(words))
                for term, n in Counter(words).items():
                    if (number := vocabulary.get(term)) is not None:
                        found.append(number)
                        often.append(n)
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(often, pa.int32()))], ["id", "n", "term", "tf"])
    return run


def _document_frequencies(size: int):
    def run(batches):
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(df[held])], ["term", "df"])
    return run


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class StratifiedIndex:
    """The index of a block of documents: ``ids`` and normalisers ``m``, and for each
    posting its document's place (``owner``), ``term`` and ``tf``."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, owner: np.ndarray, term: np.ndarray, tf: np.ndarray, size: int):
        self.ids = ids
        lengths, stratum = np.unique(m, return_inverse=True)
        self.documents = np.bincount(stratum)
        order = np.lexsort((tf, stratum[owner], term))
        self.owner, term, tf, at = owner[order], term[order], tf[order].astype(np.int64), stratum[owner[order]]
        # One group for each term, stratum and frequency, one cell for each term and stratum.
        new_cell = np.r_[True, (term[1:] != term[:-1]) | (at[1:] != at[:-1])][:len(term)]
        group = np.flatnonzero(np.r_[True, new_cell[1:] | (tf[1:] != tf[:-1])][:len(term)])
        impact = 1_000_000_000 * tf[group] // (1000 * tf[group] + 8 * lengths[at[group]])
        self.impact = np.repeat(impact, np.diff(np.r_[group, len(term)]))
        self.start = np.flatnonzero(new_cell)
        self.size = np.diff(np.r_[self.start, len(term)])
        self.stratum = at[self.start]
        # Impacts grow with the frequency: the last one of a cell is its largest.
        self.most = self.impact[self.start + self.size - 1]
        self.cells = np.searchsorted(term[self.start], np.arange(size + 1))

    def search(self, query: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]):
        """``best`` (scores and ids of the ``k`` best, in order) with the documents of
        this block taken into account."""
        sizes = self.cells[query + 1] - self.cells[query]
        cells, weight = _ranges(self.cells[query], sizes), np.repeat(weights, sizes)
        bound = np.bincount(self.stratum[cells], weight * self.most[cells], minlength=len(self.documents))
        order = np.argsort(-bound, kind="stable")
        order = order[:np.count_nonzero(bound)]
        reach = np.cumsum(self.documents[order])
        visited, portion = 0, 16 * k
        while visited < len(order):
            scores, ids = best
            if len(scores) == k and bound[order[visited]] < scores[-1]:
                break
            upto = max(visited + 1, int(np.searchsorted(reach, portion)))
            chosen = np.zeros(len(bound), bool)
            chosen[order[visited:upto]] = True
            visited, portion = upto, portion * 4
            here = chosen[self.stratum[cells]]
            sizes = self.size[cells[here]]
            postings = _ranges(self.start[cells[here]], sizes)
            # Sums stay far below 2 ** 53, so doubles hold them exactly.
            total = np.bincount(self.owner[postings], np.repeat(weight[here], sizes) * self.impact[postings]).astype(np.int64)
            hits = np.flatnonzero(total)
            if len(scores) == k:
                hits = hits[total[hits] >= scores[-1]]
            scores, ids = np.r_[scores, total[hits]], np.r_[ids, self.ids[hits]]
            first = np.lexsort((ids, -scores))[:k]
            best = scores[first], ids[first]
        return best


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], size: int, k: int, documents: int, length: int,
            block_postings: int):
    """Arrow batches of counted documents to the best of a task for each query."""
    def run(batches):
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, _, _ in queries}
        block, postings = [], 0

        def answer():
            table = pa.Table.from_batches(block).combine_chunks()
            term, tf = table["term"].combine_chunks(), table["tf"].combine_chunks()
            owner = np.repeat(np.arange(len(table)), np.diff(term.offsets.to_numpy()))
            m = 10 + 90 * table["n"].to_numpy() * documents // length
            ids = table["id"].fill_null(_NO_ID).to_numpy()
            index = StratifiedIndex(ids, m, owner, term.flatten().to_numpy(), tf.flatten().to_numpy(), size)
            for number, query, weights in queries:
                best[number] = index.search(query, weights, k, best[number])

        for batch in batches:
            block.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= block_postings:
                answer()
                block, postings = [], 0
        if postings:
            answer()
        for number, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                ["number", "doc_id", "score"])
    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of ``docs`` for each row of ``queries``: ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    ``doc_id`` is an integer column; documents without an id count like others and
    come last among equals. A null text has no terms. A query without terms, or whose
    terms no document holds, gets no rows, and of documents only those that score above
    0. Repeated rows count as documents, or queries, of their own. Other columns are not
    read. Queries are taken :data:`QUERIES_AT_ONCE` at a time."""
    spark = docs.sparkSession
    asked = stored(assign_keys(queries.select(F.col(item_id).alias("item"), F.col(item_text).alias("words")),
                               "number", ["item", "words"]), "queries")
    results = []
    for first in range(1, asked.count() + 1, QUERIES_AT_ONCE):
        block = asked.where(F.col("number").between(first, first + QUERIES_AT_ONCE - 1)).select("number", "words").collect()
        vocabulary: dict[bytes, int] = {}
        held = [(number, np.array([vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(words))], np.int64))
                for number, words in block]
        size = len(vocabulary)
        counted = stored(in_small_batches(docs).select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
            _count(vocabulary), "id bigint, n bigint, term array<int>, tf array<int>"), "counted-terms")
        documents, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
        if not documents or not size:
            continue
        df = np.zeros(size, np.int64)
        for term, n in (counted.select("term").mapInArrow(_document_frequencies(size), "term bigint, df bigint")
                        .groupBy("term").agg(F.sum("df")).collect()):
            df[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in df])
        found = counted.mapInArrow(_search([(number, q, weight[q]) for number, q in held if len(q)], size, k, documents,
                                           length, BLOCK_POSTINGS), "number bigint, doc_id bigint, score bigint")
        results.append(stored(found, "best-of-tasks"))
    if not results:
        return spark.createDataFrame([], f"{item_id} {queries.schema[item_id].dataType.simpleString()}, rank int, "
                                         f"{doc_id} bigint, score bigint")
    best = results[0]
    for more in results[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked, "number").select(F.col("item").alias(item_id), "rank", F.col("doc_id").alias(doc_id), "score")
