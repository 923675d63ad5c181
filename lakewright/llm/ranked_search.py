"""The best documents for each query by weighted terms, found by reading sorted lists in one direction only.

Each block of documents keeps, for every term of the queries, its documents by falling impact.  A query reads all its
terms' lists down to one level of score after another.  What it has read of a document is the lower bound of that
document's score; the level times the number of lists still open for the document bounds what may follow.  Documents
whose upper bound falls below the k-th lower bound are left aside.  Reading goes on until the scores of all the others
are complete, so members, ties and scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakewright.llm.batches import stored, text_slices

#: Bytes of query text that one pass over the documents answers; more queries take more passes.
PASS_BYTES = 1_000_000
#: Each level of score is this many times lower than the one before.
LEVEL_RATIO = 8
#: A-Z become lower case, all other ASCII characters but digits and a-z part terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

POSTINGS = "id long, length long, terms array<int>, counts array<int>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _query_passes(queries: DataFrame) -> Iterator[list[tuple[int | None, Counter[bytes]]]]:
    """Query ids with their counted terms, in runs of about ``PASS_BYTES``."""
    run, size = [], 0
    for query, text in queries.toLocalIterator():
        run.append((query, Counter(terms_of(text.encode()))))
        size += len(text)
        if size > PASS_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds those of ``vocabulary``: see ``POSTINGS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lengths, ends, terms, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = terms_of(text)
                held = Counter(found)
                for term in held.keys() & vocabulary.keys():
                    terms.append(vocabulary[term])
                    counts.append(held[term])
                lengths.append(len(found))
                ends.append(len(terms))
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *columns], ["id", "length", "terms", "counts"])

    return docs.mapInArrow(run, POSTINGS)


def best_of_lists(
    lists: list[tuple[int, np.ndarray, np.ndarray]], documents: int, k: int, floor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """The documents that can be among the ``k`` best and reach ``floor``, with their exact scores, in no order.

    A list is ``(weight, documents, impacts)`` with impacts falling and each document at most once.  Documents are
    numbers below ``documents``; their score is the sum of weight times impact over the lists that hold them.
    """
    lower, seen = np.zeros((2, documents), np.int64)
    left, wanted = np.arange(documents), None
    open_lists = [(*held, 0) for held in lists if len(held[1])]
    level = max((weight * int(impacts[0]) for weight, _, impacts, _ in open_lists), default=0)
    while open_lists:
        level //= LEVEL_RATIO
        unread = []
        for weight, docs, impacts, start in open_lists:
            end = len(docs) - int(np.searchsorted(impacts[::-1], level // weight, side="right"))
            read, gain = docs[start:end], impacts[start:end] * weight
            if wanted is not None:
                held = wanted[read]
                read, gain = read[held], gain[held]
            lower[read] += gain
            seen[read] += 1
            if end < len(docs):
                unread.append((weight, docs, impacts, end))
            else:
                seen[docs] -= 1  # ``seen`` counts open lists only
        open_lists = unread
        bounds = lower[left]
        if len(left) > k:
            floor = max(floor, int(np.partition(bounds, -k)[-k]))
        missing = len(open_lists) - seen[left]
        left, missing = (v[bounds + level * missing >= floor] for v in (left, missing))
        if not level or not missing.any():
            break
        if len(left) * 4 < documents:
            wanted = np.zeros(documents, bool)
            wanted[left] = True
    left = left[lower[left] >= floor]
    return left, lower[left]


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores for every query: ``query_key, rank, key, score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.  With N documents that have
    terms, L terms in all and n in one document, a term in df documents weighs ``w = floor(1000 ln((2N+2) / (2df+1)))``
    and scores ``w * (10**9 tf // (1000 tf + 8 (25 + 75 n N // L)))`` where it occurs tf times, once for each time the
    query has it.  Equal scores rank by ``key``; scores of 0 don't rank, so a query can get fewer than ``k`` rows or none.

    Null texts have no terms.  Documents without a key count in the statistics but don't rank; repeated rows rank each
    for itself.  A repeated query key counts once, with its smallest text.  Other columns of either table don't matter.
    """
    spark = docs.sparkSession
    asked = queries.groupBy(queries[query_key].alias("query")).agg(F.coalesce(F.min(query_text), F.lit("")).alias("text"))
    texts = docs.select(docs[key].cast("long").alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    kind = dict(queries.dtypes)[query_key]
    found = spark.createDataFrame([], f"query {kind}, id long, score long")
    for pack in _query_passes(asked):
        found = found.union(_best_for_pack(texts, pack, k, kind))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")


def _best_for_pack(texts: DataFrame, pack: list[tuple[int | None, Counter[bytes]]], k: int, kind: str) -> DataFrame:
    """At least the ``k`` best documents for each query of ``pack``: ``query, id, score``."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in pack))))}
    postings = stored(count_terms(texts, vocabulary), "postings").where("length > 0")
    documents, total = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per query term
    weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for term, df in frequency}
    wanted = [
        [(term, times * weights[term]) for word, times in terms.items() if weights.get(term := vocabulary[word], 0) > 0]
        for _, terms in pack
    ]
    names = [query for query, _ in pack]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lengths, back = np.unique(batch.column(1).to_numpy(zero_copy_only=False), return_inverse=True)
            drag = np.array([8 * (25 + 75 * int(n) * documents // total) for n in lengths])[back]
            held, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            docs = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
            impacts = 1_000_000_000 * counts // (1000 * counts + drag[docs])
            order = np.argsort(held * 2_000_000 - impacts, kind="stable")  # impacts are below a million
            docs, impacts = docs[order], impacts[order]
            starts = np.searchsorted(held[order], np.arange(len(vocabulary) + 1))
            for i, terms in enumerate(wanted):
                lists = [(w, docs[starts[t] : starts[t + 1]], impacts[starts[t] : starts[t + 1]]) for t, w in terms]
                floor = int(best[i][1][-1]) if len(best[i][1]) == k else 1
                rows, scores = best_of_lists(lists, len(ids), k, floor)
                all_ids, all_scores = np.append(best[i][0], ids[rows]), np.append(best[i][1], scores)
                first = np.lexsort((all_ids, -all_scores))[:k]
                best[i] = all_ids[first], all_scores[first]
        query = pa.array(np.repeat(np.arange(len(best)), [len(i) for i, _ in best]), pa.int64())
        columns = [query, *(pa.array(np.concatenate(v) if best else [], pa.int64()) for v in zip(*best))]
        yield pa.RecordBatch.from_arrays(columns, ["number", "id", "score"])

    found = postings.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "number long, id long, score long")
    named = texts.sparkSession.createDataFrame(list(enumerate(names)), f"number long, query {kind}")
    return found.join(named, "number").select("query", "id", "score")
