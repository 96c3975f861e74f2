"""The best documents for each of a set of queries, by the words they share (BM25 in whole numbers).

Each document is reduced to the query terms it holds. Bitmaps then say, per term, which documents of a
batch hold it. Laid side by side for the terms of a query, they give every document a mask of
matched terms, and documents of one mask share an upper bound of their score. Masks are scored from the
highest bound down, until the bound falls below the scores already found.

Documents are read by as many tasks as there are; only each task's best ones are shuffled. Queries are
taken in blocks of bounded size, so their number is free.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlink.llm import arrays
from evlink.session import new_work_dir

SEPARATORS = np.zeros(256, bool)  # all of ASCII but letters and digits
SEPARATORS[:128] = [not chr(b).isalnum() for b in range(128)]


@dataclass
class Queries:
    """A block of queries: their ids, the distinct terms of all (sorted hashes), and per query the
    places of its terms among these and how often it has each."""
    ids: list[int | None]
    terms: np.ndarray
    of_query: list[tuple[np.ndarray, np.ndarray]]


def search(documents: DataFrame, queries: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text",
           query_id: str = "item_id", query_text: str = "text", block_terms: int = 20_000,
           bitmap_cells: int = 40_000_000) -> DataFrame:
    """Rows (query id, rank, document id, score): the ``top`` documents of each query by score, equal
    scores by ascending id, as far as their score is above 0.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z lose their case.
    A null or empty text has none. Documents without id count in the statistics but are not ranked, and
    repeated rows are documents of their own. Queries that share an id are one query with all their terms.
    A term in ``df`` of N documents weighs floor(1000 ln((2N + 2) / (2df + 1))), and tf occurrences count
    10^9 tf div (1000 tf + 8m), where m is 25 + 75 times the document's length by the mean one.
    ``block_terms`` and ``bitmap_cells`` (terms times documents) bound a task's memory.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    found = [_search_block(rows, block, top, bitmap_cells) for block in query_blocks(queries, query_id, query_text, block_terms)]
    if not found:
        found = [rows.sparkSession.createDataFrame([], "query long, doc long, score long")]
    for more in found[1:]:
        found[0] = found[0].union(more)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (found[0].withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("query").alias(query_id), "rank", F.col("doc").alias(id_column), "score"))


def query_blocks(queries: DataFrame, query_id: str, query_text: str, block_terms: int) -> Iterator[Queries]:
    """The queries in order of their ids, cut into blocks of about ``block_terms`` terms."""
    ids, hashes, size = [], [], 0
    rows = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).alias("text")).where("text is not null")
    for row in rows.orderBy("id").toLocalIterator():
        data, starts = arrays.utf8(pa.array([row.text]))
        h = arrays.words(arrays.LOWER[data], starts, SEPARATORS)[2]
        if ids and ids[-1] == row.id:
            hashes[-1] = np.concatenate([hashes[-1], h])
        else:
            if size >= block_terms:
                yield _block(ids, hashes)
                ids, hashes, size = [], [], 0
            ids.append(row.id)
            hashes.append(h)
        size += len(h)
    if size:
        yield _block(ids, hashes)


def _block(ids: list, hashes: list[np.ndarray]) -> Queries:
    terms = np.unique(np.concatenate(hashes))
    counted = [np.unique(h, return_counts=True) for h in hashes]
    return Queries(ids, terms, [(np.searchsorted(terms, h), n) for h, n in counted])


def _search_block(rows: DataFrame, block: Queries, top: int, cells: int) -> DataFrame:
    spark, terms = rows.sparkSession, block.terms
    folder = new_work_dir(spark, "matched-terms")
    rows.mapInArrow(lambda b: _matches(b, terms), "doc long, n long, terms binary, counts binary").write.parquet(folder)
    matched = spark.read.parquet(folder)
    totals = matched.mapInArrow(lambda b: _statistics(b, len(terms)), "term int, n long").groupBy("term").agg(F.sum("n"))
    totals = {t: n for t, n in totals.collect()}
    n_documents, n_terms = totals.get(-1, 0), totals.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * totals.get(t, 0) + 1))) for t in range(len(terms))])
    return matched.where("doc is not null and length(terms) > 0").mapInArrow(
        lambda b: _best(b, block, weights, n_documents, n_terms, top, cells), "query long, doc long, score long")


def _matches(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document with any term: how many it has, which query terms are among them, and how often."""
    for batch in batches:
        data, starts = arrays.utf8(batch.column(1))
        total = np.zeros(batch.num_rows, np.int64)
        places, counts = [b""] * batch.num_rows, [b""] * batch.num_rows
        for lo, hi in arrays.slices(starts):
            part = data[starts[lo]:starts[hi]]
            _, _, h, first = arrays.words(arrays.LOWER[part], starts[lo:hi + 1] - starts[lo], SEPARATORS)
            total[lo:hi] = np.diff(first)
            at = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
            hit = np.flatnonzero(terms[at] == h)
            doc = np.searchsorted(first, hit, "right") - 1
            key, n = np.unique(doc * len(terms) + at[hit], return_counts=True)
            cuts = np.searchsorted(key, np.arange(hi - lo + 1) * len(terms)).tolist()
            place, n = (key % len(terms)).astype("<u4").tobytes(), n.astype("<u4").tobytes()
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]), lo):
                places[i], counts[i] = place[4 * a:4 * b], n[4 * a:4 * b]
        out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(total), pa.array(places, pa.binary()), pa.array(counts, pa.binary())],
                                         ["doc", "n", "terms", "counts"])
        yield out.filter(pa.array(total > 0))


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit integers of all rows end to end, and where each row starts."""
    data, starts = arrays.utf8(column)
    return np.frombuffer(data.tobytes(), "<u4").astype(np.int64), starts // 4


def _statistics(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """Documents per term; -1 stands for all documents, -2 for all their terms with repeats."""
    held, documents, length = np.zeros(n_terms, np.int64), 0, 0
    for batch in batches:
        held += np.bincount(_integers(batch.column(2))[0], minlength=n_terms)
        documents += batch.num_rows
        length += int(batch.column(1).to_numpy().sum())
    some = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([some, [-1, -2]]), pa.int32()),
                                      pa.array(np.concatenate([held[some], [documents, length]]))], ["term", "n"])


def _best(batches: Iterator[pa.RecordBatch], block: Queries, weights: np.ndarray, n_documents: int, n_terms: int,
          top: int, cells: int) -> Iterator[pa.RecordBatch]:
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(block.ids)
    size = max(256, cells // len(weights))
    for whole in batches:
        for at in range(0, whole.num_rows, size):
            batch = whole.slice(at, size)
            doc, n = (batch.column(c).to_numpy() for c in (0, 1))
            term, starts = _integers(batch.column(2))
            tf = _integers(batch.column(3))[0]
            of = np.repeat(np.arange(len(doc)), np.diff(starts))
            m = 25 + 75 * n * n_documents // n_terms
            score = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[of]))
            most = np.zeros(len(weights), np.int64)
            np.maximum.at(most, term, score)
            present = np.zeros((len(weights), len(doc)), bool)
            present[term, of] = True
            bitmaps = np.packbits(present, axis=1)
            for q, (terms, times) in enumerate(block.of_query):
                groups = mask_groups(bitmaps[terms], len(doc), most[terms] * times)
                best[q] = _evaluate(groups, best[q], top, doc, starts, term, score, terms, times, len(weights))
    found = [(q, len(s)) for q, (s, _) in enumerate(best) if len(s)]
    if found:
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.ids[q] for q, k in found for _ in range(k)], pa.int64()),
             pa.array(np.concatenate([best[q][1] for q, _ in found])), pa.array(np.concatenate([best[q][0] for q, _ in found]))],
            ["query", "doc", "score"])


def mask_groups(bitmaps: np.ndarray, n: int, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group ``n`` documents by the mask of terms they hold, given one bitmap of documents per term and
    the ``most`` each term can add. Returns the groups' upper bounds, highest first, where each
    group ends, and the documents in that order. Documents without any term are left out."""
    masks = np.packbits(np.unpackbits(bitmaps, axis=1, count=n), axis=0)
    masks = np.concatenate([masks, np.zeros((-len(masks) % 8, n), np.uint8)]).T.copy().view(np.uint64)
    some = np.flatnonzero(masks.any(axis=1))
    order = some[np.lexsort(masks[some].T)]
    masks = masks[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(order), 1), bool), (masks[1:] != masks[:-1]).any(axis=1)]))
    bound = np.unpackbits(masks[first].view(np.uint8), axis=1, count=len(most)).astype(np.float64) @ most
    highest = np.argsort(-bound, kind="stable")
    sizes = np.diff(np.append(first, len(order)))[highest]
    ends = np.cumsum(sizes)
    within = np.arange(len(order)) - np.repeat(ends - sizes, sizes)
    return bound[highest], ends, order[np.repeat(first[highest], sizes) + within]


def _evaluate(groups, best, top, doc, starts, term, score, terms, times, n_terms):
    """Score whole groups from the highest bound down; stops once no further one can enter the best."""
    bound, ends, order = groups
    factor = np.zeros(n_terms, np.int64)
    factor[terms] = times
    scores, docs = best
    group, step = 0, 32
    while group < len(bound):
        if len(scores) >= top and bound[group] < scores[-1]:
            break
        last = min(max(int(np.searchsorted(ends, (ends[group - 1] if group else 0) + step)), group) + 1, len(bound))
        chosen = order[ends[group - 1] if group else 0:ends[last - 1]]
        sizes = starts[chosen + 1] - starts[chosen]
        offsets = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts[chosen] - offsets, sizes)
        new = np.add.reduceat(factor[term[at]] * score[at], offsets)
        scores, docs = np.concatenate([scores, new[new > 0]]), np.concatenate([docs, doc[chosen[new > 0]]])
        keep = np.lexsort((docs, -scores))[:top]
        scores, docs = scores[keep], docs[keep]
        group, step = last, step * 2
    return scores, docs
