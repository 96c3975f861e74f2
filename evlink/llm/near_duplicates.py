"""Near-duplicate documents by a chosen-path similarity join over sets of word shingles.

Every document starts at the root of several independent random trees. A node that holds many
documents branches: it picks one or more pairs of positions of their minwise signatures at random and
hands each document to the children named by its two tokens there, so similar documents stay together
and others part. A node that has become small is compared exhaustively. With 1/similarity² picks on
average, a pair at the threshold keeps one common node on average, but loses all of them more often
the deeper a tree gets. So the documents that get deep are given further trees, to reach the recall.

Comparisons of signatures only propose groups. Links are then confirmed on the full shingle sets,
inside each proposed group. A group too large for one task is first compared with its first document;
what does not hang together with that is compared within the small nodes it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlink.llm import arrays
from evlink.llm.graph import connected_components

SIGNATURE = 128  # minwise tokens of one byte each
_SEEDS = arrays.mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
BROADCAST_ROWS = 1_000_000  # of a few numbers each
MARGIN = 0.16  # 4.5 standard deviations of the signature's estimate at a similarity of 0.8


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, similarity: float = 0.8, trees: int = 9,
                    node_rows: int = 128, max_depth: int = 6,
                    block_shingles: int = 2_000_000, recall: float = 0.999) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least
    ``similarity``, and group what is linked.

    Returns one row per input row: the id, ``n_shingles`` (size of its set), ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (it is that smallest id).
    Words are runs of characters other than ASCII spaces, compared without regard to A-Z case. A
    text of fewer words than a shingle has its whole sequence as its one shingle. Null, empty and
    blank texts have an empty set and link with nothing. Rows that share an id link as one
    document; a row without id is kept, with a null component.

    ``recall`` is the share of pairs right at ``similarity`` to find, and more of closer ones. All
    documents are in ``trees`` trees. Those for which that is too few at the depth they get to are in as
    many more as the greatest depth takes.
    ``node_rows`` is the size below which nodes are compared exhaustively, ``block_shingles`` how
    much of a proposed group one task confirms.
    """
    percent = round(100 * similarity)
    rows = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    signed = rows.mapInArrow(lambda batches: _signatures(batches, shingle_words),
                             "doc long, n long, k1 long, k2 long, signature binary").checkpoint()
    # Texts with the same set are one node of the graph from here on.
    sets = (signed.where("n > 0 and doc is not null").groupBy("k1", "k2")
            .agg(F.min("doc").alias("rep"), F.first("signature").alias("signature")))
    sets = sets.groupBy(F.col("rep").alias("doc")).agg(F.first("signature").alias("signature")).checkpoint()

    found, nodes = _propose(sets, trees, node_rows, max_depth, similarity, recall)
    confirmed = _confirm(rows, connected_components(found), nodes, signed, shingle_words, percent, block_shingles, node_rows)

    same = (signed.where("n > 0 and doc is not null").groupBy("k1", "k2").agg(F.min("doc").alias("rep"))
            .join(confirmed, F.col("rep") == F.col("node"), "left")
            .select("k1", "k2", F.coalesce("component", "rep").alias("c")))
    out = signed.join(same, ["k1", "k2"], "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("c", "doc"))
    return out.select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"),
                      component.alias("component_id"),
                      F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = arrays.utf8(batch.column(1))
        n, k1, k2 = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        signature = np.zeros((batch.num_rows, SIGNATURE), np.uint8)
        for lo, hi in arrays.slices(starts):
            part = data[starts[lo]:starts[hi]]
            for i, s in enumerate(arrays.shingle_sets(part, starts[lo:hi + 1] - starts[lo], size), lo):
                n[i] = len(s)
                if len(s):
                    k1[i] = s.sum().view(np.int64)
                    k2[i] = arrays.mix(s ^ _SEEDS[0]).sum().view(np.int64)
                    for j in range(0, len(s), 4096):  # bounds the memory of a very long text
                        low = (s[j:j + 4096, None] * _SEEDS).min(axis=0)
                        least = low if j == 0 else np.minimum(least, low)
                    signature[i] = (arrays.mix(least) >> np.uint64(56)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pa.array(k1), pa.array(k2), _binary(signature)],
            ["doc", "n", "k1", "k2", "signature"])


def _binary(rows: np.ndarray) -> pa.Array:
    """A matrix of bytes as a binary column, one value per row."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows),
                                 [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array) -> np.ndarray:
    return arrays.utf8(column)[0].reshape(-1, SIGNATURE)


def trees_needed(depth: int, similarity: float, recall: float) -> int:
    """Trees that together find a pair at ``similarity`` with odds of ``recall``, if its common nodes
    become small at ``depth``. Signatures agree in more or fewer places than the sets by chance,
    and all trees see the same ones, so the odds are averaged over that."""
    places = np.arange(SIGNATURE + 1)
    odds = np.array([comb(SIGNATURE, k) * similarity**k * (1 - similarity)**(SIGNATURE - k) for k in places.tolist()])
    agree, lost = places * (places - 1) / (SIGNATURE * (SIGNATURE - 1)), np.zeros(SIGNATURE + 1)
    further, picks = np.modf(similarity**-2)
    for _ in range(depth):
        pick = 1 - agree + agree * lost
        lost = pick**picks * (1 - further + further * pick)
    trees = 1
    while (odds * lost**trees).sum() > 1 - recall:
        trees += 1
    return trees


def _propose(sets: DataFrame, trees: int, node_rows: int, max_depth: int, similarity: float,
             recall: float) -> tuple[DataFrame, DataFrame]:
    """Edges (a, b) that join the documents whose signatures agree enough within some small node, and
    all documents of a node that is still large at the greatest depth; and both kinds of nodes (node, doc)."""
    if sets.count() <= node_rows:
        nodes = sets.select(F.lit(0).cast("long").alias("node"), "doc")
        return _compare(sets.select(F.lit(0).cast("long").alias("node"), "doc", "signature"), similarity), nodes
    small, whole, edges, reached = [], [], [], []
    wanted = [trees_needed(d, similarity, recall) for d in range(max_depth + 1)]
    trees = max(trees, wanted[1])
    first = sets.select("doc", F.expr(f"sequence(1L, {int(trees)}L)").alias("roots"))
    below = _grow(sets, first, similarity**-2, node_rows, max_depth, small, whole, edges, reached)
    most = wanted[min(len(reached) + 1, max_depth)]
    deep = [docs for d, docs in enumerate(reached, 2) if wanted[d] > trees]
    if deep:
        more = _union(deep).distinct().select("doc", F.expr(f"sequence({int(trees) + 1}L, {most}L)").alias("roots"))
        _grow(below, more, similarity**-2, node_rows, max_depth, small, whole, edges, [])
    nodes = _union(small)
    return _union([_compare(nodes.join(sets, "doc").select("node", "doc", "signature"), similarity), *edges]), _union([nodes, *whole])


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for f in frames[1:]:
        whole = whole.union(f)
    return whole


def _grow(sets: DataFrame, roots: DataFrame, picks: float, node_rows: int, max_depth: int,
          small: list[DataFrame], whole: list[DataFrame], edges: list[DataFrame], reached: list[DataFrame]) -> DataFrame:
    """Grow trees from the ``roots`` of each document. Adds their small nodes to ``small``, nodes that stay
    large to ``whole``, edges that join all documents of those to ``edges``, and the documents that go below
    depth 1, 2, … to ``reached``. Returns the signatures of those below depth 1."""
    level = roots.join(sets, "doc").select(F.explode("roots").alias("node"), "doc", "signature")
    for depth in range(1, max_depth + 1):
        children = _branch(level, picks)
        counts = children.groupBy("node").count().where("count > 1")
        children = children.join(counts, "node").checkpoint()
        small.append(children.where(F.col("count") <= node_rows).select("node", "doc"))
        large = children.where(F.col("count") > node_rows)
        if large.isEmpty():
            break
        if depth == max_depth:
            hubs = large.groupBy("node").agg(F.min("doc").alias("b"))
            edges.append(large.join(hubs, "node").select(F.col("doc").alias("a"), "b"))
            whole.append(large.select("node", "doc"))
            break
        reached.append(large.select("doc").distinct())
        if depth == 1:  # deeper levels need far fewer signatures
            sets = sets.join(reached[0], "doc", "left_semi").checkpoint()
        level = large.select("node", "doc").join(sets, "doc").select("node", "doc", "signature")
    return sets


def _branch(level: DataFrame, picks: float) -> DataFrame:
    """Each row's children: the node draws its positions from its own hash, so all its rows agree."""
    children = []
    for pick in range(int(np.ceil(picks))):
        draw = F.xxhash64("node", F.lit(pick))
        first = F.pmod(draw, F.lit(SIGNATURE))
        other = F.pmod(first + 1 + F.pmod(F.shiftright(draw, 16), F.lit(SIGNATURE - 1)), F.lit(SIGNATURE))
        tokens = [F.substring("signature", (place + 1).cast("int"), F.lit(1)) for place in (first, other)]
        drawn = F.shiftrightunsigned(draw, 40) < (picks - pick) * 2**24
        children.append(F.when(drawn, F.xxhash64("node", first, other, *tokens)))
    return level.select(F.explode(F.array_compact(F.array(*children))).alias("node"), "doc")


def _compare(rows: DataFrame, similarity: float) -> DataFrame:
    """Compare all signatures within each node; returns star edges of what hangs together."""
    return (rows.repartition("node").sortWithinPartitions("node")
            .mapInArrow(lambda b: _agreeing(b, similarity - MARGIN), "a long, b long").distinct())


def _agreeing(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    # Tokens of one byte also agree by chance, once in 256.
    need = int(np.floor(SIGNATURE * (least + (1 - least) / 256)))
    for node, doc, signature in _whole_nodes(batches):
        a, b = [], []
        for lag in range(1, len(node)):
            at = np.flatnonzero(node[lag:] == node[:-lag])
            if not len(at):
                break
            for k in range(0, len(at), 65536):
                i = at[k:k + 65536]
                i = i[np.count_nonzero(signature[i] == signature[i + lag], axis=1) >= need]
                a.append(i)
                b.append(i + lag)
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            root = _roots(len(node), a, b)
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[linked]), pa.array(doc[root[linked]])], ["a", "b"])


def _whole_nodes(batches):
    """Batches of (node, doc, signature) sorted by node, cut so that no node is split."""
    rest = None
    for batch in batches:
        now = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2)))
        if rest is not None:
            now = tuple(np.concatenate(x) for x in zip(rest, now))
        if not len(now[0]):
            continue
        cut = int(np.searchsorted(now[0], now[0][-1]))
        if cut:
            yield tuple(x[:cut] for x in now)
        rest = tuple(x[cut:].copy() for x in now)
    if rest is not None:
        yield rest


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of n items reaches over the pairs (a, b)."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (deeper := root[root]).tolist() != root.tolist():
            root = deeper
    return root


def _confirm(rows: DataFrame, proposed: DataFrame, nodes: DataFrame, signed: DataFrame, size: int, percent: int,
             block_shingles: int, node_rows: int) -> DataFrame:
    """Rows (node, component): the proposed groups split by links between full shingle sets.

    A group too large for one task is dealt into blocks that all hold its first document. What
    a block then links to that document is settled. The others are compared with all documents of
    their group in each node they are in. A large node is dealt into parts for that, and each part with
    open documents meets every part, so no task holds the node and no pair is left out.
    """
    sizes = signed.groupBy("doc").agg(F.max("n").alias("n"))
    members = proposed.join(sizes, F.col("node") == F.col("doc")).select("component", "doc", "n")
    blocks = (members.groupBy("component").agg(F.sum("n").alias("total"))
              .select("component", F.ceil(F.col("total") / block_shingles).cast("int").alias("blocks")))
    members = members.join(blocks, "component").select(
        F.col("component").alias("hub"), "doc", "blocks",
        F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int").alias("block")).checkpoint()

    def texts_of(chosen: DataFrame) -> DataFrame:
        """The texts of the chosen documents; all texts are shuffled only if these are many."""
        return rows.join(F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen, "doc")

    def link(cells: DataFrame) -> DataFrame:
        cells = cells.select("hub", "block", "part", "doc", "text")
        return (cells.repartition("hub", "block", "part").sortWithinPartitions("hub", "block", "part", "doc")
                .mapInArrow(lambda b: _linked(b, size, percent), "hub long, a long, b long"))

    first = F.when((F.col("doc") == F.col("hub")) & (F.col("blocks") > 1),
                   F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = link(texts_of(members).withColumn("block", F.explode(first)).withColumn("part", F.lit(0))).checkpoint()
    if members.where("blocks > 1").isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    settled = connected_components(links.select("a", "b"))
    large = (members.where("blocks > 1").select("hub", "doc").distinct().join(settled, F.col("doc") == F.col("node"), "left")
             .select("hub", "doc", (F.coalesce("component", "doc") != F.col("hub")).alias("alone")))
    cells = nodes.distinct().join(large, "doc")
    open_ = (cells.groupBy("hub", "node").agg(F.count("*").alias("n"), F.max("alone").alias("open")).where("open and n > 1")
             .select("hub", "node", F.ceil(F.col("n") / node_rows).alias("parts")))
    cells = cells.join(open_, ["hub", "node"]).withColumn("own", F.pmod(F.xxhash64("doc"), F.col("parts")))
    seeking = cells.where("alone").groupBy("hub", "node").agg(F.collect_set("own").alias("seeking"))
    every = F.when(F.col("alone"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array().cast("array<bigint>"))
    pairs = F.array_union(F.transform("seeking", lambda part: part * F.col("parts") + F.col("own")),
                          F.transform(every, lambda part: F.col("own") * F.col("parts") + part))
    met = cells.join(seeking, ["hub", "node"]).select("hub", F.col("node").alias("block"), F.explode(pairs).alias("part"), "doc")
    more = link(texts_of(met.checkpoint()))
    return connected_components(links.select("a", "b").union(more.select("a", "b")))


def _linked(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Star edges (a, b) to the smallest document of each linked part of each cell."""
    cell, docs, sets = None, [], []
    for batch in batches:
        data, starts = arrays.utf8(batch.column(4))
        keys = list(zip(*(batch.column(c).to_pylist() for c in range(3))))
        ids, i = batch.column(3).to_pylist(), 0
        for lo, hi in arrays.slices(starts):
            part = data[starts[lo]:starts[hi]]
            for s in arrays.shingle_sets(part, starts[lo:hi + 1] - starts[lo], size):
                if keys[i] != cell:
                    if docs:
                        yield _stars(cell[0], docs, sets, percent)
                    cell, docs, sets = keys[i], [], []
                docs.append(ids[i])
                sets.append(s)
                i += 1
    if docs:
        yield _stars(cell[0], docs, sets, percent)


def _stars(hub: int, docs: list[int], sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """Walk the links breadth first. Each document is compared with those not reached yet, so every
    pair is compared but those already known to hang together."""
    sizes = np.array([len(s) for s in sets])
    distinct, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = ids.reshape(-1)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    left = np.flatnonzero(sizes > 0)
    flat, starts = ids, bounds[:-1][left]
    marked = np.zeros(len(distinct), np.int32)
    root = np.arange(len(docs))
    queue: list[int] = []
    while len(left):
        if queue:
            x = queue.pop()
        else:
            x, left, flat, starts = _without(left, flat, starts, sizes, np.arange(len(left)) == 0)
            x = int(x[0])
            if not len(left):
                break
        own = ids[bounds[x]:bounds[x + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        near = 100 * common >= percent * (sizes[left] + sizes[x] - common)
        if near.any():
            new, left, flat, starts = _without(left, flat, starts, sizes, near)
            root[new] = root[x]
            queue.extend(new.tolist())
    ids_ = np.array(docs, np.int64)
    again = np.flatnonzero(ids_[1:] == ids_[:-1]) + 1  # rows that share an id
    if len(again):
        every = np.arange(len(docs))
        root = _roots(len(docs), np.concatenate([every, again]), np.concatenate([root, again - 1]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(docs), hub, np.int64)), pa.array(ids_), pa.array(ids_[root])], ["hub", "a", "b"])


def _without(left, flat, starts, sizes, taken):
    """Split off the taken documents: (taken, and what remains as left, flat, starts)."""
    keep = ~taken
    flat = flat[np.repeat(keep, sizes[left])]
    remaining = left[keep]
    return left[taken], remaining, flat, np.concatenate([[0], np.cumsum(sizes[remaining])])[:-1]
