"""Removal of long passages that occur more than once in a corpus.

Two equal passages of ``length`` bytes hold the same rarest-hashed gram, their anchor, at the same
place. So text is dealt out by anchor: only stretches whose anchor occurs twice can repeat, and all
stretches that could match meet in one shard. Equal stretches travel once, with their count. Each
shard is then suffix-sorted in external memory (see ``suffixes``), and neighbours that share
``length`` bytes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evlink.llm import arrays
from evlink.llm.suffixes import sorted_suffixes

GRAM = 32
_BYTES = arrays.mix(np.arange(1, 257, dtype=np.uint64))
_STEPS = arrays.mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)
_SLICE = 1 << 17


def without_repeats(documents: DataFrame, length: int = 200, carry: list[str] | None = None,
                    as_text: bool = False, shard_bytes: int = 2_000_000, part_bytes: int = 1 << 20,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes (64 to 255) that also starts
    anywhere else, in the same text or another. Strings are judged on the input, may overlap and
    never cross texts.

    Returns one row per document: the id, ``n_bytes`` (UTF-8), ``spans`` (start and end of each
    maximal removed run, in order) and ``kept`` (the remaining bytes). A null text is empty. Of
    repeated rows, each counts as a document, so their texts go if they are long enough.

    ``carry`` names further columns to return, in a struct ``row``. With ``as_text``, ``kept`` is a
    string, without the rest of any character that a removed run cuts. A shard holds about
    ``shard_bytes``, or one anchor's stretches if these are longer; texts longer than ``part_bytes``
    are cut into stretches part by part.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"),
                            F.xxhash64(F.col(id_column), text).alias("key"),
                            F.struct(*([F.col(c) for c in carry or []] or [F.lit(0).alias("none")])).alias("row"))
    at = "anchor long, stretch long, key long, start long, n int"
    long_rows = rows.where(F.octet_length("text") >= length).select("key", "text")
    stretches = long_rows.mapInArrow(lambda b: _stretches(b, length, part_bytes), at)
    shared = stretches.groupBy("anchor").count().where("count > 1").select("anchor")
    stretches = stretches.join(shared, "anchor", "left_semi").checkpoint()

    distinct = stretches.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("one"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"))
    distinct = distinct.join(variants, "anchor").checkpoint()
    # Where all stretches of an anchor are equal, each is its own and only class of suffixes.
    plain = distinct.where("variants = 1").select(
        "anchor", "stretch", F.lit(0).alias("a"), F.col("one.n").alias("b"))
    wanted = distinct.where("variants > 1").groupBy(F.col("one.key").alias("key")).agg(
        F.collect_list(F.struct("anchor", "stretch", "copies", "one.start", "one.n")).alias("wanted"))
    # All columns of the rows go on from this join, as from the last one, so Spark shuffles the texts once for both.
    sorted_ = (rows.join(wanted, "key").select(*rows.columns, "wanted")
               .mapInArrow(lambda b: _wanted(b, length), "anchor long, stretch long, copies long, n int, text binary")
               .repartition("anchor").dropDuplicates(["anchor", "stretch"]).sortWithinPartitions("anchor", "stretch")
               .mapInArrow(lambda b: _repeats(b, length, shard_bytes), "anchor long, stretch long, a int, b int"))
    found = plain.union(sorted_)
    spans = (stretches.join(found, ["anchor", "stretch"]).groupBy("key")
             .agg(F.collect_list(F.struct((F.col("start") + F.col("a")).alias("a"),
                                          (F.col("start") + F.col("b") + length - 1).alias("b"))).alias("found")))
    out = StructType.fromDDL("id long, n_bytes long, spans array<struct<start: long, end: long>>, kept "
                             + ("string" if as_text else "binary"))
    out = out.add("row", rows.schema["row"].dataType)
    return (rows.join(spans, "key", "left").select(F.col("id").cast("long"), F.encode("text", "UTF-8").alias("text"),
                                                   F.col("found.a").alias("a"), F.col("found.b").alias("b"), "row")
            .mapInArrow(lambda b: _cut(b, as_text), out).withColumnRenamed("id", id_column)
            .drop(*[] if carry else ["row"]))


def _stretches(batches: Iterator[pa.RecordBatch], length: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cut each text into runs of window starts that share one anchor, the leftmost occurrence of
    the window's least gram."""
    span = length - GRAM + 1
    for batch in batches:
        keys = batch.column(0).to_numpy()
        data, starts = arrays.utf8(batch.column(1))
        for lo, hi in arrays.slices(starts, min(most, _SLICE)):
            for first in range(starts[lo], starts[hi] - length + 1, most):
                part = data[first:min(starts[hi], first + most + length - 1)]
                bits = np.uint64(len(part).bit_length())
                grams, reach = _BYTES[part], 1
                for step in _STEPS:
                    grams = grams[:-reach] * step + grams[reach:]
                    reach *= 2
                    if reach == GRAM:
                        break
                grams = arrays.mix(grams)
                least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
                reach = 1
                while 2 * reach <= span:
                    least = np.minimum(least[:-reach], least[reach:])
                    reach *= 2
                if span > reach:
                    least = np.minimum(least[:reach - span], least[span - reach:])
                window = np.arange(len(least))
                text = np.repeat(np.arange(lo, hi), np.diff(np.minimum(np.maximum(starts[lo:hi + 1] - first, 0), len(least))))
                whole = window + length <= starts[text + 1] - first
                new = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])]
                edge = np.flatnonzero(new)
                stop = np.append(edge[1:], len(least))
                edge, stop = edge[whole[edge]], stop[whole[edge]]
                anchor = grams[(least[edge] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)),
                     pa.array(arrays.run_hashes(part, edge, stop + length - 1).view(np.int64)),
                     pa.array(keys[text[edge]]), pa.array(edge + first - starts[text[edge]]),
                     pa.array((stop - edge).astype(np.int32))], ["anchor", "stretch", "key", "start", "n"])


def _wanted(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each wanted stretch."""
    for batch in batches:
        data, starts = arrays.utf8(batch.column("text"))
        lists = batch.column("wanted")
        found, of = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        begin = starts[of] + found.field("start").to_numpy()
        end = begin + found.field("n").to_numpy() + length - 1
        data = memoryview(data)
        for lo, hi in arrays.slices(np.r_[0, np.cumsum(end - begin)]):
            text = pa.array([bytes(data[a:b]) for a, b in zip(begin[lo:hi].tolist(), end[lo:hi].tolist())], pa.binary())
            part = found.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays([*[part.field(c) for c in ("anchor", "stretch", "copies", "n")], text],
                                             ["anchor", "stretch", "copies", "n", "text"])


def _repeats(batches: Iterator[pa.RecordBatch], length: int, most: int) -> Iterator[pa.RecordBatch]:
    """Sort shards of whole anchors; returns runs [a, b) of the repeated starts of each stretch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            anchors = batch.column(0).to_numpy()
            size = np.cumsum(batch.column(3).to_numpy() + length)
            room = most - sum(b.column(4).nbytes for b in held)
            cut = int(np.searchsorted(size, room)) if room > 0 else 0
            last = held[-1].column(0)[-1].as_py() if held and not cut else anchors[max(cut - 1, 0)]
            cut = max(cut, int(np.searchsorted(anchors, last, "right")))
            held.append(batch.slice(0, cut))
            batch = batch.slice(cut)
            if batch.num_rows:
                yield _sort_shard(held, length)
                held = []
    if held:
        yield _sort_shard(held, length)


def _sort_shard(held: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    shard = pa.Table.from_batches(held).combine_chunks()
    data, starts = arrays.utf8(shard.column(4))
    n, copies = shard.column(3).to_numpy().astype(np.int64), shard.column(2).to_numpy()
    places = starts[:-1] + np.arange(len(n))  # one separator after each stretch
    text = np.ones(len(data) + len(n) + 1, np.uint16)
    text[np.arange(len(data)) + np.repeat(np.arange(len(n)), np.diff(starts))] = data.astype(np.uint16) + 2
    text[-1] = 0
    again, before = np.zeros(len(text), bool), 0
    for at, common in sorted_suffixes(text, length):
        same = np.flatnonzero(common >= length)
        again[at[same]] = True
        again[np.r_[before, at][same]] = True
        before = at[-1]
    # Starts of whole windows only, and all of those in a stretch that occurs more than once.
    change = np.zeros(len(text) + 1, np.int64)
    change[places] += 1
    np.add.at(change, places + n, -1)
    valid = np.cumsum(change)[:-1] > 0
    change[:] = 0
    often = copies > 1
    change[places[often]] += 1
    np.add.at(change, places[often] + n[often], -1)
    again = valid & (again | (np.cumsum(change)[:-1] > 0))
    edges = np.flatnonzero(np.diff(np.r_[False, again, False]))
    a, b = edges[0::2], edges[1::2]
    of = np.searchsorted(places, a, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(shard.column(0).to_numpy()[of]), pa.array(shard.column(1).to_numpy()[of]),
         pa.array((a - places[of]).astype(np.int32)), pa.array((b - places[of]).astype(np.int32))],
        ["anchor", "stretch", "a", "b"])


def _cut(batches: Iterator[pa.RecordBatch], as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, spans, kept = [], [], []
        for text, a, b in zip(batch.column(1), batch.column(2), batch.column(3)):
            text, merged = text.as_buffer(), []
            if a.is_valid:
                for x, y in sorted(zip(a.values.to_pylist(), b.values.to_pylist())):
                    if merged and x <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], y)
                    else:
                        merged.append({"start": x, "end": y})
            edges = [0, *(e for s in merged for e in (s["start"], s["end"])), text.size]
            text = memoryview(text)
            size.append(len(text))
            spans.append(merged)
            kept.append(b"".join(text[x:y] for x, y in zip(edges[0::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary()),
             batch.column(4)], ["id", "n_bytes", "spans", "kept", "row"])
