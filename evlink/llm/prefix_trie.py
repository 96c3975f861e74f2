"""The trie of all conversations' prefixes, and what sharing them saves.

Every distinct sequence of first turns is a node. The trie is built by halving, as in a van Emde Boas
layout: sequences are cut at half their depth, and equal upper halves get one name. The upper trie and
the forests below it are named the same way, all at once, until single turns are left, so a sequence
of n turns takes log n steps. Totals are then grafted the other way: each cut adds what lies below it
to the nodes above.

Blocks of turns are halved inside the tasks. Sequences longer than a block are sequences of blocks,
which are named and added up by the same functions. So no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlink.llm.arrays import mix
from evlink.llm.hot_keys import join_groups

BLOCK_BITS = 12
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def number_turns(turns: DataFrame) -> DataFrame:
    """Rows (conv, pos, role, text): the turns of each conversation, counted from 0 in order of their
    ``turn``, then role and text; a missing ``turn`` comes first. Null roles and texts are empty,
    repeated rows are repeated turns, and rows without ``conv_id`` are left out."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.shiftright(F.col("turn").cast("long"), 10), F.lit(-(1 << 62))).alias("part"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("conv", "part").agg(F.count("*").alias("n"))
             .select("conv", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("conv", "part").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.join(parts, ["conv", "part"]).select(
        "conv", (F.col("before") + F.row_number().over(within) - 1).alias("pos"), "role", "text")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block_bits: int = BLOCK_BITS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has conv_id, turn, role and text, read as ``number_turns`` says. ``ids`` (conv_id) names
    further conversations, which have no turn. Members of a node are the conversations that start
    with its sequence. Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, null
    for the root; ``n_convs``, ``n_children``; ``n_leaves``, nodes without children in its subtree,
    itself included; ``saved_tokens``, summed over that subtree, the characters of each node's last text
    times its members but one; and ``ends_sha256``, a hash of the ids of the members that end here, in
    ascending order and joined by commas. Without any conversation there is no row.
    """
    content = F.concat_ws("", F.char_length("role").cast("string"), F.lit(":"), "role", "text")
    numbered = number_turns(turns).select("conv", "pos", F.unhex(F.md5(content)).alias("name"),
                                          F.char_length("text").cast("long").alias("chars"))
    named = name_prefixes(numbered, block_bits).select("conv", (F.col("pos") + 1).alias("depth"), "name", "above", "chars")
    everyone = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"))
    if ids is not None:
        everyone = everyone.union(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = everyone.distinct().select("conv", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name"),
                                       F.lit(None).cast("binary").alias("above"), F.lit(0).cast("long").alias("chars"))
    rows = named.union(roots).checkpoint()

    last = rows.groupBy("conv").agg(F.max_by("name", "depth").alias("name"))
    ends = _hash_ids(last).checkpoint()
    nodes = (rows.groupBy("name", "depth")
             .agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.first("above").alias("above"))
             .join(ends, "name", "left").checkpoint())
    values = nodes.select("conv", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                          F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("leaves"))
    totals = (totals_below(rows.select("conv", "depth", "name"), values, block_bits)
              .groupBy("name").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))

    children = nodes.where("above is not null").groupBy(F.col("above").alias("name")).agg(F.count("*").alias("n_children"))
    parents = children.join(nodes.select("name", F.col("conv").alias("parent")), "name").select(F.hex("name").alias("up"), "n_children", "parent").checkpoint()
    below = join_groups(nodes.where("above is not null").select("name", F.hex("above").alias("up")), parents, "up", "n_children", F.xxhash64("name"))
    children = parents.select(F.unhex("up").alias("name"), "n_children")
    return (nodes.join(totals, "name").join(children, "name", "left").join(below.select("name", "parent"), "name", "left")
            .select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def name_prefixes(rows: DataFrame, block_bits: int) -> DataFrame:
    """Give each row (conv, pos, name, …) the name of the whole sequence up to it, from names of its
    single items, and in ``above`` that of the sequence before it (empty at the start)."""
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    block = F.shiftright("pos", block_bits)
    local = (rows.repartition("conv", block).sortWithinPartitions("conv", "pos")
             .mapInArrow(lambda b: _name_blocks(b, block_bits), f"{kinds}, above binary").checkpoint())
    full = local.where(F.col("pos").bitwiseAND((1 << block_bits) - 1) == (1 << block_bits) - 1)
    if full.isEmpty():
        return local.withColumn("above", F.coalesce("above", F.lit(b"")))
    upper = name_prefixes(full.select("conv", F.shiftright("pos", block_bits).alias("pos"), "name", F.col("name").alias("last")), block_bits)

    def after(before: str, name: str) -> Column:
        """The name of ``name``'s sequence after whole blocks; where there are none, it is ``name``."""
        start = F.coalesce(before, F.lit(b""))
        return F.when(start == F.lit(b""), F.col(name)).otherwise(F.unhex(F.md5(F.concat(start, name))))

    upper = upper.select("conv", (F.col("pos") + 1).alias("_block"), F.col("name").alias("_before"), after("above", "last").alias("_last"))
    joined = local.withColumn("_block", block).join(upper, ["conv", "_block"], "left")
    return joined.select(*[after("_before", c).alias(c) if c == "name" else c for c in rows.columns],
                         F.coalesce(after("_before", "above"), "_last", F.lit(b"")).alias("above"))


def totals_below(rows: DataFrame, values: DataFrame, block_bits: int) -> DataFrame:
    """Rows (name, saved, leaves) that add up, per name, to the totals of the node's subtree.

    ``rows`` (conv, depth, name) are all paths. Each node's values are stated once, in ``values``, at
    (conv, depth) of its smallest member. What a path holds from a depth on belongs to the
    subtree of its node there, and over all members each node of the subtree is counted once.
    """
    block = F.shiftright("depth", block_bits)
    rows = rows.join(values, ["conv", "depth"], "left").select(
        "conv", "depth", "name", F.coalesce("saved", F.lit(0)).alias("saved"), F.coalesce("leaves", F.lit(0)).alias("leaves"))
    # Only after the join, which may deal out the rows of a block by their depth.
    local = (rows.repartition("conv", block).sortWithinPartitions("conv", "depth")
             .mapInArrow(lambda b: _graft_blocks(b, block_bits), "conv long, depth long, name binary, saved long, leaves long"))
    local = local.checkpoint()
    first = local.where(F.col("depth").bitwiseAND((1 << block_bits) - 1) == 0)
    if first.where(F.col("depth") > 0).isEmpty():
        return local.select("name", "saved", "leaves")
    firsts = first.select("conv", F.shiftright("depth", block_bits).alias("depth"), "saved", "leaves")
    path = firsts.select("conv", "depth", F.encode(F.concat_ws(",", "conv", "depth"), "UTF-8").alias("name"))
    upper = totals_below(path, firsts, block_bits)
    upper = upper.select(F.split(upper.name.cast("string"), ",").alias("at"), F.col("saved").alias("_saved"), F.col("leaves").alias("_leaves"))
    upper = upper.select(F.col("at")[0].cast("long").alias("conv"), (F.col("at")[1].cast("long") - 1).alias("_block"), "_saved", "_leaves")
    return local.withColumn("_block", block).join(upper, ["conv", "_block"], "left").select(
        "name", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("saved", "leaves")])


def _whole_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The rows (conv, place, …) as tables that split no block of a conversation, with each row's place
    in its block and the rows that follow it there."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        conv, at = (table.column(i).to_numpy() for i in (0, 1))
        new = np.flatnonzero((conv[1:] != conv[:-1]) | (at[1:] >> bits != at[:-1] >> bits)) + 1
        if len(new):
            yield _placed(table.slice(0, new[-1]), bits, new[:-1])
            rest = table.slice(new[-1])
        elif len(table):
            rest = table
    if rest is not None:
        yield _placed(rest, bits, np.zeros(0, np.int64))


def _placed(table: pa.Table, bits: int, new: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    at = table.column(1).to_numpy() & ((1 << bits) - 1)
    ends = np.append(new, len(table))
    return table, at, np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(table)) - 1


def _name_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for table, at, _ in _whole_blocks(batches, bits):
        i = table.schema.get_field_index("name")
        name = np.frombuffer(b"".join(table.column(i).to_pylist()), np.uint64).reshape(-1, 2).copy()
        for k in range(int(at.max()).bit_length()):
            low = np.flatnonzero(at >> k & 1)  # the lower halves; each takes the name of the upper half
            name[low] = _pair(name[low - (at[low] & ((1 << k) - 1)) - 1], name[low])
        data = name.tobytes()
        names = [data[j:j + 16] for j in range(0, len(data), 16)]
        above = [None if first else n for first, n in zip((at == 0).tolist(), [None, *names])]
        table = table.set_column(i, "name", pa.array(names, pa.binary())).append_column("above", pa.array(above, pa.binary()))
        yield from table.combine_chunks().to_batches()


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """128-bit names of sequences a + b, from the names of both."""
    return np.stack([mix(a[:, 0] * _ODD[0] + mix(b[:, 0] * _ODD[1] + a[:, 1])),
                     mix(a[:, 1] * _ODD[2] + mix(b[:, 1] * _ODD[3] + b[:, 0]))], axis=1)


def _graft_blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for table, at, following in _whole_blocks(batches, bits):
        totals = np.stack([table.column(c).to_numpy() for c in ("saved", "leaves")], axis=1)
        for k in range(int(at.max()).bit_length()):
            cut = (1 << k) - (at & ((1 << k) - 1))  # distance to the lower half
            high = np.flatnonzero((at >> k & 1 == 0) & (cut <= following))
            totals[high] += totals[high + cut[high]]
        for i, c in enumerate(("saved", "leaves")):
            table = table.set_column(table.schema.get_field_index(c), c, pa.array(totals[:, i]))
        yield from table.combine_chunks().to_batches()


def _hash_ids(last: DataFrame) -> DataFrame:
    """Per name, the number and the hash of its ids. Ids are joined to short lists first and hashed
    list by list, so that no group is held in memory."""
    lists = (last.groupBy("name", F.shiftright("conv", 12).alias("part"))
             .agg(F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, count, digest, done = None, 0, None, []
        for batch in batches:
            for name, n, ids in zip(*(batch.column(c).to_pylist() for c in ("name", "n", "ids"))):
                if name != now:
                    if now is not None:
                        done.append((now, count, digest.hexdigest()))
                    now, count, digest = name, 0, hashlib.sha256()
                digest.update((("," if count else "") + ids).encode())
                count += n
            if done:
                yield _hashes(done)
                done = []
        if now is not None:
            yield _hashes([(now, count, digest.hexdigest())])

    return lists.repartition("name").sortWithinPartitions("name", "part").mapInArrow(work, "name binary, n_ends long, ends_sha256 string")


def _hashes(done: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], ["name", "n_ends", "ends_sha256"])
