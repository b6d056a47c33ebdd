"""Shared beginnings of conversations as a trie, with totals over every branch.

Conversations that start with the same turns share their context when a model reads
them. Each distinct sequence of first turns is a node; its parent is the sequence
without the last turn, and the root has no turn. Per node the result tells how many
conversations start with it and, over the whole branch below it, how many endings
there are and how much text need not be read again.

**Totals by centroids.** A branch can hold most of all turns and a chain can be as
long as the longest conversation, so totals are not passed up level by level. Instead
the trie is cut apart: a part's *centroid* is the lowest node that has at least half
of the part's turns at or below it. What lies there is summed once and added to
the nodes on the way from the centroid to the part's top; then the branches below the centroid
and the rest above it are parts of their own, each of at most half the size.
Large parts are cut by joins; parts of up to ``PART_TURNS`` turns are cut inside a
task, in the same way. The number of joins grows with the logarithm of the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.llm.corpus import stored

#: Parts of the trie that pass no more turns than this are finished inside one task.
PART_TURNS = 2_000
#: Ids of conversations that are written into one string before a node's digest is taken.
ID_BLOCK = 4096
ROOT = "root"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, chars, left) for the root and every turn of each conversation.

    ``node`` names the sequence of turns up to here by 128 bits of hashes, one for each place, role and
    text, combined by exclusive or. ``left`` is 1 where the conversation ends and grows by one per turn towards the root.
    """
    place = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = said.withColumn("depth", F.row_number().over(place).cast("long")).select(
        "*", F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64("text", "role", "depth").alias("b"))
    node = F.concat(F.hex(F.bit_xor("a").over(so_far)), F.lit("-"), F.hex(F.bit_xor("b").over(so_far)))
    below = hashed.select("*", node.alias("node")).select(
        "conv_id", "depth", "node",
        F.coalesce(F.lag("node").over(place), F.lit(ROOT)).alias("parent"),
        F.char_length("text").cast("long").alias("chars"),
        (F.count("*").over(Window.partitionBy("conv_id")) - F.col("depth") + 1).alias("left"),
    )
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id"))
    lengths = below.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    tops = ids.distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("chars"), (F.coalesce("turns", F.lit(0)) + 1).alias("left"))
    return below.union(tops)


def cut_large_parts(parts: DataFrame, paths: DataFrame, part_turns: int) -> DataFrame | None:
    """``parts`` after every part of over ``part_turns`` turns is cut at its centroid; None if there is none."""
    large = parts.groupBy("part").agg(F.max("turns").alias("all")).where(F.col("all") > part_turns)
    centroid = stored(
        parts.join(large, "part").where("2 * turns >= all").groupBy("part")
        .agg(F.min_by(F.struct(F.col("node").alias("c_node"), F.col("conv_id").alias("c_conv"), F.col("depth").alias("c_depth"),
                               F.col("turns").alias("c_turns")), "turns").alias("c"))
        .select("part", "c.*"), "trie-centroids")
    if centroid.isEmpty():
        return None
    # A node lies below the centroid if the path of one of its conversations passes it; the next node there tops its new part.
    step = paths.select(F.col("conv_id").alias("p_conv"), F.col("depth").alias("p_depth"), F.col("node").alias("branch"), F.col("parent").alias("p_parent"))
    near = parts.join(centroid, "part", "left")
    placed = stored(near.join(
        step, (near.conv_id == step.p_conv) & (near.c_depth + 1 == step.p_depth) & (near.c_node == step.p_parent) & (near.depth > near.c_depth), "left",
    ).drop("p_conv", "p_depth", "p_parent"), "trie-placed")
    summed = placed.where("branch is not null or node = c_node").groupBy("part").agg(
        F.sum("leaves").alias("c_leaves"), F.sum("saved").alias("c_saved"))
    way_up = centroid.join(paths, (paths.conv_id == centroid.c_conv) & (paths.depth < centroid.c_depth)).select(
        "part", "node", F.lit(True).alias("above"))
    centre, above = F.col("node") == F.col("c_node"), F.col("above")
    return stored(placed.join(summed, "part", "left").join(way_up, ["part", "node"], "left").select(
        F.when(centre, F.col("node")).otherwise(F.coalesce("branch", "part")).alias("part"),
        "node", "parent", "conv_id", "depth",
        F.when(centre, 0).when(above, F.col("turns") - F.col("c_turns")).otherwise(F.col("turns")).alias("turns"),
        "leaves", "saved",
        *[F.when(centre, F.col(f"more_{x}") + F.col(f"c_{x}") - F.col(x)).when(above, F.col(f"more_{x}") + F.col(f"c_{x}"))
          .otherwise(F.col(f"more_{x}")).alias(f"more_{x}") for x in ("leaves", "saved")],
    ), "trie-parts")


def add_up(parents: list[int | None], turns: list[int], own: list[tuple]) -> list[list[int]]:
    """Sums of ``own`` over the branch of each node of one part, cut at centroids until single nodes are left.

    ``parents`` holds the place of each node's parent, None for the part's top; ``turns`` the turns at or below a node.
    """
    turns, totals = list(turns), [[0] * len(own[0]) for _ in own]
    children: list[set[int]] = [set() for _ in own]
    for at, parent in enumerate(parents):
        if parent is not None:
            children[parent].add(at)
    tops = [at for at, parent in enumerate(parents) if parent is None]
    while tops:
        top = centre = tops.pop()
        way = []
        while (heavy := next((c for c in children[centre] if 2 * turns[c] >= turns[top]), None)) is not None:
            way.append(centre)
            centre = heavy
        branch = [centre]
        for at in branch:
            branch.extend(children[at])
        for k, value in enumerate(map(sum, zip(*(own[at] for at in branch)))):
            for at in (centre, *way):
                totals[at][k] += value
        for at in way:
            turns[at] -= turns[centre]
        tops.extend(children[centre])
        if way:
            children[way[-1]].remove(centre)
            tops.append(top)
    return totals


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, n_leaves, saved_tokens) of parts whose rows are adjacent."""
    names = ("part", "node", "parent", "turns", "leaves", "saved", "more_leaves", "more_saved")

    def totals() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in names)))
        for _, part in groupby(rows, key=lambda r: r[0]):
            part = list(part)
            at = {row[1]: i for i, row in enumerate(part)}
            sums = add_up([at.get(row[2]) for row in part], [row[3] for row in part], [row[4:6] for row in part])
            for row, (leaves, saved) in zip(part, sums):
                yield row[1], leaves + row[6], saved + row[7]

    yield from _batches(totals(), ("node", "n_leaves", "saved_tokens"))


def _batches(rows: Iterable[tuple], names: tuple) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while block := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*block)], names=list(names))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) of rows (node, ids) that are adjacent and in order; a node's ids are never held at once."""

    def digests() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()))
        for node, blocks in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(blocks):
                digest.update((f",{ids}" if i else ids).encode())
            yield node, digest.hexdigest()

    yield from _batches(digests(), ("node", "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then by role and text; a repeated row is a turn of its own, and a null role or text is empty.
    ``conversations`` (conv_id) adds conversations that may have no turn: they belong to the root only. Rows without a
    ``conv_id`` belong to no conversation and are passed over; without any conversation the result is empty.

    Columns: ``conv_id`` (smallest conversation that starts so; with ``depth``, the number of turns, it names the node),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the branch), ``saved_tokens``
    (characters in the branch's turns that were read before in another conversation), ``ends_sha256`` (digest of the
    comma-joined ids of the conversations that end here, in numeric order).
    """
    paths = stored(conversation_paths(turns, conversations), "trie-paths")
    found = stored(paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("parent").alias("parent"),
        F.max("chars").alias("chars"), F.sum("left").alias("turns")), "trie-found")
    children = found.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(found.join(children, "node", "left").na.fill(0, ["n_children"]).withColumn("part", F.lit(ROOT)), "trie-nodes")

    parts = nodes.select(
        "part", "node", "parent", "conv_id", "depth", "turns",
        (F.col("n_children") == 0).cast("long").alias("leaves"), (F.col("chars") * (F.col("n_convs") - 1)).alias("saved"),
        F.lit(0).cast("long").alias("more_leaves"), F.lit(0).cast("long").alias("more_saved"))
    while (cut := cut_large_parts(parts, paths, part_turns)) is not None:
        parts = cut
    totals = parts.repartition("part").sortWithinPartitions("part").mapInArrow(_finish, "node string, n_leaves long, saved_tokens long")

    blocks = paths.where(F.col("left") == 1).groupBy("node", F.expr(f"conv_id div {ID_BLOCK}").alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition("node").sortWithinPartitions("node", "block").mapInArrow(_digests, "node string, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
