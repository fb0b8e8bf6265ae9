"""The prefix trie of a table of conversations: which first turns they share, and what sharing them saves.

A conversation's path is the list of its turns' hashes.  The different paths are sorted and cut into
shards by range.  Two neighbouring shards share only the nodes on what the last path of one and the
first path of the next have in common.  These nodes are the skeleton: a few per shard, built from the
splitter paths and broadcast.  Every other node lies in one shard, which finishes it
alone.  For the skeleton each shard sends partial aggregates, which are summed.

Equal conversations are one path with a count, so copies cost nothing, and a first turn that
many conversations share is a skeleton node that many shards work on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, path_id string"
)
NODE_COLUMNS = [field.split()[0] for field in NODE_SCHEMA.split(", ")]
PARTIAL_SCHEMA = "node long, conv_id long, size long, n_convs long, n_children long, n_leaves long, saved_tokens long, path_id string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (two hashes a turn), ``sizes`` (UTF-8 bytes of each text) and ``path_id``.

    Texts are hashed before they are grouped, so a conversation takes 24 bytes a turn however long its texts are.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    keyed = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select(conv_id), allowMissingColumns=True)
    whole = keyed.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = whole.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"),
    )
    return paths.withColumn("path_id", F.concat_ws("-", F.hex(F.xxhash64("path")), F.hex(F.xxhash64(F.lit(1), "path"))))


def shard_trie(rows: pa.Table) -> dict[str, np.ndarray]:
    """The trie of sorted different paths, as arrays with one entry a node, numbered in preorder from the root (0).

    ``end`` is the number after a node's last descendant, ``size`` the bytes of its last text, ``conv_id`` its smallest member
    and ``path_id`` that of the conversations that end there, if any.
    """
    paths, sizes = rows["path"].combine_chunks(), rows["sizes"].combine_chunks()
    turns = paths.flatten().to_numpy().reshape(-1, 2)
    lengths = sizes.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    path = np.repeat(np.arange(len(lengths)), lengths)
    level = np.arange(len(turns)) - starts[path]

    # A path leaves the one before it at the first turn that differs; from there on its nodes are new.
    before = np.maximum(path - 1, 0)
    same = (path > 0) & (level < lengths[before])
    same[same] = (turns[same] == turns[(starts[before] + level)[same]]).all(axis=1)
    differing = np.concatenate([[0], np.cumsum(~same)])
    new = differing[1:] > differing[starts[path]]
    made = np.concatenate([[0], np.cumsum(new)])

    # Any other turn is on the newest node of its level.
    by_level = np.argsort(level, kind="stable")
    newest = np.maximum.accumulate(np.where(new[by_level], np.arange(len(turns)), 0))
    node = np.zeros(len(turns), dtype=np.int64)
    node[by_level] = made[1:][by_level][newest]

    places = np.flatnonzero(new)
    count = len(places) + 1
    members, ids = rows["n_convs"].to_numpy(), rows["conv_id"].to_numpy()
    convs = np.bincount(node, members[path], count).astype(np.int64)
    smallest = np.full(count, ids.min())
    smallest[1:] = np.iinfo(np.int64).max
    np.minimum.at(smallest, node, ids[path])
    last_path = np.full(count, len(lengths) - 1)
    last_path[node] = path
    convs[0] = members.sum()
    final = np.zeros(len(lengths), dtype=np.int64)
    final[lengths > 0] = node[(starts + lengths - 1)[lengths > 0]]
    path_id = np.full(count, None, dtype=object)
    path_id[final] = rows["path_id"].to_pylist()
    return {
        "depth": np.concatenate([[0], level[places] + 1]),
        "parent": np.concatenate([[-1], np.where(level[places] > 0, node[places - 1], 0)]).astype(np.int64),
        "size": np.concatenate([[0], sizes.flatten().to_numpy()[places]]),
        "end": made[starts + lengths][last_path] + 1,
        "n_convs": convs,
        "conv_id": smallest,
        "path_id": path_id,
        "last": np.concatenate([[0], node[starts[-1] :]]),  # the nodes of the last path
    }


def finish(trie: dict[str, np.ndarray], in_skeleton: np.ndarray) -> None:
    """Adds children, leaves and saved tokens of every node, without what skeleton nodes themselves add to them."""
    own = ~in_skeleton
    trie["n_children"] = np.bincount(trie["parent"][1:][own[1:]], minlength=len(own))
    leaf = own & (trie["end"] == np.arange(len(own)) + 1)
    saved = np.where(own, (trie["n_convs"] - 1) * trie["size"], 0)
    for name, values in (("n_leaves", leaf), ("saved_tokens", saved)):
        upto = np.concatenate([[0], np.cumsum(values)])
        trie[name] = upto[trie["end"]] - upto[:-1]


def shared_turns(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two paths have in common from the first on."""
    size = min(len(a), len(b))
    differs = np.flatnonzero(np.asarray(a[:size]) != np.asarray(b[:size]))
    return int(differs[0] if len(differs) else size) // 2


def skeleton_trie(splitters: pd.DataFrame) -> tuple[list[int], dict[int, tuple[list[int], list[int]]]]:
    """The nodes that neighbouring shards share, from each shard's ``first`` and ``last`` path in order.

    Returns each node's parent (the root is 0, parents come first) and, for each shard, its skeleton
    nodes by depth: those on its first path and those on its last.
    """
    parents: list[int] = []
    shards: dict[int, tuple[list[int], list[int]]] = {}
    left: list[int] = []
    rows = list(splitters.itertuples())
    for row, after in zip(rows, [*rows[1:], None], strict=True):
        right: list[int] = []
        if after is not None:
            shared = shared_turns(row.last, after.first) + 1
            right = left[: min(shared, shared_turns(row.first, row.last) + 1)]
            while len(right) < shared:
                parents.append(right[-1] if right else -1)
                right = [*right, len(parents) - 1]
        shards[row.shard] = left, right
        left = right
    return parents, shards


def complete_skeleton(partial: pd.DataFrame, parents: list[int]) -> pd.DataFrame:
    """The skeleton's nodes: their summed partial aggregates (one row a node), and what the nodes below add to them."""
    nodes = partial.set_index("node").sort_index()
    children = nodes["n_children"].to_numpy(np.int64) + np.bincount(np.array(parents[1:], dtype=np.int64), minlength=len(parents))
    leaves = (children == 0).astype(np.int64)
    saved = ((nodes["n_convs"] - 1) * nodes["size"]).to_numpy(np.int64)
    depth = np.zeros(len(parents), dtype=np.int64)
    for node in range(1, len(parents)):
        depth[node] = depth[parents[node]] + 1
    for node in range(len(parents) - 1, 0, -1):
        leaves[parents[node]] += leaves[node]
        saved[parents[node]] += saved[node]
    above = nodes["conv_id"].to_numpy()[parents]
    return nodes.assign(
        depth=depth, n_children=children, n_leaves=nodes["n_leaves"] + leaves, saved_tokens=nodes["saved_tokens"] + saved,
        parent_conv_id=pd.array(np.where(np.array(parents) < 0, None, above), dtype="Int64"),
    )


def trie_nodes(paths: DataFrame, shard_turns: int = 250_000) -> DataFrame:
    """The trie's nodes, from the rows of ``conversation_paths`` (which are read twice).

    ``shard_turns`` bounds a task's memory, at about 200 bytes a turn.  A shard holds more only if a single
    conversation does.  The first and last path of each shard go through the driver.
    """
    spark = paths.sparkSession
    checkpoint_dir(spark)
    turns = paths.agg(F.sum(F.size("sizes"))).first()[0]
    if turns is None:
        return spark.createDataFrame([], NODE_SCHEMA)
    different = paths.groupBy("path_id").agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")
    )
    sorted_paths = different.repartitionByRange(turns // shard_turns + 1, "path").sortWithinPartitions("path")
    sharded = sorted_paths.withColumn("shard", F.spark_partition_id()).checkpoint()
    splitters = sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).toPandas().sort_values("shard")
    parents, shards = skeleton_trie(splitters)

    def local_trie(batches: Iterable[pa.RecordBatch]) -> tuple[dict[str, np.ndarray], np.ndarray] | None:
        """A shard's trie, and for each node its number in the skeleton or -1."""
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return None
        table = pa.Table.from_batches(rows)
        trie = shard_trie(table)
        left, right = shards[table["shard"][0].as_py()]
        skeleton = np.full(len(trie["depth"]), -1)
        skeleton[: len(left)] = left  # the nodes of the first path come first
        skeleton[trie["last"][: len(right)]] = right
        finish(trie, skeleton >= 0)
        return trie, skeleton

    def partial_aggregates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = local_trie(batches)
        if found:
            trie, skeleton = found
            at = np.flatnonzero(skeleton >= 0)
            names = ["conv_id", "size", "n_convs", "n_children", "n_leaves", "saved_tokens"]
            columns = [pa.array(skeleton[at]), *(pa.array(trie[c][at]) for c in names), pa.array(trie["path_id"][at], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["node", *names, "path_id"])

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = [F.min("conv_id").alias("conv_id"), F.max("size").alias("size"), F.max("path_id").alias("path_id")]
    partial = sharded.mapInArrow(partial_aggregates, PARTIAL_SCHEMA).groupBy("node").agg(*whole, *sums)
    skeleton_rows = complete_skeleton(partial.toPandas(), parents) if parents else None
    skeleton_ids = skeleton_rows["conv_id"].to_numpy() if parents else np.zeros(1, dtype=np.int64)

    def finished(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = local_trie(batches)
        if found:
            trie, skeleton = found
            parent = trie["parent"]
            above = np.where(skeleton[parent] >= 0, skeleton_ids[skeleton[parent]], trie["conv_id"][parent])
            trie["parent_conv_id"] = above
            at = np.flatnonzero(skeleton < 0)
            columns = [pa.array(trie[c][at], mask=(parent[at] < 0) if c == "parent_conv_id" else None) for c in NODE_COLUMNS[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(trie["path_id"][at], pa.string())], NODE_COLUMNS)

    nodes = sharded.mapInArrow(finished, NODE_SCHEMA)
    if not parents:
        return nodes
    return nodes.unionAll(spark.createDataFrame(pa.Table.from_pandas(skeleton_rows[NODE_COLUMNS], preserve_index=False), NODE_SCHEMA))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 250_000) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' first turns, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are ordered by ``turn`` (null
    first); turns with the same number stand in a fixed order of their own.  A null role or text is empty, and rows without
    ``conv_id`` are left out.  ``conversations`` (``conv_id``) names conversations that may have no turns.

    The first result has one row per different sequence of first turns, from the empty one (depth 0) on: ``conv_id`` (the
    smallest conversation that begins so), ``depth``, ``parent_conv_id`` (that of the sequence without its last turn),
    ``n_convs``, ``n_children``, ``n_leaves`` (sequences below that nothing continues), ``saved_tokens`` (bytes
    of text that need not be processed again in this subtree) and ``path_id``.  The second result has ``conv_id`` and
    the ``path_id`` of the node where the conversation ends.  Without conversations both are empty.
    """
    checkpoint_dir(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    return trie_nodes(paths, shard_turns), paths.select("conv_id", "path_id")


def member_digests(members: DataFrame) -> DataFrame:
    """For each ``path_id``, the SHA-256 of its conversations' ids, ascending and comma-joined (``ends_sha256``).

    Ids are joined by ranges in parallel.  The hash itself takes one range after another, in one task for each
    ``path_id`` but without holding the group.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, sha256()
        for batch in batches:
            done = []
            for path_id, ids in zip(batch["path_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if path_id == current:
                    state.update(f",{ids}".encode())
                    continue
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = path_id, sha256(ids.encode())
            yield rows(done)
        if current is not None:
            yield rows([(current, state.hexdigest())])

    def rows(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["path_id", "ends_sha256"])

    ranges = members.groupBy("path_id", F.shiftright("conv_id", 16).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = ranges.select("path_id", "range", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    ordered = joined.repartition("path_id").sortWithinPartitions("path_id", "range")
    return ordered.select("path_id", "ids").mapInArrow(digest, "path_id string, ends_sha256 string")
