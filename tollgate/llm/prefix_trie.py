"""A trie of conversation prefixes: which beginnings are shared, by how many, and what caching them saves.

Different conversations are sorted by their turns and cut into range shards of
bounded size. Each shard numbers its turns by a dictionary and builds a ternary
search tree, balanced by inserting the median conversation first. Nodes stand behind
their parents, so one pass from the last node to the first sums up subtrees.

Only prefixes of a shard's first and last conversation can go on in another shard.
Each shard sees the last conversation before it and the first one after it, and so
knows which nodes those are, and which an earlier shard has counted already. The
parts of such nodes then simply add up.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.store import stored

SHARD_CONVERSATIONS = 1 << 14
#: A turn is written as the 16 bytes of its digest and 4 bytes for its length in characters.
TURN_BYTES = 20
#: Ids are joined to one text per range of so many.
ID_RANGE_BITS = 12

_PARTS = ("shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
          " saved_tokens long, ended binary, node binary, parent binary")


def sequences(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation its turns as one binary ``path``, and a digest of them."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")).alias("key"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    keys = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["key"])
    paths = (rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.unhex(F.array_join(keys, "")).alias("path")))
    return paths.withColumn("seq", F.unhex(F.md5("path")))


def _tree(group: pa.Table) -> pa.Table:
    """Nodes of one shard. Rows without conversations (n = 0) are the neighbours before (side -1) and after it (side 1)."""
    rows = sorted(zip(*(group[c].to_pylist() for c in ("path", "n", "conv_id", "seq", "side"))), key=lambda r: (r[0], r[4]))
    cut = [[path[i : i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)] for path, *_ in rows]
    turns = sorted({t for keys in cut for t in keys})
    number = {t: i for i, t in enumerate(turns)}
    length = [int.from_bytes(t[-4:]) for t in turns]

    code, less, more, first, up, depth = [-1], [-1], [-1], [-1], [-1], [0]
    n, low, ended, before, after = [0], [None], [None], [False], [False]

    def child(node: int, c: int) -> int:
        """The child of ``node`` for turn ``c``, added to its search tree if missing."""
        at, side = first[node], first
        last = node
        while at >= 0 and code[at] != c:
            last, side = at, less if c < code[at] else more
            at = side[at]
        if at < 0:
            at = side[last] = len(code)
            for column, value in ((code, c), (less, -1), (more, -1), (first, -1), (up, node), (depth, depth[node] + 1),
                                  (n, 0), (low, None), (ended, None), (before, False), (after, False)):
                column.append(value)
        return at

    open_nodes = {}
    todo = [(0, len(rows))]
    while todo:
        a, b = todo.pop()
        if a >= b:
            continue
        m = (a + b) // 2
        todo += [(a, m), (m + 1, b)]
        _, count, conv, seq, side = rows[m]
        node, digest = 0, hashlib.md5()
        for key in [None, *cut[m]]:
            if key is not None:
                node = child(node, number[key])
            if side:
                digest.update(key or b"root")
                open_nodes[node] = digest.digest()
                (before if side < 0 else after)[node] = True
            else:
                n[node] += count
                low[node] = conv if low[node] is None else min(low[node], conv)
        if not side:
            ended[node] = seq

    size = len(code)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if n[node]:
            tokens = length[code[node]] if node else 0
            saved[node] += (n[node] - (not before[node])) * tokens
            leaves[node] += first[node] < 0
        if node and n[node]:
            children[up[node]] += not before[node]
            leaves[up[node]] += leaves[node]
            saved[up[node]] += saved[node]

    keep = [i for i in range(size) if n[i]]
    shard = group["shard"][0].as_py()
    columns = [[shard] * len(keep), [low[i] for i in keep], [depth[i] for i in keep], [low[up[i]] if i else None for i in keep]]
    columns += [[column[i] for i in keep] for column in (n, children, leaves, saved, ended)]
    columns += [[open_nodes.get(i) for i in keep], [open_nodes.get(up[i]) for i in keep]]
    kinds = [pa.int64()] * 8 + [pa.binary()] * 3
    names = [c.split()[0] for c in _PARTS.split(",")]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def ends(paths: DataFrame) -> DataFrame:
    """Per digest of equal conversations the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined to texts by ranges first, and one pass over the sorted texts feeds
    them to the hash, so that no list of all ids is ever held.
    """

    def digests(batches):
        seq = now = None
        for batch in batches:
            for s, ids in zip(batch.column("seq").to_pylist(), batch.column("ids").to_pylist()):
                if s == seq:
                    now.update(b",")
                else:
                    if seq is not None:
                        yield pa.RecordBatch.from_pydict({"seq": [seq], "ends_sha256": [now.hexdigest()]})
                    seq, now = s, hashlib.sha256()
                now.update(ids.encode())
        if seq is not None:
            yield pa.RecordBatch.from_pydict({"seq": [seq], "ends_sha256": [now.hexdigest()]})

    ranges = paths.groupBy("seq", F.shiftright("conv_id", ID_RANGE_BITS).alias("span")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return ranges.repartition("seq").sortWithinPartitions("seq", "span").select("seq", "ids").mapInArrow(digests, "seq binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of conversations, from the empty one of depth 0.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns
    stand in order of ``turn``, null first, and equal ones in a fixed order; a null role
    or text is empty. ``conv_ids`` may list conversations without turns, which belong to
    the empty beginning alone. Turns without a conv_id are in no conversation. No
    conversations at all give no rows.

    A node is named by its smallest member and its depth. ``saved_tokens`` sums, over
    its subtree, the characters of each node's last text that members after the first
    needn't process again.
    """
    paths = stored(sequences(turns, conv_ids), "conversation-paths")
    different = stored(paths.groupBy("seq").agg(F.min("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "different-conversations")
    shards = 1 + different.count() // SHARD_CONVERSATIONS
    different = stored(different.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id().cast("long")).withColumn("side", F.lit(0)), "conversation-shards")

    edges = different.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")
    edges = (edges.select("shard", F.lag("last").over(order).alias("path"), F.lit(-1).alias("side"))
             .union(edges.select("shard", F.lead("first").over(order), F.lit(1)))).where("path is not null")
    rows = different.unionByName(edges.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
    parts = stored(rows.groupBy("shard").applyInArrow(_tree, _PARTS), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (parts.where("node is not null").groupBy("node")
              .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums, F.max("ended").alias("ended"), F.max("parent").alias("parent")))
    merged = stored(merged, "boundary-nodes")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    # By shard and node, so that no task gets all children of a common beginning.
    known = parts.where("node is not null").select("shard", F.col("node").alias("parent")).join(names, "parent")
    inner = (parts.where("node is null").join(known, ["shard", "parent"], "left")
             .withColumn("parent_conv_id", F.coalesce("merged_conv_id", "parent_conv_id")))
    outer = merged.join(names, "parent", "left").withColumnRenamed("merged_conv_id", "parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = inner.select(*columns, "ended").union(outer.select(*columns, "ended"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return (nodes.join(ends(paths).withColumnRenamed("seq", "ended"), "ended", "left")
            .select(*columns, F.coalesce("ends_sha256", none).alias("ends_sha256")))
