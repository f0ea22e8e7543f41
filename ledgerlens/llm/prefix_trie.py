"""A trie of the turns that conversations have in common.

Each distinct run of first turns is a node. It is known by a 128-bit digest, which grows turn by
turn, so that all nodes are counted by grouping digests. Sums over subtrees are linear: any share
of the conversations can be summed alone, as long as each node's own value is counted once. So rows
are dealt out by conversation, not by node, and however many conversations open
alike, no task gets more than its share.

A task takes an Arrow batch at a time. A minimal perfect hash gives the nodes of the batch slots
0 to n - 1, own values are scattered into flat arrays, and each depth, from the deepest up, is
added to the slots of its parents.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm.stages import stored
from ledgerlens.llm.words import mix

_DIGEST = ("digest_1", "digest_2")
_PARENT = ("parent_1", "parent_2")


class SlotTable:
    """A minimal perfect hash: n distinct digests (rows of two 64-bit numbers) to the slots 0 to n - 1.

    On each level, digests that fall on a place of their own get it; the others go on to the next
    level. A slot also holds its digest, so a foreign one is not taken for it.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        left, first = digests, 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, first))
            first += int(alone.sum())
            left = left[~alone[place]]
        self.ranks = [np.cumsum(alone) - 1 + start for alone, start in self.levels]
        self.digests = digests
        self.digests = digests[np.argsort(self._assigned(digests))] if len(digests) else digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        salted = mix(digests[:, 0] + np.uint64(level)) + digests[:, 1]
        return (mix(salted) % np.uint64(size)).astype(np.int64)

    def _assigned(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        for level, ((alone, _), rank) in enumerate(zip(self.levels, self.ranks)):
            place = self._places(digests, level, len(alone))
            slots = np.where((slots < 0) & alone[place], rank[place], slots)
        return slots

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 if it has none."""
        found = self._assigned(digests)
        return np.where((found >= 0) & (self.digests[found] == digests).all(axis=1), found, -1)


def _digests(batch: pa.RecordBatch, columns: tuple[str, str]) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy().view(np.uint64) for c in columns], axis=1)


def subtree_sums(batches):
    """Children, leaves and saved tokens below each node, as far as the conversations of each batch tell.

    Rows come by conversation, the deepest first. If a conversation goes on in the next batch,
    what its last row here would add to its parent is carried over.
    """
    carried = np.zeros(3, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        digest, parent = _digests(batch, _DIGEST), _digests(batch, _PARENT)
        table = SlotTable(np.unique(digest, axis=0))
        slot = table.slots(digest)
        above, depth = np.full(len(table), -1), np.zeros(len(table), np.int64)
        above[slot], depth[slot] = table.slots(parent), batch.column("depth").to_numpy()
        own = np.stack([batch.column(c).to_numpy() for c in ("owned", "leaf", "saved")], axis=1)
        totals = np.zeros((len(table), 3), np.int64)
        np.add.at(totals, slot, own)
        nodes = totals[:, 0].copy()  # 1 for each node that this batch counts
        totals[:, 0] = 0
        totals[slot[0]] += carried
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(-depth[order])) + 1):
            level = level[above[level] >= 0]
            np.add.at(totals[:, 1:], above[level], totals[level, 1:])
            np.add.at(totals[:, 0], above[level], nodes[level])
        last = slot[-1]
        open_end = above[last] < 0 and depth[last] > 0
        carried = np.array([nodes[last], *totals[last, 1:]]) if open_end else np.zeros(3, np.int64)
        lanes = [pa.array(table.digests[:, i].view(np.int64)) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*lanes, *(pa.array(totals[:, i]) for i in range(3))], [*_DIGEST, "n_children", "n_leaves", "saved_tokens"])


def _end_digests(batches):
    """SHA-256 of the comma-joined names of each node's rows, which come node by node."""
    node, state = None, None
    for batch in batches:
        if not len(batch):
            continue
        digest = _digests(batch, _DIGEST)
        cuts = [0, *(np.flatnonzero((digest[1:] != digest[:-1]).any(axis=1)) + 1).tolist(), len(digest)]
        names, out = batch.column("name"), []
        for low, high in zip(cuts, cuts[1:]):
            text = ",".join(names[low:high].to_pylist()).encode()
            if node == (this := tuple(digest[low].view(np.int64).tolist())):
                state.update(b"," + text)
                continue
            if state:
                out.append((*node, state.hexdigest()))
            node, state = this, hashlib.sha256(text)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], [*_DIGEST, "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], [*_DIGEST, "ends_sha256"])


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per node of the trie of conversation openings.

    `conversations` may list ids that also count if they have no turn. Turns follow each other by
    `turn` (null first); equal ones by role and text. A null role or text is empty; a null id is no
    conversation. No rows give no node, not even a root. Columns:

    - `conv_id`, `depth`: the smallest member and the number of turns; together they name the node
    - `parent_conv_id`: the smallest member of the parent (root: null)
    - `n_convs`: members, which are the conversations that start this way
    - `n_children`, and `n_leaves`: childless nodes in the subtree, the node itself included
    - `saved_tokens`: code points that are stored once instead of for each member, in the subtree
    - `ends_sha256`: digest of the comma-joined ids of the members that end here
    """
    spark = session.configure(turns.sparkSession)
    role_text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    said = turns.select(
        F.col(conv).alias("conv"),
        F.lit(1).alias("said"),
        F.col(turn).alias("turn"),
        F.length(role_text[1]).cast("bigint").alias("chars"),
        *(F.xxhash64(F.lit(i), *role_text).alias(f"code_{i}") for i in (1, 2)),
        role_text[0].alias("role"),
    )
    ids = turns.select(F.col(conv).alias("conv"))
    if conversations is not None:
        ids = ids.union(conversations.select(conv))
    # Each conversation opens with a row for the root.
    root = ids.distinct().select("conv", F.lit(0).alias("said"))
    rows = said.unionByName(root, allowMissingColumns=True).filter("conv IS NOT NULL")
    along = Window.partitionBy("conv").orderBy("said", "turn", "role", "code_1", "code_2")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("depth", (F.row_number().over(along) - 1).cast("bigint"))
    # The place goes into each turn's code, so that the codes so far can be folded by XOR in any order.
    rows = rows.withColumns({f"own_{i}": F.xxhash64(F.lit(i), "depth", F.coalesce(f"code_{i}", F.lit(0))) for i in (1, 2)})
    rows = rows.withColumns({d: F.bit_xor(f"own_{i}").over(so_far) for i, d in enumerate(_DIGEST, 1)})
    rows = rows.select(
        "conv", "depth", F.coalesce("chars", F.lit(0)).alias("chars"), *_DIGEST,
        *(F.col(d).bitwiseXOR(F.col(f"own_{i}")).alias(p) for i, (d, p) in enumerate(zip(_DIGEST, _PARENT), 1)),
        F.lead("depth").over(along).isNull().alias("ends"),
    )
    rows = stored(rows, "trie_rows")
    told = ["depth", "chars", *_PARENT]
    nodes = rows.groupBy(*_DIGEST).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.every("ends").alias("leaf"),
        *(F.min(c).alias(c) for c in told), *(F.max(c).alias(f"{c}_too") for c in told),
    )
    alike = F.lit(True)
    for c in told:
        alike &= F.col(c) == F.col(f"{c}_too")
    clash = F.raise_error(F.lit("two different openings share a digest")).cast("bigint")
    nodes = nodes.withColumn("n_convs", F.when(alike, F.col("n_convs")).otherwise(clash)).drop(*(f"{c}_too" for c in told))
    nodes = stored(nodes, "trie_nodes")
    own = nodes.select(
        "conv", "depth", F.lit(1).cast("bigint").alias("owned"), F.col("leaf").cast("bigint").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    valued = rows.select("conv", "depth", *_DIGEST, *_PARENT).join(own, ["conv", "depth"], "left").fillna(0, ["owned", "leaf", "saved"])
    valued = valued.repartition("conv").sortWithinPartitions("conv", F.desc("depth"))
    lanes = "digest_1 bigint, digest_2 bigint"
    sums = valued.mapInArrow(subtree_sums, f"{lanes}, n_children bigint, n_leaves bigint, saved_tokens bigint")
    sums = sums.groupBy(*_DIGEST).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    ends = rows.filter("ends").select(*_DIGEST, "conv", F.col("conv").cast("string").alias("name"))
    ends = ends.repartition(*_DIGEST).sortWithinPartitions(*_DIGEST, "conv").select(*_DIGEST, "name")
    ends = ends.mapInArrow(_end_digests, f"{lanes}, ends_sha256 string")
    above = nodes.select(F.col("conv").alias("parent_conv_id"), *(F.col(d).alias(p) for d, p in zip(_DIGEST, _PARENT)))
    return nodes.join(sums, list(_DIGEST)).join(ends, list(_DIGEST), "left").join(above, list(_PARENT), "left").select(
        F.col("conv").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
