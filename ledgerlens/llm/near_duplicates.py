"""Groups of near-duplicate documents: an exact Jaccard join on PartEnum signatures.

A document is its set of distinct shingles. The feature domain is cut into parts,
and each part into three cells. For each part, a set signs every two of its three
cells, so two sets that differ in one cell of a part at most still share a
signature there. The number of parts follows the set size: sets are grouped into
size bands, and a set also signs for the next band if a partner may fall into it.

There are more than half as many parts as shingles may differ, so two sets at the
threshold always agree in some part. Small sets are cut anew several times, because the
part they agree in may be empty. Larger sets sign PARTS of their parts at most, each of which
agrees with a chance of one half or more. The smaller a set is within its band, the less its
partners can differ from it and the more parts agree, so it signs only as many as keep the
chance of a miss at MISSED. One shared signature makes a candidate, and every candidate is
verified on the full sets.

Copies are one node. Candidates inside a group that shares a signature first link
to its smallest member. Those that are then in another component than that member are
compared with one more member of its component, a different one for each signature: a
near copy that is too far from the smallest member is close to some of the others.
Only members that are still in different components are compared with each other. So a
group of near copies costs about as many pairs as it has members, and no link that
joins two components is lost.

Texts that only have a passage in common may still share signatures, and thousands of
them would give millions of pairs. So each set has a parity sketch, longer for larger
sets: the number of bits in which two sketches differ is at most the number of shingles
that only one of the sets has. Pairs whose sketches differ in too many bits to reach the
threshold are dropped before their sets are compared, and within groups as they are joined.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import words as w
from ledgerlens.llm.stages import stored

#: The most parts that a set signs, and the fewest, counting those of every cut.
PARTS = 40
LEAST_PARTS = 20
#: The chance that a pair at the threshold shares no signature, for sets that sign fewer than all parts.
MISSED = 1e-12
SKETCH_BITS = 1024
_SIDES = ((0, 1), (0, 2), (1, 2))


def shingle_sets(words: w.Words, size: int):
    """The sorted distinct shingle codes of each text; a shorter text is one shingle, an empty one has none."""
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        yield np.unique(w.grams(words.code[low:high], min(size, high - low)))


def bands(n: int, share: float) -> tuple[int, ...]:
    """Size bands of a set of n features: its own, and the next one if a partner may fall into it."""
    band = n.bit_length() - 1
    return (band, band + 1)[: 1 + (n >= share * 2 ** (band + 1))] if n else ()


def parts_signed(n: int, band: int, share: float) -> tuple[int, int, int]:
    """The parts of each cut in a size band, how many of them a set of n features signs, and the cuts."""
    differ = int((2 ** (band + 2) - 2) * (1 - share) / (1 + share) + 1e-6)
    parts = differ // 2 + 1
    cuts = -(-LEAST_PARTS // parts)
    if n < 48:
        return parts, min(parts, PARTS), cuts
    # Features per cell that differ and that agree, for the largest partner at the threshold.
    both = (n + min(n / share, 2 ** (band + 1) - 1)) / (1 + share) / (parts * 3)
    same, empty = math.exp(-both * (1 - share)), math.exp(-both * share)
    agree = same**3 * (1 - empty**3) + 3 * same**2 * (1 - same) * (1 - empty**2)
    enough = math.ceil(math.log(MISSED) / math.log(max(1 - agree, MISSED)))
    return parts, min(parts, PARTS, -(-enough // cuts)), cuts


def signatures(features: np.ndarray, band: int, share: float) -> np.ndarray:
    """Codes that similar sets of a size band have in common, for distinct features."""
    parts, signed, cuts = parts_signed(len(features), band, share)
    turn = np.arange(cuts, dtype=np.uint64)[:, None]
    codes = w.mix(features + turn * np.uint64(0x9E3779B97F4A7C15))
    cell = (codes.astype(np.float64) * (parts * 3 / 2.0**64)).astype(np.int64).clip(0, parts * 3 - 1)
    near = cell < signed * 3
    cell, codes = (cell + turn.astype(np.int64) * signed * 3)[near], codes[near]
    held = np.zeros(cuts * signed * 3, np.uint64)
    np.add.at(held, cell, w.mix(codes))
    held = held.reshape(-1, 3)
    part = (turn.astype(np.int64) * parts + np.arange(signed)).ravel()
    out = []
    for side, (left, right) in enumerate(_SIDES):
        salt = ((part * 3 + side) * 64 + band + 1).astype(np.uint64)
        code = w.mix(held[:, left] * np.uint64(3) + w.mix(held[:, right] + salt))
        out.append(code[(held[:, left] != 0) | (held[:, right] != 0)])
    return np.unique(np.concatenate(out))


def _sampled(band):
    """The share of features that sketches of a band hold: all of them for sets below SKETCH_BITS."""
    whole = SKETCH_BITS.bit_length() - 2
    if isinstance(band, int):
        return 1.0 if band <= whole else 2.0 ** (whole - band)
    return F.when(band <= whole, 1.0).otherwise(F.pow(F.lit(2.0), whole - band))


def sketch(features: np.ndarray, band: int) -> np.ndarray:
    """Parities of how many features fall on each of up to SKETCH_BITS places, as 64-bit numbers."""
    bits = min(max(64, 2 ** (band + 3)), SKETCH_BITS)
    held = features[: np.searchsorted(features, np.uint64(min(int(2**64 * _sampled(band)), 2**64 - 1)), "right")]
    places = (w.mix(held) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).view(np.int64)


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether two members of a band can reach the threshold, by their sizes and sketches.

    Exact where sketches hold all features. Where they hold a sample, six standard
    deviations are allowed for.
    """
    n, m, share = F.col(f"{left}.n"), F.col(f"{right}.n"), _sampled(F.col(f"{left}.band"))
    differ = sum(
        F.coalesce(F.bit_count(F.get(f"{left}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{right}.sketch", F.lit(i)))), F.lit(0))
        for i in range(SKETCH_BITS // 64)
    )
    most = (n + m) * ((100 - percent) / (100 + percent)) * share
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (differ <= most + 6 * F.sqrt(most * (1 - share)) + 1e-6)


def shared_signatures(signed: DataFrame) -> DataFrame:
    """The rows (node, band, signature) whose signature several nodes have, with the smallest of these as `centre`.

    Signatures are by far the largest table here, so they are shuffled only once.
    """
    group = Window.partitionBy("signature", "band")
    found = signed.select("*", F.min("node").over(group).alias("centre"), F.max("node").over(group).alias("last"))
    return found.filter("centre < last").drop("last").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (`root`) reachable from each `node` of `edges` (a, b), by alternating stars."""

    def towards(pairs, keep):
        """Link each node's neighbours to its smallest one."""
        low = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        return pairs.join(low, "a").filter(keep)

    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = towards(both, "b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = towards(large, "true")
        new = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b"), F.col("low")))
        new = new.filter("a <> b").distinct().checkpoint()
        same = new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty()
        links = new
        if same:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(
    documents: DataFrame, percent: int = 75, size: int = 5, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id reachable by links.

    Two documents link if their shingle sets have a Jaccard similarity of at least
    `percent` / 100. Words are lower-cased (A to Z) and end at white space. Null and
    empty texts have no shingles and link with nothing. Rows that share an id count
    as one document; a row with a null id takes the component of its copies, or none.
    """
    spark = session.configure(documents.sparkSession)
    session.checkpoint_dir(spark)
    kind = documents.schema[doc].dataType.simpleString()
    docs = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"))

    def sign(batches):
        for batch, texts in w.blocks(batches, "text"):
            sets = list(shingle_sets(w.cut(texts, w.SPACED, lower=True), size))
            code = [int(w.mix(s).sum().astype(np.int64)) if len(s) else None for s in sets]
            fits = [bands(len(s), percent / 100) for s in sets]
            signed = [[signatures(s, b, percent / 100).astype(np.int64) for b in x] for s, x in zip(sets, fits)]
            sketches = [[sketch(s, b) for b in x] for s, x in zip(sets, fits)]
            lists = pa.list_(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(code, pa.int64()),
                    pa.array([x[0] if x else None for x in fits], pa.int32()), pa.array(signed, lists), pa.array(sketches, lists),
                ],
                ["doc", "n", "code", "band", "signed", "sketches"],
            )

    columns = f"doc {kind}, n bigint, code bigint, band int, signed array<array<bigint>>, sketches array<array<bigint>>"
    sets = stored(docs.mapInArrow(sign, columns), "near_duplicate_signatures")
    nodes = sets.filter("code IS NOT NULL").groupBy("code", "n").agg(F.min("doc").alias("node"))
    nodes = nodes.filter("node IS NOT NULL")
    firsts = sets.join(nodes.select(F.col("code"), F.col("node").alias("doc")), ["code", "doc"], "left_semi")
    signed = firsts.select(F.col("doc").alias("node"), "band", F.posexplode("signed").alias("next", "codes"))
    signed = signed.select("node", (F.col("band") + F.col("next")).alias("band"), F.explode("codes").alias("signature"))
    members = stored(shared_signatures(signed), "near_duplicate_members")
    sketches = firsts.select(F.col("doc").alias("node"), "n", "band", F.posexplode("sketches").alias("next", "sketch"))
    sketches = sketches.select("node", "n", (F.col("band") + F.col("next")).alias("band"), "sketch").distinct()
    sketches = stored(sketches.join(members.select("node").distinct(), "node"), "near_duplicate_sketches")

    def features(batches):
        for batch, texts in w.blocks(batches, "text"):
            sets = [s.astype(np.int64) for s in shingle_sets(w.cut(texts, w.SPACED, lower=True), size)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "features"])

    def verified(pairs, name):
        """The pairs that reach the threshold on their full sets."""
        pairs = stored(pairs.select("a", "b").distinct(), name)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        full = docs.withColumnRenamed("doc", "node").join(wanted, "node", "left_semi")
        full = full.mapInArrow(features, f"node {kind}, features array<bigint>").distinct().checkpoint()
        left = full.select(F.col("node").alias("a"), F.col("features").alias("left"))
        right = full.select(F.col("node").alias("b"), F.col("features").alias("right"))
        both = pairs.join(left, "a").join(right, "b")
        common = F.size(F.array_intersect("left", "right"))
        return both.filter(common * 100 >= (F.size("left") + F.size("right") - common) * percent).select("a", "b").checkpoint()

    def linked(pairs, name):
        """The pairs (a, b, band) that reach the threshold."""
        pairs = pairs.distinct().alias("pair")
        for side in ("a", "b"):
            same = (F.col(f"{side}_set.node") == F.col(f"pair.{side}")) & (F.col(f"{side}_set.band") == F.col("pair.band"))
            pairs = pairs.join(sketches.alias(f"{side}_set"), same)
        return verified(pairs.filter(may_link("a_set", "b_set", percent)).select("pair.*"), name)

    def split(roots):
        """Members of groups that lie in several components, with a member of the smallest one as `centre`."""
        placed = members.drop("centre").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        chosen = F.min_by("node", F.struct("root", F.xxhash64("node", "signature"))).alias("centre")
        groups = placed.groupBy("signature", "band").agg(F.min("root").alias("low"), F.max("root").alias("high"), chosen)
        return placed.join(groups.filter("low < high").drop("high"), ["signature", "band"])

    pair = (F.col("centre").alias("a"), F.col("node").alias("b"), "band")
    roots = components(linked(members.filter("centre < node").select(*pair), "near_duplicate_spokes"))
    links = linked(split(roots).filter("low < root").select(*pair), "near_duplicate_chosen")
    roots = components(links.union(roots))
    placed = split(roots).select("signature", "band", "node", "root").join(sketches, ["node", "band"])
    placed = stored(placed, "near_duplicate_split")
    rest = placed.alias("a").join(placed.alias("b"), ["signature", "band"]).filter(
        (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root")) & may_link("a", "b", percent)
    )
    rest = rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    roots = components(verified(rest, "near_duplicate_rest").union(roots))
    named = nodes.join(roots, "node", "left").select("code", "n", F.coalesce("root", "node").alias("root"))
    out = sets.select("doc", "n", "code").join(named, ["code", "n"], "left")
    return out.select(
        F.col("doc").alias(doc), F.col("n").alias("n_shingles"), F.coalesce("root", "doc").alias("component_id")
    )
