"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only lengths matter for packing, and there are at most `capacity` different ones.
So the plan is made on the histogram of lengths, which is small for any corpus:
pieces above a third of the capacity are matched, two to a sequence at most, and
smaller ones then go where they leave the least room. The plan is handed to the
tasks, and each piece finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import words as w

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CHUNK_ROWS = 50_000
#: White space that is too long for the look-ahead in SPLIT, which runs out of stack on it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def load_encoding(ranks_file: str, split: str = SPLIT):
    """The byte-level BPE encoding whose token ranks are in `ranks_file`; <|endoftext|> follows them."""
    import tiktoken

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(ranks_file, pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding, spaces, text: str) -> np.ndarray:
    """Token ids of a text; `spaces` encodes a long run of white space in one go.

    Such a run is a unit by itself, but for its last character if ordinary text follows.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
        end = run.end() if ends else run.end() - 1
        ids.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        ids.append(spaces.encode_to_numpy(text[run.start() : end]))
        done = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[done:], allowed_special="all")])


def cut_pieces(
    documents: DataFrame, ranks_file: str, capacity: int = 1024, end: int = 2, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token pieces of every document: id, piece, start, length and CRC-32 of its ids.

    A document's ids are those of its whole text, then `end`; a null text is empty.
    Only longer documents are cut: all pieces but the first are full.
    """
    session.configure(documents.sparkSession)
    kind = documents.schema[doc].dataType.simpleString()

    def cut(batches):
        encoding, spaces = load_encoding(ranks_file), load_encoding(ranks_file, r"\s+")
        for batch, texts in w.blocks(batches, "text"):
            own, rows = [], []
            for i, raw in enumerate(texts.to_pylist()):
                ids = encode(encoding, spaces, raw.decode())
                ids = np.append(ids, end).astype("<u4")
                low, high = 0, (len(ids) - 1) % capacity + 1
                while low < len(ids):
                    own.append(i)
                    rows.append((low, high - low, zlib.crc32(ids[low:high])))
                    low, high = high, high + capacity
            start, length, crc = (pa.array(x, pa.int64()) for x in zip(*rows))
            piece = pa.array(-(-np.array(start) // capacity), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(own)), piece, start, length, crc],
                ["doc", "piece", "start", "length", "ids_crc32"],
            )

    rows = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"doc {kind}, piece int, start bigint, length bigint, ids_crc32 bigint").withColumnRenamed("doc", doc)


@dataclass
class Run:
    """Places for pieces of one length: from rank `rank` on, `each` to a sequence, sequences in a row."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for `counts[length]` pieces of each length up to `capacity`."""
    left, used, runs = dict(counts), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, number of sequences)
    sequences = 0

    def put(length, first, bins, each, offset):
        runs.append(Run(length, used[length], first, each, offset))
        used[length] += bins * each
        left[length] -= bins * each

    def free(room, first, bins):
        if room and bins:
            gaps.setdefault(room, []).append((first, bins))

    def fill(length, first, bins, room):
        """Pieces of one length into like sequences, as many to each as fit."""
        each = min(room // length, left[length])
        whole = min(bins, left[length] // each)
        put(length, first, whole, each, capacity - room)
        free(room - each * length, first, whole)
        if whole < bins and left[length]:
            rest = left[length]
            put(length, first + whole, 1, rest, capacity - room)
            free(room - rest * length, first + whole, 1)
            whole += 1
        return whole

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            mate = next((x for x in large if x <= capacity - length and left[x] > (x == length)), None)
            if mate is None:
                bins, room = left[length], capacity - length
                put(length, sequences, bins, 1, 0)
            elif mate == length:
                bins, room = left[length] // 2, capacity - 2 * length
                put(length, sequences, bins, 2, 0)
            else:
                bins, room = min(left[length], left[mate]), capacity - length - mate
                put(length, sequences, bins, 1, 0)
                put(mate, sequences, bins, 1, length)
            free(room, sequences, bins)
            sequences += bins
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        for room in sorted(x for x in gaps if x >= length):
            places = gaps.pop(room)
            while places and left[length]:
                first, bins = places.pop()
                done = fill(length, first, bins, room)
                free(room, first + done, bins - done)
            for first, bins in places:
                free(room, first, bins)
            if not left[length]:
                break
        if left[length]:
            bins = -(-left[length] // (capacity // length))
            fill(length, sequences, bins, capacity)
            sequences += bins
    return runs


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """`pieces` (with a `length` of 1 to `capacity`) with a sequence_id and an offset in that sequence.

    Repeated rows each get their own place. An empty table stays empty.
    """
    session.checkpoint_dir(session.configure(pieces.sparkSession))
    columns = pieces.columns
    pieces = pieces.withColumn("salt", F.rand(11)).checkpoint()
    # At most `capacity` rows reach the driver, for any number of pieces.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan(counts, capacity), key=lambda r: (r.length, r.rank))
    table = np.array([(r.length, r.rank, r.sequence, r.each, r.offset) for r in runs], np.int64).reshape(-1, 5)
    # A common length is ranked in chunks, so no task sorts all of its pieces.
    chunks = sum(counts.values()) // CHUNK_ROWS + 1
    dealt = pieces.withColumn("chunk", F.floor(F.col("salt") * chunks))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "chunk").count().select(
        "length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    ranked = dealt.withColumn("row", F.row_number().over(Window.partitionBy("length", "chunk").orderBy("salt")))
    ranked = ranked.join(bases, ["length", "chunk"]).select(*columns, (F.col("base") + F.col("row") - 1).alias("rank"))

    def place(batches):
        keys = (table[:, 0] << 44) | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            _, first, sequence, each, offset = table[np.searchsorted(keys, (length << 44) | rank, "right") - 1].T
            turn, spot = np.divmod(rank - first, each) if len(rank) else (rank, rank)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in columns), pa.array(sequence + turn), pa.array(offset + spot * length)],
                [*columns, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def default_ranks_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
