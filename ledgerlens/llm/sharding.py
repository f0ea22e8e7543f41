"""Deal rows into shards of near equal size through fixed virtual slots.

Rows are hashed into a fixed number of slots, and a small stored table says which
shard holds each slot. Rebalancing edits that table and moves whole slots, so rows
never have to be hashed anew, and an older version of the table still finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import session

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int, before bigint"


def deal(loads: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of each slot: new slots go to the lightest shard, then slots move while that evens out sizes.

    With a `current` map, slots stay where they are unless moving them evens out sizes.
    """
    held = {s: {} for s in range(shards)}
    for slot, shard in (current or {}).items():
        if shard < shards:
            held[shard][slot] = loads.get(slot, 0)
    total = {s: sum(x.values()) for s, x in held.items()}
    placed = {slot for x in held.values() for slot in x}
    for slot in sorted(set(loads) - placed, key=lambda x: (-loads[x], x)):
        shard = min(total, key=lambda s: (total[s], s))
        held[shard][slot] = loads[slot]
        total[shard] += loads[slot]
    for _ in range(len(loads)):
        high, low = max(total, key=total.get), min(total, key=total.get)
        gap = total[high] - total[low]
        fits = [(abs(gap - 2 * n), slot) for slot, n in held[high].items() if 0 < n < gap]
        if not fits:
            break
        slot = min(fits)[1]
        n = held[high].pop(slot)
        held[low][slot] = n
        total[high] -= n
        total[low] += n
    return {slot: shard for shard, x in held.items() for slot in x}


def shard_rows(
    documents: DataFrame, shards: int = 24, current: DataFrame | None = None, folder: str | None = None,
    doc: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Id, size, text_crc32, virtual_slot, shard and position of every row.

    A row's size is the UTF-8 length of its text plus 8; a null text has none.
    Positions count from 0 in each shard. Rows are hashed by id and text, so null or
    repeated ids spread. The slot map is stored as Parquet in `folder` (default: a
    new one under the output root); pass the map read from there as `current` to
    rebalance with few moves, under the next version number.
    """
    spark = session.configure(documents.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(doc).alias("doc"),
        (F.octet_length(body) + 8).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(doc, body), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
    )
    # At most SLOTS rows reach the driver.
    loads = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    known = [] if current is None else current.collect()
    version = max((r.version for r in known), default=0)
    old = {r.slot: r.shard for r in known if r.version == version}
    placed = deal({r.virtual_slot: r.size for r in loads}, shards, old)
    count, before, table = {r.virtual_slot: r.n for r in loads}, dict.fromkeys(range(shards), 0), []
    for slot, shard in sorted(placed.items()):
        table.append((version + 1, slot, shard, before[shard]))
        before[shard] += count.get(slot, 0)
    path = f"{folder or session.run_folder(spark, 'slot_map')}/version={version + 1}"
    spark.createDataFrame(table, MAP_SCHEMA).drop("version").write.parquet(path)
    slots = spark.read.schema("slot int, shard int, before bigint").parquet(path)
    # The map has at most SLOTS rows.
    numbered = rows.withColumn("row", F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc", "text_crc32")))
    return numbered.join(F.broadcast(slots), F.col("virtual_slot") == F.col("slot")).select(
        F.col("doc").alias(doc), "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("row") - 1).alias("position")
    )
