"""Move a table of documents to new shards by moving the fewest bytes.

The rows of every old shard are grouped by a hash of their id into blocks of
about equal size.  From the old shards' sizes and the new capacities a
minimum-cost flow says how many bytes each old shard keeps and sends where;
bytes that stay cost nothing and moved bytes cost one each.  Whole blocks are
then assigned to those transfers, so the plan is a small table (old shard and
block to new shard) and no row is compared with another.  Only shards that
gain or lose a block are rewritten.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.staging import stage
from shiftlens.session import job_folder

# Blocks over all old shards together, at least; more even out the new shards better.
BLOCKS = 4096
# A document larger than this part of a new shard is placed on its own.
LARGE_PART = 64


def cheapest_transfers(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to keep (i, i) or move (i, j) from old shard i to new shard j.

    Successive shortest paths over the arcs old shard -> same new shard (free)
    and old shard -> any new shard through one hub (one per byte), so the
    number of arcs grows with the number of shards, not of pairs.  The
    capacities must hold all bytes.
    """
    arcs: list[list] = []                       # [to, room, cost]; arc k ^ 1 runs backwards
    leaving = defaultdict(list)

    def arc(a, b, room, cost):
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(arcs))
            arcs.append([y, r, c])

    total = sum(sizes.values())
    for i, size in sizes.items():
        arc("from", ("old", i), size, 0)
        if i in capacities:
            arc(("old", i), ("new", i), size, 0)
        arc(("old", i), "hub", size, 1)
    for j, capacity in capacities.items():
        arc("hub", ("new", j), total, 0)
        arc(("new", j), "to", capacity, 0)

    while total:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            a = queue.popleft()
            for k in leaving[a]:
                b, room, c = arcs[k]
                if room and cost[a] + c < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + c, k
                    queue.append(b)
        if "to" not in via:
            raise ValueError("the new shards cannot hold all bytes")
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= amount
            arcs[k ^ 1][1] += amount
        total -= amount

    def flow(a, b):
        return sum(arcs[k ^ 1][1] for k in leaving[a] if arcs[k][0] == b and k % 2 == 0)

    moves = {(i, i): flow(("old", i), ("new", i)) for i in sizes if i in capacities}
    sent = deque([i, flow(("old", i), "hub")] for i in sizes)
    for j in capacities:
        wanted = flow("hub", ("new", j))
        while wanted:
            amount = min(wanted, sent[0][1])
            if amount:
                moves[sent[0][0], j] = moves.get((sent[0][0], j), 0) + amount
            wanted -= amount
            sent[0][1] -= amount
            if not sent[0][1]:
                sent.popleft()
    return {k: v for k, v in moves.items() if v}


def assign_blocks(blocks: list[tuple[int, int, int]], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """New shard of every block (old shard, block, bytes), following the cheapest transfers.

    Large blocks go first, each to the transfer of its old shard with the most
    bytes left; blocks that fit no transfer fill the new shards with the most
    room.
    """
    sizes = defaultdict(int)
    for old, _, size in blocks:
        sizes[old] += size
    by_old = defaultdict(list)
    for (i, j), amount in cheapest_transfers(dict(sizes), capacities).items():
        heapq.heappush(by_old[i], (-amount, j))
    room, placed, left = dict(capacities), {}, []
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        if by_old[old] and -by_old[old][0][0] >= size:
            amount, j = heapq.heappop(by_old[old])
            heapq.heappush(by_old[old], (amount + size, j))
            placed[old, block] = j
            room[j] -= size
        else:
            left.append((old, block, size))
    most = [(-free, j) for j, free in room.items()]
    heapq.heapify(most)
    for old, block, size in left:
        free, j = heapq.heappop(most)
        heapq.heappush(most, (free + size, j))
        placed[old, block] = j
    return placed


def reshard(docs: DataFrame, shards: int, out_dir: str) -> DataFrame:
    """Write ``docs`` (doc_id, text, ...), one old shard per stored file, as ``shards`` even shards.

    A document counts as the UTF-8 bytes of its text (null: none) plus 8.  The
    largest old files keep their place as new shards 0, 1, ...; shards that do
    not change are not rewritten.  ``docs`` must come straight from files.  The
    result has the columns of ``docs`` with ``shard`` and ``slot``, the row's
    place in its shard from 0; of columns named so in ``docs`` the new ones
    stay.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(*columns, F.col("_metadata.file_path").alias("old_file"),
                       F.col("_metadata.row_index").alias("old_row"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    files = rows.groupBy("old_file").agg(F.sum(size).alias("bytes")).collect()
    if not files:
        return docs.select(*columns).withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    total, order = sum(f["bytes"] for f in files), sorted(files, key=lambda f: (-f["bytes"], f["old_file"]))
    number = {f["old_file"]: i for i, f in enumerate(order)}
    capacities = {j: total // shards + (j < total % shards) for j in range(shards)}

    # A document above the bound is a block of its own; at most LARGE_PART * shards of them exist.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(-(-BLOCKS // len(files))))
    block = F.when(size * LARGE_PART * shards > total, -1 - F.col("old_row")).otherwise(bucket)
    rows = rows.withColumn("block", block)
    found = rows.groupBy("old_file", "block").agg(F.sum(size).alias("bytes")).collect()
    placed = assign_blocks([(number[b["old_file"]], b["block"], b["bytes"]) for b in found], capacities)

    names = [f["old_file"] for f in order]
    came_from = defaultdict(set)
    for (old, _), j in placed.items():
        came_from[j].add(old)
    stay = {j for j, olds in came_from.items() if olds == {j}
            and all(k == j for (old, _), k in placed.items() if old == j)}
    plan = stage(spark.createDataFrame([(names[old], b, j) for (old, b), j in placed.items()],
                                       "old_file string, block long, shard int"), "shard_plan")
    moved = rows.join(plan, ["old_file", "block"]).where(~F.col("shard").isin(*stay) if stay else F.lit(True))
    moved.repartition(shards, "shard").select(*columns, "shard").write.partitionBy("shard").parquet(out_dir)
    new = spark.read.schema(moved.select(*columns, "shard").schema).parquet(out_dir)
    result = new.select(*columns, "shard", F.col("_metadata.row_index").alias("slot"))
    if stay:
        kept = F.create_map(*(F.lit(x) for j in sorted(stay) for x in (names[j], j)))
        result = result.unionByName(rows.where(F.col("old_file").isin(*(names[j] for j in stay))).select(
            *columns, kept[F.col("old_file")].alias("shard"), F.col("old_row").alias("slot")))
    return result


def even_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite ``documents`` as 24 shards of near equal bytes and list where each document lies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    placed = reshard(docs, 24, os.path.join(job_folder(spark, "even_shards"), "documents"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
