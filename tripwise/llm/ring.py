"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A key's hash is a place on the ring, and the next virtual node clockwise names its
shard. No shard may hold more than its capacity: what would overflow continues
clockwise to the next shard with room. The ring is cut into cells, and a cell moves
as a whole, so only the cells' sizes reach the Spark driver.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring has 2 ** CELL_BITS cells; this also bounds the table that is broadcast.
CELL_BITS = 16


def place_cells(sizes: np.ndarray, shards: int, virtual_nodes: int = 64, slack: float = 0.002) -> np.ndarray:
    """Shard of each cell, given the cells' sizes in ring order.

    Large cells are placed first. A shard takes at most ``1 + slack`` times the mean;
    a cell that fits nowhere, as with a few huge keys, goes to the least loaded shard.
    """
    ring = sorted((xxhash.xxh3_64_intdigest(f"{shard}/{v}"), shard) for shard in range(shards) for v in range(virtual_nodes))
    places, owners = zip(*ring)
    width, capacity = 64 - (len(sizes) - 1).bit_length(), (1 + slack) * sizes.sum() / shards
    loads, found = [0.0] * shards, np.zeros(len(sizes), np.int32)
    for cell in np.argsort(-sizes, kind="stable").tolist():
        size, at = float(sizes[cell]), bisect_left(places, cell << width)
        for step in range(len(owners)):
            shard = owners[(at + step) % len(owners)]
            if loads[shard] + size <= capacity:
                break
        else:
            shard = min(range(shards), key=loads.__getitem__)
        loads[shard] += size
        found[cell] = shard
    return found


def assign_shards(documents: DataFrame, shards: int, size: str = "size", key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to every row.

    Rows go by a hash of ``key``; shards are balanced by the sum of ``size``, NULL
    counting as 0. Repeated keys share a shard, and NULL keys share one cell. A slot is
    a cell's offset plus the rank inside the cell, so no shard is numbered in one task.
    Columns that already have these names are replaced; others pass through.
    """
    keyed = documents.drop("shard", "slot").withColumn("_place", F.xxhash64(key))
    keyed = keyed.withColumn("_cell", F.shiftrightunsigned("_place", 64 - CELL_BITS).cast("int"))
    weight = F.coalesce(F.col(size), F.lit(0))
    cells = keyed.groupBy("_cell").agg(F.sum(weight).alias("size"), F.count("*").alias("rows")).toPandas()
    sizes = np.zeros(1 << CELL_BITS)
    sizes[cells["_cell"]] = cells["size"].astype(float)
    cells = cells.sort_values("_cell")
    cells["shard"] = place_cells(sizes, shards)[cells["_cell"]] if len(cells) else []
    cells["first"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    table = documents.sparkSession.createDataFrame(
        pd.DataFrame({"_cell": cells["_cell"], "shard": cells["shard"], "_first": cells["first"]}), "_cell int, shard int, _first bigint"
    )
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", key))
    numbered = keyed.withColumn("_rank", rank).join(F.broadcast(table), "_cell")
    return numbered.withColumn("slot", F.col("_first") + F.col("_rank") - 1).drop("_cell", "_place", "_rank", "_first")
