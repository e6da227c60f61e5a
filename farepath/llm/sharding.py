"""Cutting a table into shards of near-equal bytes.

Histogram sort: the bytes below candidate boundaries of the row order are
counted exactly across all partitions; candidates around each wanted cut are
refined until the cut is close enough. Only then do rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farepath.llm.frames import hinted, written

#: Hexadecimal digits by which each counting pass refines the candidates.
DIGITS = 4
KEY_DIGITS = 32
#: Bytes of rows that one task sorts to number them.
RUN_BYTES = 128 << 20


@dataclass
class Cut:
    """A wanted cut: bytes wanted below it, the key prefix it lies in, and the bytes below that prefix."""

    wanted: float
    prefix: str = ""
    below: int = 0
    found: str | None = None


def _split_keys(keyed: DataFrame, total: int, shards: int, tolerance: float) -> list[str]:
    """Keys at which each shard but the first begins; ``total`` is the sum of all sizes."""
    near = tolerance * total / shards
    cuts = [Cut(total * n / shards) for n in range(1, shards)]
    for digits in range(DIGITS, KEY_DIGITS + 1, DIGITS):
        open_cuts = [c for c in cuts if c.found is None]
        if not open_cuts:
            break
        inside = F.substring("_key", 1, digits - DIGITS).isin(sorted({c.prefix for c in open_cuts}))
        counts = keyed.filter(inside).groupBy(F.substring("_key", 1, digits).alias("p")).agg(F.sum("_size").alias("n"))
        bins = sorted((r.p, r.n) for r in counts.collect())  # at most 16**DIGITS for each open cut
        for cut in open_cuts:
            own = [(p, n) for p, n in bins if p.startswith(cut.prefix)]
            below = cut.below
            for p, n in own:
                if below + n >= cut.wanted:
                    break
                below += n
            else:
                cut.found = cut.prefix + "~"
                continue
            less, more = cut.wanted - below, below + n - cut.wanted
            if min(less, more) <= near or digits == KEY_DIGITS:
                cut.found = p if less <= more else p + "~"  # "~" sorts after all digits, so all of p lies below
            else:
                cut.prefix, cut.below = p, below
    return [c.found for c in cuts]


def _interval(key: Column, splits: list[str], first: int = 0) -> Column:
    """The number of splits at or below the key, by binary search."""
    if not splits:
        return F.lit(first)
    mid = len(splits) // 2
    return F.when(key < splits[mid], _interval(key, splits[:mid], first)).otherwise(_interval(key, splits[mid + 1 :], first + mid + 1))


def _with_runs(keyed: DataFrame, total: int, run_bytes: int) -> DataFrame:
    """``keyed`` with ``_run``, a prefix of the key; each run is sorted and counted by its own task.

    Keys are hashes, so prefixes of one length hold much the same unless a group
    of equal rows is large. There, prefixes reach into the part of the key that
    tells the rows of a group apart.
    """
    digits = 1
    while run_bytes * 16**digits < total:
        digits += 1
    prefix = F.substring("_key", 1, digits)
    large = keyed.groupBy(prefix.alias("_prefix")).agg(F.sum("_size").alias("_n")).filter(F.col("_n") > 4 * run_bytes).select("_prefix", F.lit(True).alias("_large"))
    return (keyed.withColumn("_prefix", prefix).join(hinted(large), "_prefix", "left")
            .withColumn("_run", F.when(F.col("_large"), F.substring("_key", 1, KEY_DIGITS // 2 + digits)).otherwise(F.col("_prefix"))))


def assign_shards(rows: DataFrame, size: str, shards: int, together: list[str], tolerance: float = 0.001,
                  run_bytes: int = RUN_BYTES) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... without gaps in each shard).

    Each cut between shards is within ``tolerance`` of a shard's bytes from its
    place, or as near as whole rows allow; ``size`` names the column of each
    row's bytes. Rows with equal ``together`` columns are neighbours, so a group
    is parted only where balance needs it. Columns named shard or slot are
    replaced. Without rows the result is empty; null sizes count as 0.
    """
    order = [c for c in rows.columns if c not in ("shard", "slot")]
    digits = lambda *c: F.lpad(F.hex(F.xxhash64(*c)), 16, "0")
    key = F.concat(digits(*together), digits(F.monotonically_increasing_id()))
    keyed = written(rows.select(*order, F.coalesce(size, F.lit(0)).alias("_size"), key.alias("_key")), "shard-keys")
    total = keyed.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    splits = _split_keys(keyed, total, shards, tolerance)
    placed = keyed.withColumn("shard", _interval(F.col("_key"), splits))

    placed = placed.withColumn("_run", F.lit("")) if total <= run_bytes else _with_runs(placed, total, run_bytes)
    earlier = W.partitionBy("shard").orderBy("_run").rowsBetween(W.unboundedPreceding, -1)
    runs = placed.groupBy("shard", "_run").count().select("shard", "_run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    number = F.row_number().over(W.partitionBy("shard", "_run").orderBy("_key"))
    numbered = placed.withColumn("_number", number).join(runs, ["shard", "_run"])
    return numbered.select(*order, "shard", (F.col("_start") + F.col("_number") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Writes whole documents to the new folder ``path``, one subfolder for each shard."""
    sized = docs.withColumn("_bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    assign_shards(sized, "_bytes", shards, ["text"], **options).drop("_bytes").write.partitionBy("shard").parquet(path)
