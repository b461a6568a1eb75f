"""Mixing sources to target weights by proportionate-fair scheduling.

Time runs in slots of one block. A source that is due a share ``w`` of the slots
releases its block ``j`` at slot ``floor(j / w)`` and must have placed it before
slot ``ceil((j + 1) / w)``. Taking the released block with the earliest
deadline in each slot keeps every source within one block of its share.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from postsift.llm.numbering import numbered

LEAST_SHARE = 4


def schedule(shares: list[int]) -> list[list[int]]:
    """Each source's slots in one period of ``sum(shares)`` slots.

    Source ``i`` has ``shares[i]`` of them. After a period every source is
    exactly at its share, so the same slots repeat for ever.
    """
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    waiting = [(0, i) for i, share in enumerate(shares) if share]
    ready: list[tuple[int, int]] = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * period // shares[i]), i))
        _, i = heapq.heappop(ready)
        slots[i].append(now)
        if len(slots[i]) < shares[i]:
            heapq.heappush(waiting, (len(slots[i]) * period // shares[i], i))
    return slots


def tempered_shares(sizes: dict, power: float, period: int) -> dict:
    """Whole shares in proportion to ``size ** power``.

    They add up to about ``period`` slots, or to as many more as give the
    smallest source ``LEAST_SHARE``, so that rounding keeps the proportions.
    """
    total = sum(n ** power for n in sizes.values())
    period = max(period, LEAST_SHARE * total / min((n ** power for n in sizes.values()), default=1))
    return {source: max(1, round(period * n ** power / total)) for source, n in sizes.items()}


def mix(rows: DataFrame, source_col: str, id_col: str, shares: dict | None = None,
        block_rows: int = 16, power: float = 0.5, period: int = 1000) -> DataFrame:
    """``rows`` with ``block`` (number within its source) and ``slot`` (place in the mix).

    ``shares`` maps sources to whole shares of the slots; sources it leaves out
    get one. Without it, shares follow the sources' sizes to the power
    ``power``. All rows stay: once a source has run out, its slots are vacant
    and the others keep their pace. Null is a source of its own. Only one
    number per source comes to the driver. Existing columns ``block`` and
    ``slot`` are replaced.
    """
    rows = rows.drop("block", "slot")
    sizes = {r[0]: r[1] for r in rows.groupBy(source_col).count().collect()}
    given = ({s: shares.get(s, 1) for s in sizes} if shares
             else tempered_shares(sizes, power, period))
    sources = sorted(sizes, key=lambda s: (s is None, s))
    total = sum(given.values())
    places = rows.sparkSession.createDataFrame(
        list(zip(sources, schedule([given[s] for s in sources]))),
        StructType([StructField("of", rows.schema[source_col].dataType),
                    StructField("places", ArrayType(LongType()))]))
    block = F.floor(F.col("row.block") / block_rows)
    slot = F.floor(block / F.size("places")) * total + F.get("places", (block % F.size("places")).cast("int"))
    placed = numbered(rows, source_col, F.col(id_col), "block").select(F.struct("*").alias("row"))
    return (placed.join(places, F.col(f"row.{source_col}").eqNullSafe(F.col("of")))
            .select(*(F.col(f"row.{c}") for c in rows.columns), block.alias("block"), slot.alias("slot")))


def in_mix_order(rows: DataFrame, slot: str = "slot", rows_per_part: int = 100_000) -> DataFrame:
    """``rows`` dealt over partitions in the order of ``slot`` and sorted within them."""
    last, n = rows.agg(F.max(slot), F.count(F.lit(1))).first()
    parts = max(1, -(-n // rows_per_part))
    part = F.floor(F.col(slot) * parts / ((last or 0) + 1)).cast("int")
    return rows.repartitionById(parts, part).sortWithinPartitions(slot)
