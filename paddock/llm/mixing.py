"""Interleave sources so that every stretch of the mix keeps to the targets.

Each source is cut into blocks of equal size. Block j of a source with share w
may start at slot j / w and is due by slot (j + 1) / w. Serving the earliest
deadline among released blocks keeps every source within one block of its
share at every slot (proportionate-fair scheduling). Shares are whole parts of
a cycle, so the schedule of one cycle serves a corpus of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .numbering import with_row_numbers
from .store import written

BLOCK_ROWS = 32
PARTS = 1000
# Power of the row counts that gives the sources' target weights in production:
# a source with 100 times the rows gets 10 times the share, so that large
# sources do not drown the small ones.
TEMPERING = 0.5


def source_parts(counts: DataFrame, weights: dict[str, float] | None = None, parts: int = PARTS, tempering: float = 1.0) -> DataFrame:
    """(source, parts): each source's share of a cycle of about ``parts`` slots,
    one at least. Sources without a weight take their share of the rows, with
    row counts raised to the power ``tempering``."""
    everything = Window.partitionBy(F.lit(0))  # one row per source
    tempered = F.pow("rows", F.lit(tempering))
    share = tempered / F.sum(tempered).over(everything)
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        share = F.coalesce(given[F.col("source")].cast("double"), share)
    shares = counts.select("source", "rows", share.alias("share"))
    part = F.round(F.col("share") / F.sum("share").over(everything) * parts)
    return shares.select("source", "rows", F.greatest(F.lit(1), part).cast("int").alias("parts"))


def cycle_schedule(parts: DataFrame) -> DataFrame:
    """(source, cycle_block, cycle_parts, cycle_slot, cycle_length): which
    block of which source each slot of a cycle serves, earliest deadline first."""
    one = parts.agg(F.array_sort(F.collect_list(F.struct("source", "parts"))).alias("s"), F.sum("parts").cast("int").alias("cycle"))
    served = one.where("cycle > 0").selectExpr(
        "s",
        "cycle",
        """aggregate(
             sequence(0, cycle - 1),
             named_struct('done', transform(s, x -> 0), 'slots', cast(array() as array<struct<i: int, block: int>>)),
             (state, t) -> transform(
               array(array_min(transform(s, (x, i) -> if(
                 state.done[i] < x.parts and state.done[i] * bigint(cycle) div x.parts <= t,
                 named_struct('due', ceil((state.done[i] + 1) * bigint(cycle) / x.parts), 'i', i, 'block', state.done[i]),
                 null)))),
               pick -> named_struct(
                 'done', transform(state.done, (d, i) -> if(i = pick.i, d + 1, d)),
                 'slots', concat(state.slots, array(named_struct('i', pick.i, 'block', pick.block)))))[0]
           ).slots as slots""",
    )
    return served.select("s", "cycle", F.posexplode("slots").alias("cycle_slot", "slot")).selectExpr(
        "s[slot.i].source as source", "slot.block as cycle_block", "s[slot.i].parts as cycle_parts", "cycle_slot", "cycle as cycle_length"
    )


def mixed(
    rows: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS, parts: int = PARTS, tempering: float = 1.0
) -> DataFrame:
    """Place every row of (doc_id, source) in the mix, exactly once.

    Returns doc_id, source, block (within the source), release and deadline
    (in slots), slot, and position, by which the mix is read. Within a source
    rows come in a fixed pseudo-random order. When a source is used up, its
    later slots stay empty and the others go on, so nothing is dropped or
    repeated. A null source is a source of its own; repeated rows and null ids
    count as rows.
    """
    slim = rows.select("doc_id", "source", F.xxhash64("doc_id").alias("mix_key"))
    numbered = with_row_numbers(slim, ["source", "mix_key"], "mix_row").drop("mix_key")
    counts = written(numbered.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.min("mix_row").alias("mix_start")), "sources")
    schedule = cycle_schedule(source_parts(counts.drop("mix_start"), weights, parts, tempering))
    starts = counts.select(F.col("source").alias("start_source"), "mix_start")
    schedule = schedule.join(starts, F.col("source").eqNullSafe(F.col("start_source"))).select(
        F.struct("source").alias("mix_source"), "cycle_block", "cycle_parts", "cycle_slot", "cycle_length", "mix_start"
    )
    # First the source's constants, then the slot of the block within its cycle.
    sources = schedule.select("mix_source", "cycle_parts", "cycle_length", "mix_start").distinct()
    slots = schedule.select("mix_source", "cycle_block", "cycle_slot")
    at = F.col("mix_row") - F.col("mix_start")
    blocks = (
        numbered.withColumn("mix_source", F.struct("source"))
        .join(sources, "mix_source")
        .withColumns({"block": F.floor(at / block_rows).cast("long"), "mix_place": at % block_rows})
        .withColumn("cycle_block", (F.col("block") % F.col("cycle_parts")).cast("int"))
        .join(slots, ["mix_source", "cycle_block"])
    )
    return blocks.selectExpr(
        "doc_id", "source", "block",
        "block * cycle_length div cycle_parts as release",
        "cast(ceil((block + 1) * cycle_length / cycle_parts) as long) as deadline",
        "block div cycle_parts * cycle_length + cycle_slot as slot",
        f"(block div cycle_parts * cycle_length + cycle_slot) * {block_rows} + mix_place as position",
    )


def with_mix_position(documents: DataFrame, weights: dict[str, float] | None = None, tempering: float = 1.0) -> DataFrame:
    """The documents with ``mix_position``, by which the mix is read. Rows that share a doc_id stay together.
    A column of that name is replaced."""
    documents = documents.drop("mix_position")
    places = mixed(documents, weights, tempering=tempering).groupBy("doc_id").agg(F.min("position").alias("mix_position"))
    places = places.withColumnRenamed("doc_id", "mix_doc_id")
    return documents.join(places, F.col("doc_id").eqNullSafe(F.col("mix_doc_id"))).drop("mix_doc_id")
