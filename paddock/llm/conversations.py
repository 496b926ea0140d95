"""Repairs the order of roles in conversations with the cheapest edits.

A sound conversation may open with one system turn and then alternates between
user and assistant, ending with the assistant. Turns can be kept, given another
role, or deleted, and empty turns can be inserted. Which edits are cheapest
depends only on the turns' roles and faults, so each conversation is written as
a short string of symbols, and only these strings leave the JVM.

The search is depth-first with an explicit stack. A lower bound on what the
remaining turns cost and the best repair found so far cut off branches, as does
a cheaper way to the same place. Edits are tried in the order of their letters,
so of equally cheap repairs the first one found is the one that sorts first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
# Added for a turn that stays although its text breaks off.
BROKEN_OFF = 5

# Which role may follow what came before, by initial, and what then came before.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = {"", "a"}
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"

PLAN = "cost long, audit string, plan array<struct<place: int, role: string>>"


def _edits(symbol: str, before: str) -> list[tuple[str, int, str, str | None]]:
    """Edits of a turn as (letter, cost, what then came before, new role), in the order of the letters."""
    edits = [("D", DELETE, before, None)]
    if symbol != "-":
        extra = BROKEN_OFF if symbol.isupper() else 0
        role = symbol.lower()
        if role in FOLLOWS[before]:
            edits.append(("K", KEEP + extra, role, None))
        edits += [("R", REROLE + extra, r, ROLES[r]) for r in FOLLOWS[before] if r in ROLES and r != role]
    return edits


def _insertion(before: str) -> str:
    """The role that an inserted turn has here."""
    return "a" if before == "u" else "u"


def _lower_bounds(symbols: str) -> list[dict[str, int]]:
    """For each place and what came before it, what the turns from there on
    cost at least: their price if the conversation could end after any turn."""
    bounds = [dict.fromkeys(FOLLOWS, 0)]
    for symbol in reversed(symbols):
        after = bounds[-1]
        direct = {before: min(cost + after[then] for _, cost, then, _ in _edits(symbol, before)) for before in FOLLOWS}
        bounds.append({b: min(direct[b], INSERT + direct[_insertion(b)]) for b in FOLLOWS})
    return bounds[::-1]


def cheapest_repair(symbols: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """The cheapest edits of a conversation: their cost, their letters (Keep,
    Rerole, Delete, Insert), and the repaired turns as (place of the original
    turn from 0, new role). Of equally cheap repairs, the letters that sort
    first win.

    Each symbol is a turn: s, u, a or x for its role (x: any other), in upper
    case if its text breaks off, or - if it must go.
    """
    bounds = _lower_bounds(symbols)
    # Two insertions complete whatever the bound leaves open.
    best, found = bounds[0][""] + 2 * INSERT + 1, None
    cheapest: dict[tuple[int, str], int] = {}
    stack: list[tuple] = [(0, "", 0, None)]
    while stack:
        place, before, cost, trail = stack.pop()
        if cost + bounds[place][before] >= best or cost >= cheapest.get((place, before), best):
            continue
        cheapest[place, before] = cost
        if place == len(symbols) and before in ENDS:
            best, found = cost, trail
            continue
        role = _insertion(before)
        branches = [("I", place, role, cost + INSERT, (None, ROLES[role]))]
        if place < len(symbols):
            branches += [(letter, place + 1, then, cost + price, (place, new)) for letter, price, then, new in _edits(symbols[place], before)]
        for letter, at, then, total, turn in sorted(branches, key=lambda b: b[0], reverse=True):
            stack.append((at, then, total, (trail, letter, turn)))
    letters, turns = [], []
    while found:
        found, letter, turn = found
        letters.append(letter)
        if letter != "D":
            turns.append(turn)
    return best, "".join(reversed(letters)), turns[::-1]


def _repairs(symbols: pd.Series) -> pd.DataFrame:
    # Most conversations share their symbols with others.
    solved = {s: cheapest_repair(s) for s in symbols.unique()}
    rows = [solved[s] for s in symbols]
    return pd.DataFrame(
        {
            "cost": [r[0] for r in rows],
            "audit": [r[1] for r in rows],
            "plan": [[{"place": place, "role": role} for place, role in r[2]] for r in rows],
        }
    )


def repaired(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    Returns one row per conv_id:

    * gaps: turn numbers missing between the first and the last,
    * blank, duplicate, truncated: turns by their first fault. Blank turns have
      no text but white space, duplicates repeat role and text of an earlier
      turn, truncated ones do not end in a full stop, ! or ?,
    * illegal: neighbouring turns whose roles may not follow one another,
    * cost and audit: the cheapest edits, one letter each,
    * repaired: the turns that result, as (role, text).

    Turns are taken by number, null first, then by role and text, so the order
    of input rows does not matter. Null roles and texts count as empty. Rows
    without conv_id form one conversation. ``ids`` names conversations to report
    although they may have no turns left; those have no faults, no cost and no
    edits. No input gives no rows. Other columns are ignored. One conversation
    is repaired in one task and must fit in its memory.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("present", F.lit(True))
    if ids is not None:
        named = ids.select("conv_id").distinct()
        rows = rows.unionByName(named.withColumn("present", F.lit(False)), allowMissingColumns=True)
    space = F.lit(SPACE)
    ending = F.right(F.rtrim("text", space), F.lit(1))
    blank = F.btrim("text", space) == ""
    # One shuffle serves both the search for repeats and the grouping.
    rows = rows.repartition("conv_id").withColumn(
        "again", F.expr("row_number() over (partition by conv_id, role, text order by turn nulls first) > 1")
    )
    fault = F.when(blank, "blank").when(F.col("again"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated")
    turn = F.struct("turn", "role", "text", "again", fault.alias("fault"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(F.col("present"), turn))).alias("turns"))
    numbers = "array_compact(transform(turns, t -> t.turn))"
    initial = "if(left(t.role, 1) in ('s', 'u', 'a'), left(t.role, 1), 'x')"
    symbols = f"""array_join(transform(turns, t -> case when t.fault in ('blank', 'duplicate') then '-'
                  when t.fault = 'truncated' then upper({initial}) else {initial} end), '')"""
    described = grouped.select(
        "conv_id",
        "turns",
        F.expr(f"coalesce(array_max({numbers}) - array_min({numbers}) + 1 - size(array_distinct({numbers})), 0L)").alias("gaps"),
        *[F.expr(f"cast(size(filter(turns, t -> t.fault = '{f}')) as long)").alias(f) for f in ("blank", "duplicate", "truncated")],
        F.expr(
            "cast(size(filter(turns, (t, i) -> i > 0 and concat(left(get(turns, i - 1).role, 1), left(t.role, 1)) not in ('su', 'ua', 'au'))) as long)"
        ).alias("illegal"),
        F.pandas_udf(_repairs, PLAN)(F.expr(symbols)).alias("repair"),
    )
    result = F.expr(
        "transform(repair.plan, p -> named_struct('role', coalesce(p.role, turns[p.place].role), 'text', if(p.place is null, '', turns[p.place].text)))"
    )
    return described.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", result.alias("repaired")
    )
