"""Render conversations for training after repairing their turns at the least cost.

An automaton says which turns may follow each other: a system turn only at the
start, then user and assistant in turn; a conversation may end after either.
Dynamic programming finds the cheapest repair: merge a turn into the one before
(1), insert an empty turn (2) or give a turn another role (3; 1 if its role is
null or unknown).  Equally cheap repairs are told apart at the last turn where their
roles differ, in the order system, user, assistant.

Turns stand in the order of ``turn``, null last, then role and text; exact copies
of a row with a turn number are one turn.  A null text is empty.  Conversations without an id are one
conversation.  Long ones are repaired and rendered in parts of ``PART`` turns, whatever
their turn numbers: the cost of a part is a small matrix from its entry state to its
exit state, so that no task needs all turns of a conversation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlake.llm.tables import read, small_side, store

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = 3, 0, 1, 2
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1
PART = 512
ORDER = ("untold", "turn", "role", "text")
NONE = 10**9


def _steps() -> dict[tuple[int, int], tuple[int, str, tuple[int, ...]]]:
    """Cheapest way from one turn's role to the next: cost, kind and inserted roles."""
    out = {}
    for a in FOLLOWS:
        for b in range(3):
            ways = [(0, "keep", ())] * (b in FOLLOWS[a]) + [(MERGE, "merge", ())] * (a == b)
            ways += [(INSERT, "insert", (x,)) for x in FOLLOWS[a] if b in FOLLOWS[x]]
            if ways:
                out[a, b] = min(ways)
    return out


STEPS = _steps()


def role_cost(role: str | None, new: int) -> int:
    return NAME if role not in ROLES else RELABEL * (role != ROLES[new])


def _forward(roles: list[str | None], cost: list[int]) -> tuple[list[int], list[list[int]]]:
    """Least cost of each state after all ``roles``, and for each turn where its states came from."""
    came = []
    for role in roles:
        new, back = [NONE] * 4, [0] * 4
        for (a, b), (step, _, _) in STEPS.items():
            total = cost[a] + step + role_cost(role, b)
            if total < new[b]:
                new[b], back[b] = total, a
        cost = new
        came.append(back)
    return cost, came


def _way(came: list[list[int]], leave: int) -> list[int]:
    """The states before, between and after the turns on the way to ``leave``."""
    states = [leave]
    for back in reversed(came):
        states.append(back[states[-1]])
    return states[::-1]


def part_matrix(roles: list[str | None]) -> list[int]:
    """Least cost from each entry state to each exit state, row by row, and then the entries' ranks.

    Where two entries lead to an exit at the same total cost, the one of lower rank is
    taken: the choice that the whole conversation, not cut into parts, would have led to.
    """
    runs = [_forward(roles, [0 if s == entry else NONE for s in range(4)]) for entry in range(4)]
    ranks = np.zeros((4, 4), dtype=int)
    for leave in range(4):
        # _forward meets the start first, then system, user and assistant.
        turned = [[(s + 1) % 4 for s in reversed(_way(came, leave)[1:])] + [(entry + 1) % 4] for entry, (_, came) in enumerate(runs)]
        for rank, entry in enumerate(sorted(range(4), key=turned.__getitem__)):
            ranks[entry, leave] = rank
    return [c for cost, _ in runs for c in cost] + ranks.ravel().tolist()


def boundary_states(matrices: list[list[int]]) -> tuple[list[int], int]:
    """The states at the parts' borders on the cheapest way, and its cost; the end may be any turn but system."""
    cost, came = np.array([NONE] * 3 + [0]), []
    for m in matrices:
        steps, ranks = np.asarray(m).reshape(2, 4, 4)
        ways = cost[:, None] + steps
        came.append((ways * 4 + ranks).argmin(0))
        cost = np.minimum(ways.min(0), NONE)
    cost = cost + np.array([INSERT, 0, 0, 0])  # a lone system turn gets an empty user turn
    return _way([list(map(int, back)) for back in came], int(cost.argmin())), int(cost.min())


def render(turns: list[tuple[str | None, str | None]], entry: int, leave: int, last: bool) -> tuple[str, int, int, int]:
    """Text of a part's (role, text) turns between two border states, and its merged, inserted and relabelled turns."""
    roles = [role for role, _ in turns]
    came = _forward(roles, [0 if s == entry else NONE for s in range(4)])[1]
    states = _way(came, leave)
    out, merged, inserted, relabelled = [], 0, 0, 0
    for (role, text), a, b in zip(turns, states, states[1:]):
        _, kind, extra = STEPS[a, b]
        body = (text or "").replace("<|im_", "< |im_")
        close = "" if a == START else "<|im_end|>\n"
        if kind == "merge":
            out.append("\n" + body)
        else:
            out += [close, *(f"<|im_start|>{ROLES[x]}\n<|im_end|>\n" for x in extra), f"<|im_start|>{ROLES[b]}\n", body]
        merged, inserted, relabelled = merged + (kind == "merge"), inserted + len(extra), relabelled + (role != ROLES[b])
    if last:
        out.append("<|im_end|>\n" + f"<|im_start|>{ROLES[USER]}\n<|im_end|>\n" * (leave == SYSTEM))
        inserted += leave == SYSTEM
    return "".join(out), merged, inserted, relabelled


def in_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """The ``turns``, without copies, with ``untold`` (no turn number) and ``block``, their part of the conversation, from 0.

    Only conversations with more than ``part_turns`` rows are sorted, by ranges that may cut them anywhere.
    """
    turns = turns.select("conv_id", F.col("turn").isNull().alias("untold"), "turn", "role", "text")
    once = lambda rows: rows.withColumn("own", F.when(F.col("untold"), F.monotonically_increasing_id())).distinct().drop("own")
    sizes = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    long = store(sizes.where(F.col("n") > part_turns).select(F.col("conv_id").alias("long_id")), "long-conversations")
    whole = F.lit(0).cast("long").alias("block")
    if long.isEmpty():
        return once(turns).select("*", whole)
    long, same = small_side(long), F.col("conv_id").eqNullSafe(F.col("long_id"))
    short = once(turns.join(long, same, "left_anti")).select("*", whole)
    ranged = once(turns.join(long, same, "left_semi")).repartitionByRange("conv_id", *ORDER)
    ranged = store(ranged.withColumn("range", F.spark_partition_id()), "long-conversations-by-range")
    before = F.sum("n").over(W.partitionBy("in_conv").orderBy("in_range").rowsBetween(W.unboundedPreceding, -1))
    offsets = ranged.groupBy(F.col("conv_id").alias("in_conv"), F.col("range").alias("in_range")).agg(F.count(F.lit(1)).alias("n"))
    offsets = small_side(offsets.withColumn("before", F.coalesce(before, F.lit(0))))
    place = F.row_number().over(W.partitionBy("conv_id", "range").orderBy(*ORDER))
    placed = ranged.withColumn("place", place).join(offsets, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("range") == F.col("in_range")))
    return short.union(placed.select("conv_id", *ORDER, F.floor((F.col("before") + F.col("place") - 1) / part_turns).alias("block")))


def format_chats(turns: DataFrame, part_turns: int = PART) -> DataFrame:
    """One row per conversation and part: conv_id, part, text, the conversation's cost and the part's repairs.

    The parts of a conversation, joined in order, are its text; nearly all have one.
    """

    @pandas_udf("array<int>")
    def costs(roles: pd.Series) -> pd.Series:
        return pd.Series([part_matrix(list(r)) for r in roles])

    @pandas_udf("struct<states: array<int>, cost: int>")
    def borders(parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([boundary_states([p["costs"] for p in ps]) for ps in parts], columns=["states", "cost"])

    @pandas_udf("struct<text: string, n_merged: int, n_inserted: int, n_relabelled: int>")
    def rendered(said: pd.Series, entry: pd.Series, leave: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = [render([(t["role"], t["text"]) for t in ts], a, b, z) for ts, a, b, z in zip(said, entry, leave, last)]
        return pd.DataFrame(rows, columns=["text", "n_merged", "n_inserted", "n_relabelled"])

    parts = in_parts(turns, part_turns).groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(F.struct(*ORDER))).alias("said"))
    matrices = parts.select("conv_id", F.struct("block", costs("said.role").alias("costs")).alias("part"))
    chats = matrices.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    chats = chats.select(F.col("conv_id").alias("of"), borders("parts").alias("way"), F.col("parts.block").alias("blocks"))
    chats = chats.select("of", "way", F.size("blocks").alias("n"), F.posexplode("blocks").alias("part", "at"))
    found = parts.join(chats, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    text = rendered("said", F.get("way.states", F.col("part")), F.get("way.states", F.col("part") + 1), F.col("part") + 1 == F.col("n"))
    return found.select("conv_id", "part", F.col("way.cost").alias("cost"), text.alias("made")).select("conv_id", "part", "cost", "made.*")


def chats_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed conversation, repaired and rendered."""
    return format_chats(read(spark, root, "conversations"))
