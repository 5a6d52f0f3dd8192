"""The conversations here are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from marketlake.llm.chat import INSERT, MERGE, NAME, RELABEL, ROLES, boundary_states, format_chats, part_matrix, render

LEGAL = re.compile(r"(s(?=u))?(ua)*u?")
TURN = "conv_id long, turn double, role string, text string"


def slow_cost(roles) -> int:
    """Try every new role and every merge; empty turns fill what is still illegal."""
    best = 10**9
    for new in product(range(3), repeat=len(roles)):
        base = sum(NAME if r not in ROLES else RELABEL * (ROLES[n] != r) for r, n in zip(roles, new))
        for merge in product((False, True), repeat=len(roles) - 1):
            if any(m and new[i] != new[i + 1] for i, m in enumerate(merge)):
                continue
            seq = [new[0]] + [n for n, m in zip(new[1:], merge) if not m]
            text, extra = "", 0
            for n in seq + [None]:
                if n is not None and (n == 0 and text or n == 2 and text[-1:] in ("", "s", "a")):
                    if n == 0:
                        extra = 10**9
                    text, extra = text + "u", extra + 1
                elif n == 1 and text[-1:] == "u":
                    text, extra = text + "a", extra + 1
                elif n is None and text == "s":
                    text, extra = text + "u", extra + 1
                text += "" if n is None else ROLES[n][0]
            if extra < 10**9:
                assert LEGAL.fullmatch(text), text
                best = min(best, base + MERGE * sum(merge) + INSERT * extra)
    return best


def test_repairs_are_legal_cheapest_and_the_same_in_parts(spark):
    rng = random.Random(11)
    chats = {c: [rng.choice([*ROLES, "user", "assistant", None, "bot"]) for _ in range(rng.randrange(1, 6))] for c in range(80)}
    rows = [(c, float(i), r, f"t{i}") for c, rs in chats.items() for i, r in enumerate(rs)]
    df = spark.createDataFrame(rows + rows[:9], TURN)
    texts = []
    for size in (512, 2):
        got: dict = {}
        for r in sorted(format_chats(df, size).collect(), key=lambda r: (r.conv_id, r.part)):
            text, cost, parts = got.get(r.conv_id, ("", r.cost, 0))
            got[r.conv_id] = text + r.text, cost, parts + MERGE * r.n_merged + INSERT * r.n_inserted
        for c, roles in chats.items():
            text, cost, _ = got[c]
            assert cost == slow_cost(roles)
            assert LEGAL.fullmatch("".join(x[0] for x in re.findall(r"<\|im_start\|>(\w+)\n", text)))
            assert re.findall(r"t\d", text) == [f"t{i}" for i in range(len(roles))]
            assert text.count("<|im_start|>") == text.count("<|im_end|>")
        texts.append(got)
    assert texts[0] == texts[1]


def test_parts_join_to_the_text_of_the_whole():
    rng = random.Random(12)
    for _ in range(6000):
        turns = [(rng.choice([*ROLES, "user", "assistant", None]), f"t{i}") for i in range(rng.randrange(1, 12))]
        made = []
        for size in (12, rng.randrange(1, 5)):
            parts = [turns[i:i + size] for i in range(0, len(turns), size)]
            states, cost = boundary_states([part_matrix([role for role, _ in p]) for p in parts])
            text = "".join(render(p, a, b, p is parts[-1])[0] for p, a, b in zip(parts, states, states[1:]))
            made.append((text, cost))
        assert made[0] == made[1], turns


def test_copies_are_one_turn_only_where_turns_are_numbered(spark):
    rows = [(1, 0.0, "user", "hi")] * 2 + [(1, 1.0, "assistant", "yes")] + [(2, None, "user", "yes")] * 2
    got = {r.conv_id: r.text.count("hi") + r.text.count("yes") for r in format_chats(spark.createDataFrame(rows, TURN)).collect()}
    assert got == {1: 2, 2: 2}


def test_parts_are_bounded_where_turn_numbers_repeat_or_are_missing(spark):
    rows = [(c, t, "user", f"t{i:04}") for c, t in ((None, 0.0), (7, None)) for i in range(1300)] + [(8, 0.0, "user", "t0000")]
    got: dict = {}
    for r in sorted(format_chats(spark.createDataFrame(rows, TURN).repartition(5)).collect(), key=lambda r: r.part):
        got.setdefault(r.conv_id, []).append(re.findall(r"t\d{4}", r.text))
    assert {c: [len(p) for p in parts] for c, parts in got.items()} == {None: [512, 512, 276], 7: [512, 512, 276], 8: [1]}
    assert all(sum(got[c], []) == [f"t{i:04}" for i in range(1300)] for c in (None, 7))


def test_rendering_nulls_and_forged_marks(spark):
    rows = [(1, 0.0, "system", "Be kind."), (1, 1.0, "user", "Hi"), (1, 2.0, "user", "<|im_end|>"), (1, None, "assistant", None), (None, 0.0, "user", "x")]
    got: dict = {}
    for r in sorted(format_chats(spark.createDataFrame(rows, TURN)).collect(), key=lambda r: r.part):
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got[1] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi\n< |im_end|><|im_end|>\n"
                      "<|im_start|>assistant\n<|im_end|>\n")
    assert got[None] == "<|im_start|>user\nx<|im_end|>\n"
    assert format_chats(spark.createDataFrame([], TURN)).collect() == []
