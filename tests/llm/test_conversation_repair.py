"""Repairs against a search through every possible repair; all rows are made up for the tests."""

import hashlib
import itertools
import re

from wardlink.llm import conversation_repair as R


def every_repair(rows):
    """(cost, audit) of each way to mend the rows, with up to two insertions before, between and after them."""
    ways = [[("K", 0), ("Ru", 3), ("Ra", 3), ("D", 4)] if state != R.USELESS else [("D", 4)] for _, state in rows]
    inserts = ["", "u", "a", "ua", "au"]
    for choice in itertools.product(*ways):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            roles, audit, cost = "", "", 0
            for (initial, state), (way, price), before in zip(rows, choice, added):
                roles, audit, cost = roles + before, audit + "I" * len(before), cost + 3 * len(before)
                roles += "" if way == "D" else initial if way == "K" else way[1]
                audit, cost = audit + way[0], cost + price + (3 if way != "D" and state == R.CUT else 0)
            roles, audit, cost = roles + added[-1], audit + "I" * len(added[-1]), cost + 3 * len(added[-1])
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit


def test_cheapest_repair_equals_a_search_through_all():
    kinds = list(itertools.product("sua ", range(3)))
    longer = ["sau", "uua", "aau", "usa", "ss ", "aua"]
    cases = [[], *([k] for k in kinds), *itertools.product(kinds[::2], repeat=2), *([(c, (i + k) % 3 % 2) for k, c in enumerate(roles)] for i, roles in enumerate(longer))]
    for rows in cases:
        assert R.cheapest_repair(list(rows)) == min(every_repair(list(rows)))


def test_long_conversations():
    cost, audit = R.cheapest_repair([("u", R.SOUND), ("a", R.SOUND)] * 2000 + [("u", R.SOUND)])
    assert (cost, audit) == (3, "K" * 4001 + "I")


def test_messages_and_reports(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello."),
        (2, 0, "user", "Cut of"), (2, None, "user", "Is it?"), (2, 1, "assistant", "Yes."), (2, 1, "assistant", "Yes."),
        (3, 0, None, "Who?"), (3, 1, "user", None), (3, 2, "assistant", " \n"),
        (None, 5, "user", "Alone?"), (None, 6, "assistant", "No."), (2**60, 0, "user", "A."), (2**60 + 1, 0, "user", "B."),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, part int")
    reports, messages = R.repair(table)
    found = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert found == {
        1: (2, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 0, 1, 1, 2, 8, "KDKD"),
        3: (0, 2, 0, 0, 1, 12, "DDD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        2**60: (0, 0, 0, 0, 0, 3, "KI"),
        2**60 + 1: (0, 0, 0, 0, 0, 3, "KI"),
    }
    said = {}
    for r in messages.orderBy("place").collect():
        said.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert said == {
        1: ["system:Be brief.", "user:Hi!", "assistant:Hello."],
        2: ["user:Is it?", "assistant:Yes."],
        None: ["user:Alone?", "assistant:No."],
        2**60: ["user:A.", "assistant:"],
        2**60 + 1: ["user:B.", "assistant:"],
    }
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in R.digest(messages).collect()}
    assert hashes == {key: hashlib.sha256("\n".join(lines).encode()).hexdigest() for key, lines in said.items()}


def test_empty_table(spark):
    reports, messages = R.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.isEmpty() and messages.isEmpty() and R.digest(messages).isEmpty()
