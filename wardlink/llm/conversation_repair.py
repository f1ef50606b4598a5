"""Repair the turn structure of conversations at the least cost.

A sound conversation is a system message, which may be missing, followed by
pairs of a user's and an assistant's message; it may also be empty. Rows are kept
(K), given another role (R) or deleted (D), and empty messages are inserted (I).

The cheapest repair is a shortest path through a small graph: a node is a row's
number and what the messages so far end with. An edge's weight is a single large
integer. Its high digits are the cost. Below them every row owns a field of two
letters, padded with zeros at the end: an insertion, if any, and what happens to
the row itself. Adding weights thus writes the audit, and the smallest sum is the
cheapest repair and, among equal costs, the first audit in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.near_duplicates import save

#: Cost of each edit, and what a truncated message adds if it is not deleted.
RETITLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Letters of the audit by their digit; 0 is padding.
LETTERS = "\0DIKR"
FIELD = 6  # bits: two letters of three bits
#: What the messages so far end with: nothing, the system message, a question, an answer.
NOTHING, SYSTEM, QUESTION, ANSWER = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): QUESTION, (SYSTEM, "u"): QUESTION, (QUESTION, "a"): ANSWER, (ANSWER, "u"): QUESTION}
#: The only role that may be inserted or given at each point.
WANTED = {NOTHING: "u", SYSTEM: "u", QUESTION: "a", ANSWER: "u"}
ROLES = {"u": "user", "a": "assistant"}

WHITE = " \t\n\x0b\x0c\r"
SOUND, CUT, USELESS = range(3)


@lru_cache(maxsize=None)
def moves(initial: str, state: int, end: int) -> list[tuple[int, int, int]]:
    """Ways past a row: the point reached, the cost and the audit's field.

    More than one insertion in a row is never cheapest: two can be left out, and
    a lone system message is cheaper deleted than given a pair.
    """
    found = []
    for before, cost, insert in ((end, 0, ""), (AFTER[end, WANTED[end]], INSERT, "I")):
        ways = [("D", before, DELETE)]
        if state != USELESS:
            kept = TRUNCATED if state == CUT else 0
            ways.append(("R", AFTER[before, WANTED[before]], RETITLE + kept))
            if (before, initial) in AFTER:
                ways.append(("K", AFTER[before, initial], kept))
        for letter, after, price in ways:
            first, second = (insert + letter).ljust(2, "\0")
            found.append((after, cost + price, LETTERS.index(first) * 8 + LETTERS.index(second)))
    return found


def cheapest_repair(rows: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of rows, each a role's initial and SOUND, CUT or USELESS."""
    top = FIELD * (len(rows) + 1)
    best = {NOTHING: 0}
    for k, (initial, state) in enumerate(rows, 1):
        reached: dict[int, int] = {}
        for end, weight in best.items():
            for after, cost, field in moves(initial, state, end):
                total = weight + (cost << top) + (field << (top - FIELD * k))
                if after not in reached or total < reached[after]:
                    reached[after] = total
        best = reached
    last = (INSERT << top) + (LETTERS.index("I") << 3)
    ends = [best[end] for end in (NOTHING, ANSWER) if end in best] + ([best[QUESTION] + last] if QUESTION in best else [])
    weight = min(ends)
    fields = (weight & ((1 << top) - 1)).to_bytes(top // 8 + 1, "big")
    bits = "".join(f"{byte:08b}" for byte in fields)[-top:]
    return weight >> top, "".join(LETTERS[int(bits[i : i + 3], 2)] for i in range(0, top, 3)).replace("\0", "")


_remembered = lru_cache(maxsize=10_000)(lambda rows: cheapest_repair(list(rows)))


def in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's rows in one task, by turn (nulls first), then role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *[c for c in ("part", "turn", "role", "text") if c in rows.columns])


def to_batch(rows: list[tuple], key: pa.DataType, **types: pa.DataType) -> pa.RecordBatch:
    """Rows that begin with a conversation's id as an Arrow batch."""
    columns = zip(*rows) if rows else [()] * (len(types) + 1)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [key, *types.values()])], ["conv_id", *types])


def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest repair of each conversation, from its rows in order; only a few bytes of each row are kept."""
    types = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()) | {"audit": pa.string()}
    conversation, rows, seen, turns, faults = None, [], set(), set(), {}

    def finish() -> tuple:
        cost, audit = _remembered(tuple(rows)) if len(rows) <= 64 else cheapest_repair(rows)
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:]))
        return conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit

    for batch in batches:
        found, kind = [], batch.schema.field("conv_id").type
        for key, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if key != conversation or not rows:
                if rows:
                    found.append(finish())
                conversation, rows, seen, turns, faults = key, [], set(), set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            if turn is not None:
                turns.add(turn)
            said = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
            fault, bare = None, text.rstrip(WHITE)
            if not bare:
                fault = "blank"
            elif said in seen:
                fault = "duplicate"
            elif bare[-1] not in ".!?":
                fault = "truncated"
            seen.add(said)
            if fault:
                faults[fault] += 1
            rows.append((role[:1], SOUND if not fault else CUT if fault == "truncated" else USELESS))
        yield to_batch(found, kind, **types)
    if rows:
        yield to_batch([finish()], kind, **types)


def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its rows."""
    types = {"place": pa.int64(), "role": pa.string(), "text": pa.string()}
    conversation, letters, end, place, found, kind = None, iter(""), NOTHING, 0, [], None

    def insert() -> None:
        nonlocal end, place
        found.append((conversation, place, ROLES[WANTED[end]], ""))
        end, place = AFTER[end, WANTED[end]], place + 1

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for key, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                for _ in letters:  # what follows a conversation's last row is an insertion
                    insert()
                conversation, letters, end, place = key, iter(audit), NOTHING, 0
                continue
            letter = next(letters)
            if letter == "I":
                insert()
                letter = next(letters)
            if letter != "D":
                role = role if letter == "K" else ROLES[WANTED[end]]
                found.append((conversation, place, role, text))
                end, place = AFTER[end, role[0]], place + 1
        yield to_batch(found, kind, **types)
        found.clear()
    for _ in letters:
        insert()
    if found:
        yield to_batch(found, kind, **types)


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on conversations, and their repaired messages.

    `rows` has conv_id, turn, role and text; other columns are left out. A null role
    or text is a single space, thus no role or a blank text; a null turn comes first;
    rows without a conv_id are one conversation. Rows of equal turn are taken by role
    and text. Blank texts and repetitions of an earlier role and text are deleted.

    The first table has a row per conversation: gaps (turns missing between the
    first and the last), blank, duplicate and truncated (rows by their first fault),
    illegal (neighbours whose roles don't follow each other), cost and audit. The
    second has conv_id, place, role and text; rows of a conversation are neighbours,
    in order. A conversation of any length passes through its task row by row.
    """
    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), space("role"), space("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    reports = save(in_order(rows).mapInArrow(examine, f"conv_id {kind}, {counts}, audit string"), "conversation-reports")
    marked = reports.select("conv_id", "audit", F.lit(0).alias("part")).unionByName(rows.withColumn("part", F.lit(1)), allowMissingColumns=True)
    return reports, in_order(marked).mapInArrow(edit, f"conv_id {kind}, place long, role string, text string")


def digest(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of role:text, from repaired messages in order; columns conv_id and repaired_sha256."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, kind = None, None, None
        for batch in batches:
            found, kind = [], batch.schema.field("conv_id").type
            for key, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if state:
                        found.append((conversation, state.hexdigest()))
                    conversation, state = key, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield to_batch(found, kind, repaired_sha256=pa.string())
        if state:
            yield to_batch([(conversation, state.hexdigest())], kind, repaired_sha256=pa.string())

    return messages.mapInArrow(run, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
