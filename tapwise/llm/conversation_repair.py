"""Repairs the structure of conversations by the cheapest edits.

A repaired conversation is empty, or it has an optional system turn and then pairs of a user and an
assistant turn, told by the first letters of the roles. Turns may be kept, get another role, be deleted or be
inserted, each at its cost; blank and repeated turns must go, and a truncated turn costs extra if it stays.

Equal neighbouring turns (same role letter and fault) form runs. A turn maps the least costs behind it
to those before it, which is a small min-plus matrix, so a run of any length is passed by a few cached powers
of its matrix. The edits are then read off from the front; of equally cheap ones the first in ASCII order wins.

All turns of a conversation go to one partition, sorted, each twice: first without its text, to find
faults and edits, then with it, to write the result. So texts stream by, however long a conversation is;
what is held is one letter per turn and a digest per distinct turn.

Defined cases: a null role or text counts as empty; turns without number come first; turns of one number are
ordered by role and digest; a null conversation id is one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwise.llm.chunks import chunk_count

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = [USER, USER, ASSISTANT, USER]  # the turn that a state expects
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
MUST_GO = "-"  # a symbol is this, or the letter of the role, in upper case if the turn is truncated
LEGAL = {"su", "ua", "au"}
NEVER = float("inf")
REPORT = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
])

Costs = tuple[float, ...]


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in a state, in ASCII order: letter, cost and the state behind it."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        extra = TRUNCATED if symbol.isupper() else 0
        if (state, symbol.lower()) in KEPT:
            yield "K", extra, KEPT[state, symbol.lower()]
        yield "R", REROLE + extra, NEXT[state]


def with_inserts(costs: Costs) -> Costs:
    """The least of these costs that a state reaches by inserting turns."""
    for _ in range(len(NEXT)):
        costs = tuple(min(c, INSERT + costs[NEXT[q]]) for q, c in enumerate(costs))
    return costs


END = with_inserts((0, NEVER, NEVER, 0))


@lru_cache(maxsize=4096)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Least cost from state to state over ``2**k`` turns with this symbol, inserts before each included."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][to] for m in range(4)) for to in range(4)) for row in half)
    steps = [[min([c for _, c, behind in choices(symbol, q) if behind == to], default=NEVER) for q in range(4)] for to in range(4)]
    return tuple(zip(*(with_inserts(tuple(column)) for column in steps)))


def before(symbol: str, length: int, costs: Costs) -> Costs:
    """Least costs in front of a run, from those behind it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            costs = tuple(min(c + v for c, v in zip(row, costs)) for row in power(symbol, k))
    return costs


@lru_cache(maxsize=1 << 16)
def unrolled(symbol: str, length: int, state: int, costs: Costs) -> tuple[str, int]:
    """First of the cheapest edits of a run, and the state behind it; ``costs`` hold behind the run, the least being 0."""
    if length > 1:
        half = length // 2
        first, state = unrolled(symbol, length - half, state, relative(before(symbol, half, costs)))
        rest, state = unrolled(symbol, half, state, costs)
        return first + rest, state
    here, letters = before(symbol, 1, costs), ""
    while True:
        options = [(letter, c + costs[to], to) for letter, c, to in choices(symbol, state)]
        letter, _, to = min((o for o in [*options, ("I", INSERT + here[NEXT[state]], NEXT[state])] if o[1] == here[state]))
        letters, state = letters + letter, to
        if letter != "I":
            return letters, state


def relative(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the edits (Delete, Insert, Keep, Rerole) of a conversation given by its runs."""
    behind = [END]
    for symbol, length in reversed(runs):
        behind.append(before(symbol, length, behind[-1]))
    cost, state, parts = behind.pop()[START], START, []
    for (symbol, length), costs in zip(runs, reversed(behind)):
        letters, state = unrolled(symbol, length, state, relative(costs))
        parts.append(letters)
    return int(cost), "".join(parts) + "I" * int(END[state] // INSERT)


def examine(turns: Iterable[tuple]) -> dict:
    """Faults of a conversation and its cheapest edits, from (turn, role, digest, last) rows; a row without digest is no turn."""
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    first = last_turn = None
    numbers, seen, letter, symbols = 0, set(), None, []
    for turn, role, digest, last in turns:
        if digest is None:
            continue
        if turn is not None and turn != last_turn:
            first, last_turn, numbers = (turn if first is None else first), turn, numbers + 1
        found["illegal"] += letter is not None and letter + role[:1] not in LEGAL
        letter = role[:1]
        fault = "blank" if not last else "duplicate" if (role, digest) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, digest))
        if fault:
            found[fault] += 1
        known = letter if letter and letter in "sua" else "o"
        symbols.append(MUST_GO if fault in ("blank", "duplicate") else known.upper() if fault else known)
    if numbers:
        found["gaps"] = last_turn - first + 1 - numbers
    cost, audit = cheapest_edits(tuple((s, sum(1 for _ in run)) for s, run in groupby(symbols)))
    return found | {"cost": cost, "audit": audit}


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of the repaired conversation."""
    state = START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = KEPT[state, role[:1]] if edit == "K" else NEXT[state]
        yield (role if edit == "K" else ROLES[state]), text


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, dict, Iterator[tuple[str, str]]]]:
    """Id, findings and repaired turns of each conversation; the turns must be read before the next one."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, own in groupby(rows, lambda r: r[0]):
        passes = groupby(own, lambda r: r[1])
        found = examine(r[2:6] for r in next(passes)[1])
        texts = ((r[3], r[6]) for _, group in passes for r in group)
        yield conv_id, found, edited(texts, found["audit"])


def in_order(turns: DataFrame, lost: str | None) -> DataFrame:
    """Turns by conversation, first all without text, then all with it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.when(~F.col(lost) if lost else F.lit(True), F.unhex(F.md5(text.cast("binary")))).alias("digest"), text.alias("text"),
    )
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    passes = F.array(
        F.struct(F.lit(0).alias("pass"), last.alias("last"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(1).alias("pass"), F.lit(None).cast("string").alias("last"), F.col("text")),
    )
    both = rows.withColumn("passes", F.explode(passes)).filter("digest IS NOT NULL OR passes.pass = 0")
    return (
        both.select("conv_id", "passes.pass", "turn", "role", "digest", "passes.last", "passes.text")
        .repartition(chunk_count(turns), "conv_id").sortWithinPartitions("conv_id", "pass", "turn", "role", "digest")
    )


def repair_report(turns: DataFrame, lost: str | None = None) -> DataFrame:
    """Faults, cost and letters of the cheapest edits, and hash of the repaired ``role:text`` lines of each conversation.

    ``lost`` names a boolean column that marks turns of which only the conversation is known; they keep a
    conversation in the result, with zeros and an empty audit if no other turn is left.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> Iterator[dict]:
            for conv_id, found, repaired in conversations(batches):
                digest, between = sha256(), b""
                for role, text in repaired:
                    digest.update(between + role.encode() + b":" + text.encode())
                    between = b"\n"
                yield {"conv_id": conv_id, **found, "repaired_sha256": digest.hexdigest()}

        rows = report()
        while part := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(part, REPORT)

    return in_order(turns, lost).mapInArrow(
        task, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in REPORT)
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn (from 0), role and text of every turn of the repaired conversations."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, turn, *own) for conv_id, _, repaired in conversations(batches) for turn, own in enumerate(repaired))
        while part := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

    return in_order(turns, None).mapInArrow(task, "conv_id long, turn long, role string, text string")
