import random
import re
from functools import lru_cache
from hashlib import md5, sha256

from tapwise.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, lost boolean, audit string, digest int"
EMPTY = sha256(b"").hexdigest()


def plain(rows: list[tuple]) -> tuple:
    """Findings and repaired text of one conversation's (turn, role, text) rows, edit by edit without runs."""
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i: int, initials: str, inserts: int) -> tuple:
        """Least (cost, letters, lines) from turn i on, behind roles with these initials."""
        options, initials = [], re.sub("^s?(ua)+", "ua", initials)
        wanted = "assistant" if initials[-1:] == "u" else "user"
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", initials):
                options.append((0, "", ()))
        else:
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, initials, 0)
            options.append((cost + 2, "D" + letters, lines))
            if faults[i] in ("", "truncated"):
                extra = 5 if faults[i] else 0
                if role and re.fullmatch("s?(ua)*u?", initials + role[0]):
                    cost, letters, lines = best(i + 1, initials + role[0], 0)
                    options.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
                cost, letters, lines = best(i + 1, initials + wanted[0], 0)
                options.append((cost + 1 + extra, "R" + letters, (f"{wanted}:{text}", *lines)))
        if inserts < 3:
            cost, letters, lines = best(i, initials + wanted[0], inserts + 1)
            options.append((cost + 5, "I" + letters, (f"{wanted}:", *lines)))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, "\n".join(lines))


def test_matches_plain_search_over_edits(spark):
    # roles and texts are made up for the test
    rng, rows, expected = random.Random(4), [], {}
    for conv in range(400):
        own = []
        for turn in range(rng.randrange(1, 11)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""])
            own.append((turn * rng.choice([1, 1, 2]) if conv % 7 else None, role, rng.choice(["", " \n", "Yes.", "No", "Why? ", f"é {turn}.", f"cut {turn}"])))
        key = lambda r: (r[0] is not None, r[0] or 0, r[1], md5(r[2].encode()).digest())
        expected[conv] = plain(sorted(own, key=key))
        rows += [(conv, *r, False, "x", 1) for r in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, lost="lost").collect()}
    assert got == {c: (*e[:-1], sha256(e[-1].encode()).hexdigest()) for c, e in expected.items()}
    texts = {}
    for r in repaired_turns(turns).orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {c: "\n".join(lines) for c, lines in texts.items()} == {c: e[-1] for c, e in expected.items() if e[-1]}


def test_long_runs_and_long_texts(spark):
    rows = [(1, i, "user", f"Question {i}?", False, "", 0) for i in range(3000)] + [(2, i, "user", "x" * 200_000 + ".", False, "", 0) for i in range(40)]
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].audit == "KR" * 1500 and got[1].cost == 1500 and got[1].illegal == 2999
    assert got[2].duplicate == 39 and got[2].audit == "D" * 40 and got[2].repaired_sha256 == EMPTY


def test_nulls_lost_turns_and_empty_table(spark):
    rows = [(None, None, None, None, False, "", 0), (5, 3, "user", "Gone.", True, "", 0), (6, 1, "user", "Hi!", False, "", 0), (6, 2, "assistant", "Ho.", True, "", 0)]
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA), lost="lost").collect()}
    assert got[None] == (0, 1, 0, 0, 0, 2, "D", EMPTY)
    assert got[5] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert got[6][5:7] == (2, "D")
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
