"""Dialogue repair against a search over whole edit sequences.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from tessera.llm.dialogue_repair import Repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def best_repair(rows):
    """(cost, letters, repaired turns) of the cheapest repair, by trying every edit."""
    found = {"": (0, "", [])}
    legal = re.compile("(s?(ua)*u?)?")

    def offer(into, cost, letters, turns):
        initials = "".join(t[0][:1] for t in turns)
        if not legal.fullmatch(initials):
            return
        # what follows depends only on where in the pattern the turns end
        state = initials[-1:] if initials else ""
        if state not in into or (cost, letters) < into[state][:2]:
            into[state] = (cost, letters, turns)

    def inserts(into):
        for _ in range(4):
            for cost, letters, turns in list(into.values()):
                for role in ("user", "assistant"):
                    offer(into, cost + 3, letters + "I", [*turns, (role, "")])
        return into

    found = inserts(found)
    seen = set()
    for role, text in rows:
        after = {}
        ink = re.sub("[\x20\x09-\x0D]", "", text)
        gone = not ink or (role, text) in seen
        seen.add((role, text))
        extra = 0 if gone or ink[-1] in ".!?" else 3
        for cost, letters, turns in found.values():
            offer(after, cost + 4, letters + "D", turns)
            if not gone:
                offer(after, cost + extra, letters + "K", [*turns, (role, text)])
                for other in ("user", "assistant"):
                    offer(after, cost + 3 + extra, letters + "R", [*turns, (other, text)])
        found = inserts(after)
    return min(v for k, v in found.items() if k in ("", "a"))


def random_dialogue(draw):
    texts = ["Yes.", "No!", "Why?", "It stops", " ", "", "a\n", "Fine. ", "é."]
    roles = draw.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", "tool", " "]])
    return [(draw.choice(roles), draw.choice(texts) if draw.random() < 0.4 else f"t{draw.random()}.")
            for _ in range(draw.randint(0, 14))]


def test_report_equals_a_search_over_all_edits(spark):
    draw = random.Random(5)
    dialogues = {i: random_dialogue(draw) for i in range(400)}
    rows = [(i, n, r, t, "clash") for i, turns in dialogues.items() for n, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {i for i, turns in dialogues.items() if turns}
    for i, row in got.items():
        cost, letters, turns = best_repair(dialogues[i])
        text = "\n".join(f"{r}:{t}" for r, t in turns)
        assert (row.cost, row.audit) == (cost, letters), dialogues[i]
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(dialogues[i], dialogues[i][1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_faults_and_edits_of_one_dialogue(spark):
    rows = [(1, None, "system", "Be kind.", None), (1, 2, "user", "Hi.", None),
            (1, 2, "user", "Hi.", None), (1, 5, "assistant", "Well", None), (1, 6, "user", None, None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    report = repair_report(turns).first()
    assert report[:8] == (1, 2, 1, 1, 1, 1, 11, "KKDKD")
    edits = repaired_turns(turns).orderBy("position").collect()
    assert [(e.edit, e.turn, e.role, e.text) for e in edits if e.edit != "D"] == [
        ("K", None, "system", "Be kind."), ("K", 2, "user", "Hi."), ("K", 5, "assistant", "Well")]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def test_settled_edits_leave_the_search():
    search = Repair()
    longest = settled = 0
    for i in range(20_000):
        role = "user" if i % 2 == 0 or i % 97 == 0 else "assistant"
        settled += sum(1 for _ in search.add(i, role, f"{i}.", False, False))
        longest = max(longest, i + 1 - settled)
    rest = list(search.finish())
    assert longest < 300 and settled + len(rest) >= 20_000
