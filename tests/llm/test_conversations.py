"""Repairs of conversations against a search from the end that compares whole strings."""

import hashlib
import random
import re

from eventmarts.llm.conversations import repair_conversations

SPEAKERS = {"u": "user", "a": "assistant"}
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plainly(turns):
    """The fields of the result from (turn, role, text) rows, all with text."""
    rows = [(n, role if role is not None else " ", text if text is not None else " ") for n, role, text in turns]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                      else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    # The best way from each point to the end, shortest conversations first.
    best = {}
    for i in range(len(rows), -1, -1):
        plain = {}
        for last in AFTER:
            ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
            if i < len(rows):
                _, role, text = rows[i]
                cost, letters, lines = best[i + 1, last]
                ways.append((cost + 3, "D" + letters, lines))
                if faults[i] in ("", "truncated"):
                    cut = faults[i] == "truncated"
                    for speaker in AFTER[last]:
                        cost, letters, lines = best[i + 1, speaker]
                        if role[:1] == speaker:
                            ways.append((cost + cut, "K" + letters, (f"{role}:{text}", *lines)))
                        elif speaker in SPEAKERS:
                            ways.append((cost + 2 + cut, "R" + letters, (f"{SPEAKERS[speaker]}:{text}", *lines)))
            plain[last] = min(ways, default=(10**9, "", ()))
        for _ in range(3):
            for last in AFTER:
                speaker = AFTER[last][-1]
                cost, letters, lines = plain[speaker]
                plain[last] = min(plain[last], (cost + 2, "I" + letters, (f"{SPEAKERS[speaker]}:", *lines)))
        best |= {(i, last): way for last, way in plain.items()}
    cost, audit, lines = best[0, ""]
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def test_repairs_equal_a_plain_search(spark):
    random.seed(5)
    # Made-up chat turns, many of them faulty.
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Hi.", "Yes!", "and then", "", None, " \n", "Why? ", "é"]
    conversations = {}
    for conv_id in range(600):
        size = random.choice([1, 2, 3, 4, 6, 9, 200 if conv_id % 60 == 0 else 5])
        speakers = roles if conv_id % 3 else ["user", "assistant"]
        conversations[conv_id] = [
            (random.choice([None, i, i, i, i + 2]), random.choice(speakers), random.choice(texts) if conv_id % 2 else f"{i}.")
            for i in range(size)]
    conversations[None] = [(1, "user", "Hello."), (2, "assistant", "Hello.")]
    conversations[1000] = [(i, None, f"{i}.") for i in range(300)]  # two ways stay open to the end
    turns = [(c, *turn, "x") for c, rows in conversations.items() for turn in rows]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, seen string")
    found = repair_conversations(df).collect()
    assert {row.conv_id: tuple(row)[1:] for row in found} == {c: plainly(rows) for c, rows in conversations.items()}


def test_lost_conversations(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    found = {row.conv_id: row for row in repair_conversations(turns, every).collect()}
    assert (found[1].audit, found[1].cost) == ("KI", 2)
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) and len(found) == 2
    assert repair_conversations(turns.limit(0)).collect() == []
