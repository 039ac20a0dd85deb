"""Repairs conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A conversation is sound when an optional system turn is followed by user and
assistant in alternation, or when it is empty. The cheapest edits that make it
so are the shortest path through a graph with a node for each turn and speaker.
The length of a path is one integer: the cost stands in its high digits, and
each edit's letter in a digit of its own below, filled with zeros at the end. The
smallest integer thus has the smallest cost and, of these, the first letters in
the alphabet.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a cut-off turn that stays adds one.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: After no turn, a system turn, a user's and an assistant's turn: which speaker may follow, and what follows then.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
NAMES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"

_LETTERS = "DIKR"
_TURNS = 64
#: Digits of three bits: the rank of earlier edits, and up to three edits for each turn since.
_DIGITS = 3 * _TURNS + 1

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Path:
    """The shortest path to a node: its length, edits and repaired turns."""

    def __init__(self, length: int = 0, edits: int = 0, earlier: tuple | None = None, digest=None):
        self.length, self.edits, self.earlier, self.digest = length, edits, earlier, digest

    def letters(self) -> str:
        """The edits whose digits the length holds."""
        digits = [(self.length >> 3 * (_DIGITS - 2 - i)) & 7 for i in range(self.edits)]
        return "".join(_LETTERS[digit - 1] for digit in digits)

    def step(self, letter: str, extra: int = 0) -> int:
        """The path's length after one more edit."""
        digit = _LETTERS.index(letter) + 1
        return self.length + (COSTS[letter] + extra << 3 * _DIGITS) + (digit << 3 * (_DIGITS - 2 - self.edits))

    def then(self, length: int, turn: str | None) -> Path:
        """The path after an edit that leaves `turn`, or none."""
        digest = self.digest
        if turn is not None:
            digest = digest.copy() if digest else hashlib.sha256()
            digest.update(("\n" * (self.digest is not None) + turn).encode())
        return Path(length, self.edits + 1, self.earlier, digest)


class Conversation:
    """Takes a conversation's turns in order and counts their faults; keeps one path per speaker."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.paths: list[Path | None] = [Path(), None, None, None]
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.turns = self.different = 0
        self.lowest = self.previous = self.row = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        solid = text.strip(WHITE)
        fault = ("blank" if not solid else "duplicate" if seen or self.row == (turn, role, text)
                 else "truncated" if solid[-1] not in ".!?" else None)
        if fault:
            self.faults[fault] += 1
        if self.row and self.row[1][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None:
            self.different += turn != self.previous
            self.lowest = turn if self.lowest is None else self.lowest
            self.previous = turn
        self.row = turn, role, text
        self._edit(role, text, fault)
        self.turns += 1
        if self.turns % _TURNS == 0:
            self._set_aside()

    def _edit(self, role: str, text: str, fault: str | None) -> None:
        self._insert()
        options: list[tuple] = []
        for node, path in enumerate(self.paths):
            if path is None:
                continue
            options.append((path.step("D"), node, path, None))
            if fault in ("blank", "duplicate"):
                continue
            for speaker, following in FOLLOWS[node].items():
                if role[:1] == speaker:
                    options.append((path.step("K", fault == "truncated"), following, path, f"{role}:{text}"))
                elif speaker in NAMES:
                    options.append((path.step("R", fault == "truncated"), following, path, f"{NAMES[speaker]}:{text}"))
        self.paths = [None] * 4
        for length, node, path, turn in sorted(options, key=lambda option: option[0]):
            if self.paths[node] is None:
                self.paths[node] = path.then(length, turn)

    def _insert(self) -> None:
        """Paths that first insert one or two turns."""
        for _ in range(2):
            for node, path in enumerate(list(self.paths)):
                if path is not None:
                    speaker, following = list(FOLLOWS[node].items())[-1]
                    length, other = path.step("I"), self.paths[following]
                    if other is None or length < other.length:
                        self.paths[following] = path.then(length, f"{NAMES[speaker]}:")

    def _set_aside(self) -> None:
        """Put the letters so far into text and only their order into the lengths, which so stay short."""
        digits = 1 << 3 * _DIGITS
        orders = sorted({path.length % digits for path in self.paths if path})
        self.paths = [path and Path(
            (path.length // digits << 3 * _DIGITS) + (orders.index(path.length % digits) << 3 * (_DIGITS - 1)), 0,
            (path.earlier, path.letters()), path.digest) for path in self.paths]

    def result(self) -> tuple:
        self._insert()
        best = min((self.paths[node] for node in (START, ASSISTANT) if self.paths[node]), key=lambda path: path.length)
        audit, earlier = [best.letters()], best.earlier
        while earlier:
            earlier, letters = earlier
            audit.append(letters)
        gaps = 0 if self.lowest is None else self.previous - self.lowest + 1 - self.different
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, best.length >> 3 * _DIGITS,
                "".join(reversed(audit)), (best.digest or hashlib.sha256()).hexdigest())


def _repair(batches):
    """For turns sorted by conversation: each conversation's result."""
    names, types = zip(*(field.split() for field in RESULT.split(", ")))
    types = [pa.int64() if kind == "long" else pa.string() for kind in types]

    def table(results):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*results), types)], names)

    current, results = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "seen"))):
            if current is None or current.conv_id != conv_id:
                if current:
                    results.append(current.result())
                current = Conversation(conv_id)
            current.add(*turn)
        if results:
            yield table(results)
            results = []
    if current:
        yield table([current.result()])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    Columns: conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    (turns by their first fault); illegal (neighbours that may not follow each
    other); cost and audit (letters of the edits: Keep, Rerole, Delete, Insert);
    repaired_sha256 (of the repaired `role:text` lines).

    `turns` has conv_id, turn (integers), role and text; other columns are
    ignored. Turns are taken by number, those without one first, and by role and
    text where numbers are equal. A null role or text counts as one space. A
    repeated row is a duplicate. Conversations that only `conversations` (conv_id)
    names have lost all turns: they get zeros, no audit and the hash of no text.

    A conversation's turns pass through one task one by one, since its hash
    depends on their order; what is kept of them is one letter per edit.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text"))
    rows = rows.withColumn("content", F.xxhash64("role", "text"))
    first = rows.groupBy("conv_id", "content").agg(
        F.min("turn").alias("first_turn"), F.max(F.col("turn").isNull()).alias("unnumbered"))
    a, b = rows.alias("a"), first.alias("b")
    rows = a.join(b, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.content") == F.col("b.content"))).select(
        "a.conv_id", "turn", "role", "text",
        F.coalesce(F.col("unnumbered") | (F.col("turn") > F.col("first_turn")), F.lit(False)).alias("later"))
    found = (
        rows.select("conv_id", "turn", "role", "text", (F.col("later") & F.col("turn").isNotNull()).alias("seen"))
        .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
        .mapInArrow(_repair, RESULT)
    )
    if conversations is None:
        return found
    names = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return names.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
