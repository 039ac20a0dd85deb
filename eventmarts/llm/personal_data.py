"""Find personal data by anchors: at-signs, plus signs, digits, schemes and identifier cues.

One Aho-Corasick automaton finds all anchors of a text in a single pass. At each
anchor a small local parser expands to the boundaries of what may stand there
and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.storage import read_table

#: Kinds in the order in which they are reported; the first four make up the digest.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: What addresses, cards and telephone numbers consist of, and their forms.
NUMERIC = re.compile(r"[0-9 ().+-]*")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?:[ :#]|number|no\.?)*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
LOGIN = re.compile(r"[A-Za-z0-9._%+-]+:[^\s/@:]+@[A-Za-z0-9.-]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an international account number's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _in_range(address: str) -> bool:
    """Whether no part of a network address exceeds 255; parts may be of any length."""
    parts = [part.lstrip("0") for part in address.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _email(text: str, at: int, free: int, found: list[Span]) -> int:
    """An address around the at-sign; it may begin at `free`, where the last one ended."""
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    if not domain:
        return free
    found.append(("email", start, domain.end()))
    return domain.end()


def _numbers(text: str, at: int, free: int, found: list[Span]) -> int:
    """Network addresses, cards and telephone numbers in the stretch of digits and separators that begins here."""
    if at < free:
        return free
    end = NUMERIC.match(text, at).end()
    if end - at >= 7:
        found += [("ip", *m.span()) for m in ADDRESS.finditer(text, at, end) if _in_range(m[0])]
        for m in CARD.finditer(text, at, end):
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text, at, end) if 8 <= len(_digits(m[0])) <= 15]
    return end


def _account(text: str, at: int, free: int, found: list[Span]) -> int:
    """An international account number after its cue."""
    match = IBAN.match(text, at + 1)
    if match and passes_mod_97(match[1].replace(" ", "")):
        found.append(("account", *match.span(1)))
    return free


def _login(text: str, at: int, free: int, found: list[Span]) -> int:
    """A user name with a password in a web address, after its scheme."""
    match = LOGIN.match(text, at + 1)
    if match:
        found.append(("login", *match.span()))
    return free


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    parsers: list[tuple[Callable, tuple[str, ...]]] = [
        (_email, ("@",)), (_numbers, tuple("+0123456789")), (_login, ("://",)), (_account, ("IBAN", "iban", "Iban")),
    ]
    for parser, anchors in parsers:
        for anchor in anchors:
            automaton.add_word(anchor, parser)
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Personal data of a text: kind, start and end in code points, sorted by kind and start."""
    found: list[Span] = []
    free: dict[Callable, int] = {}
    for at, parser in automaton.iter(text):
        free[parser] = parser(text, at, free.get(parser, 0), found)
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    `spans` lists all finds as kind:start:end, in code points with an exclusive
    end; besides the four counted kinds these are bank accounts and logins in
    web addresses. `base_sha256` is the digest of the counted ones. `docs` has
    doc_id and text; other columns are ignored. Null texts are like empty ones:
    no finds. Rows that repeat are reported each.
    """

    def find(batches):
        automaton = _anchors()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = find_spans(text.as_py() or "", automaton)
                base = [s for s in spans if s[0] in BASE_KINDS]
                kinds = [s[0] for s in base]
                rows.append((*map(kinds.count, BASE_KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(spans)))
            types = [pa.int64()] * 4 + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]
    schema = ", ".join(["doc_id long", *(f"n_{kind} long" for kind in BASE_KINDS), "base_sha256 string", "spans string"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents."""
    return personal_data(read_table(spark, tables_dir, "documents"))
