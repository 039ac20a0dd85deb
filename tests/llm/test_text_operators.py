"""Passages, benchmark copies, personal data and fingerprints, on small invented texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from eventmarts.llm import fingerprints as fp
from eventmarts.llm.decontamination import best_alignment, find_leaks, without_leaks
from eventmarts.llm.fingerprints import fingerprint, likeness
from eventmarts.llm.personal_data import BASE_KINDS, personal_data
from eventmarts.llm.repeated_spans import without_repeats

RNG = random.Random(5)


def sentence(n):
    return " ".join("".join(RNG.choices("abcdefghij", k=4)) for _ in range(n)) + "."


def test_later_copies_of_a_passage_go(docs_of):
    shared = " ".join(sentence(n) for n in (9, 12, 8, 14, 10))
    own = {i: (sentence(11), sentence(9)) for i in (1, 2, 3, 4)}
    rows = [(i, f"{a} {shared.upper() if i == 3 else shared}\n{b}") for i, (a, b) in own.items() if i < 4]
    rows += [(4, " ".join(own[4])), (5, None), (6, ""), (7, "Yes. No. Yes. No.")]
    found = {r.doc_id: r for r in without_repeats(docs_of(rows)).collect()}
    assert found[1].text == rows[0][1] and found[4].text == rows[3][1]
    for i in (2, 3):
        assert found[i].text.split() == " ".join(own[i]).split()
        assert found[i].removed == 5 and found[i].first_docs == [1]
    assert found[5].text is None and found[6].text == "" and found[7].removed == 0
    assert sorted(r.doc_id for r in without_repeats(docs_of(rows), changed_only=True).collect()) == [2, 3]
    assert without_repeats(docs_of([])).count() == 0


def test_later_copies_of_one_long_sentence_go(docs_of):
    shared, unmarked, short = sentence(60), sentence(20).rstrip("."), sentence(6)
    own = [sentence(11) for _ in range(8)]
    rows = [(1, f"{own[0]} {shared} {own[1]}"), (2, f"{own[2]} {shared} {own[3]}"), (3, shared),
            (4, f"{own[4]}\n{unmarked}\n{own[5]}"), (5, f"{own[6]}\n{unmarked}\n{own[7]}"),
            (6, f"{own[0][:9]}. {short}"), (7, f"{own[1][:9]}. {short}")]
    found = {r.doc_id: r for r in without_repeats(docs_of(rows), changed_only=True).collect()}
    assert {i: (r.text.split(), r.removed, r.first_docs) for i, r in found.items()} == {
        2: (f"{own[2]} {own[3]}".split(), 1, [1]), 3: ([], 1, [1]), 5: (f"{own[6]} {own[7]}".split(), 1, [4])}


def test_removed_sentences_equal_a_plain_search(docs_of):
    rng = random.Random(4)
    pool = [" ".join(rng.choices("abcdefghij", k=rng.choice([2, 4, 6, 16]))) + "." for _ in range(30)]
    passages = [rng.choices(pool, k=3) for _ in range(8)]
    texts = {i: [s for _ in range(rng.randint(0, 4)) for s in rng.choice([*passages, rng.choices(pool, k=2)])]
             for i in range(60)}

    def runs(sentences):
        lengths = [len(s.split()) for s in sentences]
        for i in range(len(sentences)):
            if lengths[i] >= 15:
                yield i, i + 1
            end = next((e for e in range(i + 2, len(sentences) + 1) if sum(lengths[i:e]) >= 15), None)
            if end and not (lengths[i] >= 15 and lengths[i + 1] >= 15):
                yield i, end

    kept_by, expected = {}, {}
    for i, sentences in texts.items():
        gone = set()
        for first, end in sorted(runs(sentences)):
            if kept_by.setdefault(tuple(sentences[first:end]), (i, first)) != (i, first):
                gone |= set(range(first, end))
        expected[i] = len(gone), " ".join(s for at, s in enumerate(sentences) if at not in gone)
    found = without_repeats(docs_of([(i, " ".join(s)) for i, s in texts.items()])).collect()
    assert {r.doc_id: (r.removed, r.text) for r in found} == expected
    assert sum(n for n, _ in expected.values()) > 50


def test_long_items_and_common_phrases(spark, docs_of):
    long, phrase = sentence(20_000), sentence(6)
    items = [(1, long), *[(i, f"{phrase} {sentence(30)}") for i in range(2, 12)]]
    rows = [(0, long), *[(i, f"{sentence(30)} {items[i - 1][1]}") for i in range(2, 12)]]
    rows += [(i, f"{sentence(20)} {phrase} {sentence(20)}") for i in range(100, 200)]
    found = find_leaks(docs_of(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(0, 1, 1), *[(i, i, 1) for i in range(2, 12)]]


def plain_alignment(a, b):
    score = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            score[i + 1, j + 1] = max(0, score[i, j] + (2 if a[i] == b[j] else -1), score[i, j + 1] - 1, score[i + 1, j] - 1)
    return score.max()


def test_alignment_equals_the_plain_recurrence():
    random_ = np.random.default_rng(0)
    for _ in range(50):
        a, b = (random_.integers(0, 5, random_.integers(1, 20)).astype(np.uint64) for _ in range(2))
        assert best_alignment(a, b)[0] == plain_alignment(a, b)


def test_exact_and_edited_benchmark_copies_are_found(spark, docs_of):
    items = [(1, sentence(30)), (2, sentence(25)), (3, "two words"), (4, None), (5, "")]
    edited = items[0][1].split()
    for i in (6, 13, 20, 27):
        edited[i] = "changed"
    del edited[10]
    rows = [(1, f"{sentence(40)} {items[0][1].upper()} {sentence(40)}"), (2, f"{sentence(9)} {' '.join(edited)}"),
            (3, sentence(200)), (4, None), (5, ""), (None, f"“{items[1][1]}” {sentence(3)}"), (6, items[0][1][:60])]
    table = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, score int")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs_of(rows), table).collect()}
    assert set(found) == {(1, 1), (2, 1), (None, 2)}
    assert found[1, 1].score == 1 and (found[1, 1].start_word, found[1, 1].end_word) == (40, 70)
    assert 0.5 < found[2, 1].score < 1
    kept = without_leaks(docs_of(rows), table)
    assert kept.columns == docs_of(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert find_leaks(docs_of([]), table).count() == 0
    assert find_leaks(docs_of(rows), table.where("false")).count() == 0


def test_copies_with_many_edits_are_found(spark, docs_of):
    items = [(i, sentence(40)) for i in range(1, 6)]
    edited = {i: " ".join("changed" if k % 5 == 4 else w for k, w in enumerate(text.split())) for i, text in items}
    every_fourth = " ".join("changed" if k % 4 == 3 else w for k, w in enumerate(items[0][1].split()))
    rows = [(i, f"{sentence(60)} {text} {sentence(60)}") for i, text in edited.items()]
    rows += [(6, f"{sentence(60)} {every_fourth}"), (7, f"{items[0][1]} {sentence(20)} {items[0][1]}"), (8, sentence(90))]
    found = find_leaks(docs_of(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 1), (7, 1), (7, 1)]
    assert sorted((r.start_word, r.end_word) for r in found if r.doc_id == 7) == [(0, 40), (60, 100)]


def test_long_runs_of_digits_are_no_address(docs_of):
    # Made-up numbers of a million digits.
    many = "1" * 1_000_000
    rows = [(1, f"{many}.1.1.1"), (2, f"{many} 1.1.1.1"), (3, "0" * 5000 + "1.2.3.4"), (4, "1." * 500_000 + "1")]
    found = {r.doc_id: r.n_ip for r in personal_data(docs_of(rows)).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: 125_000}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(docs_of):
    # All addresses and numbers here are made up for the test.
    pieces = ["a", "é", "😀", "@", ".", "-", "+", "1", "47", "250", "0", "(", ")", " ", "_", "%", "\n", "4111 1111 1111 1111",
              "192.168.1.1", "://", "a@b.example", "+49 (30) 123-4567"]
    rows = [(i, "".join(RNG.choices(pieces, k=RNG.randint(0, 30)))) for i in range(3000)] + [(3001, None)]
    found = {r.doc_id: r for r in personal_data(docs_of(rows)).collect()}
    for doc, text in rows:
        spans = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        digest = hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
        assert found[doc].base_sha256 == digest
        assert [found[doc][f"n_{k}"] for k in BASE_KINDS] == [sum(s[0] == k for s in spans) for k in BASE_KINDS]


def test_accounts_and_logins_follow_their_cues(docs_of):
    # A published example account number, and a made-up login.
    text = "Pay to IBAN: GB82 WEST 1234 5698 7654 32 or see https://bob:secret@example.com/x. IBAN GB83 WEST 1234 5698 7654 32"
    row = personal_data(docs_of([(1, text)])).first()
    assert [s.split(":")[0] for s in row.spans.split(",")] == ["email", "account", "login"]


def test_fingerprints_add_up():
    a, b, c = (sentence(12) for _ in range(3))
    whole = fp.fingerprint(f"{a}\n{b}\n{c}")
    assert whole == fp.fingerprint(f"{c}\n{a}\n{b}") != fp.fingerprint(f"{a}\n{b}\n{b}")
    two = fp.fingerprint(f"{a}\n{b}")
    assert fp.combined(two, fp.fingerprint(c)) == whole and fp.combined(whole, fp.fingerprint(c), -1) == two
    assert fp.fingerprint(None) == fp.fingerprint("")


def test_likeness_follows_the_shared_share():
    lines = [sentence(20) for _ in range(40)]
    others = [sentence(20) for _ in range(40)]
    first = fp.fingerprint("\n".join(lines))
    for shared in (0, 10, 20, 30):
        other = fp.fingerprint("\n".join(lines[:shared] + others[shared:]))
        assert fp.likeness(first, other) == pytest.approx(shared / 40, abs=0.3)
    assert fp.likeness(first, first) == 1


def test_fingerprint_columns(spark, docs_of):
    texts = docs_of([(1, "a b c"), (2, None), (3, "")]).selectExpr("doc_id", "text", "text as other")
    found = fp.with_fingerprints(texts, {"text": "x", "other": "y"}, {"near": ("text", "other")})
    assert found.columns == ["doc_id", "x", "y", "near"]
    rows = found.collect()
    assert all(r.x == r.y and r.near == 1 for r in rows) and rows[1].x == rows[2].x
    total = spark.createDataFrame([([rows[0].x, rows[1].x],), (None,)], "parts array<string>").select(fp.add_up("parts"))
    assert total.first()[0] == fp.combined(fp.fingerprint("a b c"), fp.fingerprint("")).hex()


def test_likeness_of_long_repetitive_texts():
    own, other, shared = (" ".join(sentence(20).rstrip(".") for _ in range(20)) for _ in range(3))
    alike = [likeness(fingerprint(f"{own} {shared} " * n), fingerprint(f"{other} {shared} " * n)) for n in (1, 2000)]
    assert alike[0] > 0.3 and abs(alike[0] - alike[1]) < 0.05
