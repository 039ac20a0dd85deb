"""Repeated strings of 200 bytes, against a search that compares all of them."""

import hashlib
import random
from collections import Counter

from eventmarts.llm import suffix_levels


def plainly(rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(data[i : i + 200] for _, data in texts for i in range(len(data) - 199))
    for doc_id, data in texts:
        gone = [False] * len(data)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        spans = sum(flag and (i == 0 or not gone[i - 1]) for i, flag in enumerate(gone))
        kept = bytes(byte for byte, flag in zip(data, gone) if not flag)
        yield doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def by_text(row):
    return tuple((value is None, value or 0) if i == 0 else value for i, value in enumerate(row))


def invented(seed):
    """Texts made up for the test: some share passages, some are copies, some repeat themselves."""
    random.seed(seed)

    def prose(n):
        return "".join(random.choice("abcdé ß\n") for _ in range(n))

    shared = [prose(n) for n in (150, 199, 200, 201, 260, 900)]
    rows = [(i, prose(random.randrange(400)) + random.choice(shared) + prose(random.randrange(400))) for i in range(80)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, rows[5][1][:-40]), (103, shared[5][100:500])]
    rows += [(110, "a" * 5000), (111, "a" * 199), (112, "a" * 200), (113, "ab " * 300), (114, shared[4] * 3)]
    rows += [(120, None), (121, ""), (122, "short"), (None, prose(300)), (None, rows[7][1]), (3, prose(10)), (3, prose(10))]
    return rows


def test_removed_bytes_equal_a_plain_search(docs_of):
    rows = invented(1)
    found = suffix_levels.remove_repeated_strings(docs_of(rows)).collect()
    assert sorted(map(tuple, found), key=by_text) == sorted(plainly(rows), key=by_text)


def test_common_passages_and_other_batches_give_the_same(docs_of, monkeypatch):
    rows = invented(2)
    monkeypatch.setattr(suffix_levels, "COMMON", 3)
    found = suffix_levels.remove_repeated_strings(docs_of(rows), batches=7).collect()
    assert sorted(map(tuple, found), key=by_text) == sorted(plainly(rows), key=by_text)


def test_blocks_of_a_long_text_are_joined(docs_of, monkeypatch):
    random.seed(3)
    long = "".join(random.choice("abcd ") for _ in range(2_500_000))
    twice = [(1, long[:2_300_000]), (2, long[1_048_500:1_048_900]), (3, long[1_048_400:1_048_599]), (4, long[2_400_000:])]
    found = {row.doc_id: row for row in suffix_levels.remove_repeated_strings(docs_of(twice)).collect()}
    assert [found[i].n_removed for i in (1, 2, 3, 4)] == [400, 400, 0, 0]


def test_no_texts(docs_of):
    assert suffix_levels.remove_repeated_strings(docs_of([])).collect() == []
