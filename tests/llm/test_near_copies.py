"""The Jaccard join against a brute-force version, on small invented texts."""

import random
import re
from collections import defaultdict

from eventmarts.llm.graph import connected_components
from eventmarts.llm.overlap_join import keep_one_per_group, overlap_groups, possible_links, shingle_sets


def shingle_set(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = [shingle_set(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = defaultdict(lambda: float("inf"))
    for g, (doc, _) in zip(group, rows):
        lowest[g] = min(lowest[g], doc)
    return sorted((doc, len(s), lowest[g]) for g, s, (doc, _) in zip(group, sets, rows))


def near_copies(seed, count=260):
    """Invented texts, many of them edited copies of others, with a passage that most share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 5)))
    common = [word() for _ in range(12)]
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts[:20]).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.choice([1, 2, 3, 10, 60, 400]))]
            if rng.random() < 0.7:
                words += common
        texts.append(" ".join(words))
    ids = rng.sample(range(10_000), count)
    return list(zip(ids, texts)) + [(20_001, ""), (20_002, None), (20_003, " \n\t "), (20_004, "ONE Two\x0bthree"),
                                     (20_005, "one two three")]


def test_groups_equal_brute_force(docs_of):
    for seed, n, percent in ((1, 3, 90), (2, 5, 80)):
        rows = near_copies(seed)
        found = sorted(tuple(r) for r in overlap_groups(docs_of(rows), n, percent).collect())
        assert found == brute_force(rows, n, percent)


def test_groups_survive_small_blocks(docs_of):
    rows = near_copies(3)
    found = sorted(tuple(r) for r in overlap_groups(docs_of(rows), block_shingles=500).collect())
    assert found == brute_force(rows, 3, 90)


def test_shared_passages_do_not_chain_documents(docs_of):
    """Invented texts that each share half their words with the next one; every tenth also has a near copy."""
    rng = random.Random(5)
    passages = [[str(rng.random()) for _ in range(15)] for _ in range(401)]
    rows = [(i, " ".join(passages[i] + passages[i + 1])) for i in range(400)]
    rows += [(1000 + i, text + " end") for i, text in rows[::10]]
    docs = docs_of(rows)
    sets = shingle_sets(docs, 5)
    doc_of = {r.node: r.doc_id for r in sets.collect()}
    for block_sets in (10_000, 1):
        links = possible_links(docs, sets, 5, 80, block_sets).collect()
        assert {tuple(sorted((doc_of[r.a], doc_of[r.b]))) for r in links} == {(i, 1000 + i) for i in range(0, 400, 10)}


def test_one_document_of_each_group_stays(docs_of):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text), (5, text), (3, text + " more"), (9, "other words stand here today"), (None, None), (7, None), (8, "")]
    kept = keep_one_per_group(docs_of(rows))
    assert kept.columns == ["doc_id", "text", "source", "lang", "size"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 8, 9]
    assert keep_one_per_group(docs_of([])).count() == 0


def test_a_copy_does_not_remove_other_texts_of_its_doc_id(docs_of):
    copied, other = (" ".join(f"{w}{i}" for i in range(50)) for w in "ab")
    kept = keep_one_per_group(docs_of([(1, copied), (2, copied), (2, other)]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, copied), (2, other)]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
