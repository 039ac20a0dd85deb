"""The trained models on held-out rows, and the source mixture."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmarts.llm import language, toxicity
from eventmarts.llm.mixture import mix, mix_sizes
from eventmarts.llm.overlap_join import keep_one_per_group


@pytest.fixture(scope="session")
def large(data_root):
    return f"{data_root}/sf0.1"


def test_gradients_equal_differences():
    random = np.random.default_rng(1)
    net = language.Network.untrained(["a", "b"], 3)
    for layer in (net.forward, net.backward):
        for name in ("read", "keep", "label"):
            setattr(layer, name, getattr(layer, name).astype(np.float64))
    codes = random.integers(97, 100, (4, 6)).astype(np.uint8)
    lengths, labels = np.array([6, 3, 6, 1]), np.array([0, 1, 1, 0])
    _, gradients = net.gradients(codes, lengths, labels)
    for parameter, gradient in zip(net.parameters()[:-1], gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, losses = parameter[at], []
        for change in (0.01, -0.01):
            parameter[at] = value + change
            losses.append(net.gradients(codes, lengths, labels)[0])
        parameter[at] = value
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.05)


def test_languages_of_held_out_documents(spark, sf001, docs_of):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.identify_job(spark, sf001).where("held_out").join(known, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.95
    assert found["score"].between(0, 1).all()


def test_texts_without_letters_have_no_language(docs_of):
    rows = [(1, "12 34!"), (2, None), (3, ""), (4, "word"), (None, "word")]
    net = language.Network.untrained(["x", "y"], 4)
    found = language.identify(docs_of(rows), net).collect()
    assert [r.lang_pred == "und" for r in found] == [True, True, True, False, False]
    assert {r.lang_pred for r in language.identify(docs_of(rows), language.train(docs_of(rows))).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.toxicity_job(spark, large).where("held_out").join(labels, "doc_id").toPandas()
    right = ((found["predicted"] == 1) & (found["toxic"] == 1)).sum()
    assert right / (found["predicted"] == 1).sum() > 0.9
    assert right / (found["toxic"] == 1).sum() > 0.8


def test_the_grammar_reads_clauses():
    # Insults made up for the test.
    grammar = toxicity.Grammar()
    index = list(toxicity.PRIOR).index
    aimed = grammar.features("Well, you are an idiot. The weather is fine.")
    assert aimed[index("aimed")] > 0 and aimed[index("negated")] == 0
    assert grammar.features("You are not stupid.")[index("negated")] > 0
    assert grammar.features("They said he was a loser.")[index("reported")] > 0
    assert grammar.features("I will kill you!")[index("threats")] > 0
    assert grammar.score("You idiot, you stupid loser!") > 0.5 > 0.3 > grammar.score("A fine day.")
    assert grammar.score(None) == grammar.score("") < 0.3


def test_denied_and_reported_insults_count_less():
    grammar = toxicity.Grammar()
    # Made-up texts whose labels favour denials, as a small sample may by chance.
    texts = ["You are not an idiot."] * 30 + ["A fine day."] * 30 + ["You idiot."] * 10 + ["They said he was a loser."] * 20
    labels = np.array([1] * 30 + [0] * 30 + [1] * 10 + [1] * 20, float)
    trained = toxicity.Grammar(grammar.stems, toxicity.fit_weights(np.array([grammar.features(t) for t in texts]), labels))
    for g in (grammar, trained):
        assert g.score("You are an idiot.") > g.score("You are not an idiot.") > g.score("A fine day.") - 1e-9
        assert g.score("He is a loser.") > g.score("They said he was a loser.")


def test_training_without_labels(spark, docs_of):
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(docs_of([(1, "text")]), empty).stems == toxicity.Grammar().stems


def test_mixture_reaches_its_targets(docs_of):
    # Weights 5, 2, 1 and 5: `a` is capped at three times its size, `c` is far above its share.
    rows = [(i, "w " * (1 + i % 7), "aabbbbbbccccccccccccccccccc"[i % 27]) for i in range(2700)] + [
        (9001, "x " * 5, None), (9002, None, "b"), (9003, "", "c"), (None, "y", "b")]
    docs = docs_of(rows)
    found = mix_sizes(docs)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, mix_sizes(docs).collect()), key=repr)
    sources = docs.select("doc_id", "source").join(found, "doc_id").groupBy("source").agg(
        F.sum("size").alias("size"), F.max("source_size").alias("stated"), F.max("target").alias("target"),
        F.sum("taken").alias("taken")).toPandas().set_index("source")
    total = sum(len((text or "").split()) for _, text, *_ in rows)
    assert sources.loc["a", "target"] == 3 * sources.loc["a", "stated"]
    assert sources["target"].sum() == pytest.approx(total)
    assert (sources["taken"] - sources["target"]).abs().max() <= 8
    assert found.where("taken > 3 * size").count() == 0
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.size(F.expr("filter(split(text, ' '), w -> w <> '')")))).first()[0]
    assert abs(words - total) <= 8


def test_clashing_columns_are_kept(docs_of):
    names = ("row", "copy", "times", "place", "queue", "ends", "text_key", "component_id", "size", "key", "target")
    docs = docs_of([(i, f"text {i}", "a") for i in range(20)]).withColumns({c: F.col("doc_id") for c in names})
    for found in (mix(docs), keep_one_per_group(docs)):
        assert found.columns == docs.columns and found.count() == 20
        assert all(r[c] == r.doc_id for r in found.collect() for c in names)


def test_empty_mixture(docs_of):
    assert mix_sizes(docs_of([])).count() == 0 == mix(docs_of([])).count()
    assert mix_sizes(docs_of([(1, "", "a"), (2, None, None)])).agg(F.sum("taken")).first()[0] == 0
