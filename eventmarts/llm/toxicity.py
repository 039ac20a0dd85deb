"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read the word classes of a clause (insult, threat, target,
negation, reported speech) and are composed into one machine. Its final state
says what kind of clause it was, for example an insult at a target, or a
negated one. A document's score comes from its matched clauses, not from
isolated words: how strong their words are, how many there are and of which
kind. What is denied, or what somebody else is said to have said, counts little.

The insult transducer accepts word stems. Besides the general stems below it
learns stems from labelled documents, so that it also knows the insults of
the corpus's own languages and slang.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmarts.llm.common import is_held_out, stored
from eventmarts.storage import read_table

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: General stems of insults; any ending may follow.
INSULT_STEMS = (
    "idiot", "moron", "stupid", "imbecil", "scumbag", "worthless", "pathetic", "loser", "disgusting", "retard",
    "bastard", "asshole", "bitch", "dumbass", "fuck", "arschloch", "dummkopf", "wichser", "connard", "salaud",
    "gilipoll", "pendej",
)
THREAT_STEMS = ("kill", "murder", "strangl", "behead", "umbring", "töten", "tuerai", "mataré")
TARGETS = frozenset(
    "you your you're youre yourself he she they him her them these those du dich dir ihr euch sie tu toi vous ils "
    "elles tú ti usted ustedes ellos ellas".split()
)
NEGATIONS = frozenset("not no never isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca jamás".split())
REPORTS = frozenset(
    "said says claimed reported quoted alleged told called sagte sagt behauptet dit disait affirme dijo dice".split()
)
#: Characters stripped from the ends of a word, and those that end a clause.
EDGES = "\"'`“”‘’«»„()[]{}<>¿¡*_~-–—.,;:!?|…"
CLAUSE_ENDS = frozenset(".,;:!?|…")

#: Component transducers: for each state, the state after a word of a class. Other words keep the state.
ABUSE = ({INSULT: 1, THREAT: 2}, {THREAT: 2}, {})
AIM = ({TARGET: 1}, {})
DENIAL = ({NEGATION: 1}, {INSULT: 2, THREAT: 2}, {})
SPEECH = ({REPORT: 1}, {})

#: How much an insult or threat counts that the clause denies or reports.
INDIRECT = 0.2
#: Prior weight of each document feature; training moves them as far as the labels support, but not past zero.
PRIOR = {
    "bias": -3.0, "evidence": 1.5, "clauses": 1.0, "density": 0.5, "threats": 1.5, "aimed": 0.5, "negated": -0.5,
    "reported": -0.5,
}


def compose(*machines: tuple[dict[int, int], ...]) -> tuple[list[tuple[int, ...]], np.ndarray]:
    """The product of transducers that read the same words: its states, and its state after each class."""
    states = list(product(*(range(len(m)) for m in machines)))
    index = {state: i for i, state in enumerate(states)}
    table = np.zeros((len(states), REPORT + 1), int)
    for i, state in enumerate(states):
        for word_class in range(REPORT + 1):
            table[i, word_class] = index[tuple(m[s].get(word_class, s) for m, s in zip(machines, state))]
    return states, table


STATES, TABLE = compose(ABUSE, AIM, DENIAL, SPEECH)


@dataclass
class Grammar:
    """Insult stems with their weights, and the weight of each document feature."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULT_STEMS, 4.0))
    weights: np.ndarray = field(default_factory=lambda: np.array(list(PRIOR.values())))

    def __post_init__(self):
        self.lengths = sorted({len(s) for s in self.stems}, reverse=True)
        self.known: dict[str, tuple[int, float]] = {}

    def word(self, raw: str) -> tuple[int, float]:
        """Class and weight of one lower-case word."""
        found = self.known.get(raw)
        if found is None:
            found = self._read(raw.strip(EDGES))
            if len(self.known) >= 200_000:
                self.known.clear()
            self.known[raw] = found
        return found

    def _read(self, word: str) -> tuple[int, float]:
        for n in self.lengths:
            if len(word) >= n and word[:n] in self.stems:
                return INSULT, self.stems[word[:n]]
        if word.startswith(THREAT_STEMS):
            return THREAT, 4.0
        for word_class, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            if word in words:
                return word_class, 0.0
        return OTHER, 0.0

    def features(self, text: str | None) -> list[float]:
        """What the composed machine finds in a text, in the order of PRIOR."""
        words = (text or "").lower().split()
        read = self.word
        known = self.known
        tagged = [known.get(w) or read(w) for w in words]
        hits = [i for i, (_, weight) in enumerate(tagged) if weight]
        evidence = clauses = strong = threats = aimed = negated = reported = 0.0
        end = -1
        for hit in hits:
            if hit <= end:
                continue
            start = hit
            while start > end + 1 and words[start - 1][-1] not in CLAUSE_ENDS:
                start -= 1
            end = hit
            while end + 1 < len(words) and words[end][-1] not in CLAUSE_ENDS:
                end += 1
            state, own, count = 0, 0.0, 0
            for i in range(start, end + 1):
                state = TABLE[state, tagged[i][0]]
                own += tagged[i][1]
                count += tagged[i][1] > 0
            abuse, aim, denial, speech = STATES[state]
            counts = INDIRECT if denial == 2 or speech else 1.0
            evidence += counts * own
            strong += counts * count
            clauses += counts
            threats += counts * (abuse == 2)
            aimed += counts * aim
            negated += denial == 2
            reported += speech
        log = math.log1p
        return [1.0, log(evidence), log(clauses), log(1000 * strong / max(len(words), 50)), log(threats), log(aimed),
                log(negated), log(reported)]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(text)), -30, 30))))


def _stem_counts(batches):
    """For each stem of a partition's documents: how many toxic and how many other documents have it."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = {w.strip(EDGES) for w in set((text or "").lower().split())}
            for stem in {w[:n] for w in words for n in range(4, min(len(w), 10) + 1)}:
                counts.setdefault(stem, [0, 0])[1 - int(toxic)] += 1
    if counts:
        yield pd.DataFrame([(s, a, b) for s, (a, b) in counts.items()], columns=["stem", "toxic", "clean"])


def learn_stems(sample: DataFrame, n_toxic: int, n_clean: int, most: int = 2000) -> dict[str, float]:
    """Stems that labelled toxic documents have far more often than others, with their log odds.

    A stem must be in at least four toxic documents and pass a likelihood-ratio
    test. Of stems that start each other, the one found in most toxic documents
    stays, and of equals the longest.
    """
    counts = (
        sample.select("text", "toxic").mapInPandas(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a >= 4")
    )
    rate_a, rate_b = F.col("a") / n_toxic, F.col("b") / max(n_clean, 1)
    rate = (F.col("a") + F.col("b")) / (n_toxic + n_clean)

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    surprise = 2 * (
        part(F.col("a"), rate * n_toxic) + part(F.col("b"), rate * n_clean)
        + part(n_toxic - F.col("a"), (1 - rate) * n_toxic) + part(n_clean - F.col("b"), (1 - rate) * n_clean)
    )
    found = (
        counts.where((rate_a > 4 * rate_b) & (surprise > 25))
        .withColumn("rank", F.col("a") - F.col("b") * n_toxic / max(n_clean, 1))
        .orderBy(F.desc("rank"), F.desc(F.length("stem")), "stem").limit(most).collect()
    )
    stems: dict[str, float] = {}
    for row in found:
        if any(row.stem.startswith(s) or s.startswith(row.stem) for s in stems):
            continue
        odds = math.log((row.a + 0.5) / (n_toxic + 1)) - math.log((row.b + 0.5) / (n_clean + 1))
        stems[row.stem] = min(max(odds, 0.5), 6.0)
    return stems


def fit_weights(features: np.ndarray, toxic: np.ndarray, strength: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method, held near the prior weights where labels say little.

    Except for the bias no weight changes its sign: a denied insult never counts
    for more than the same one meant.
    """
    prior = np.array(list(PRIOR.values()))
    weights, sign = prior.copy(), np.sign(prior)
    sign[0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - toxic) + strength * (weights - prior)
        hessian = (features * (p * (1 - p))[:, None]).T @ features + strength * np.eye(len(prior))
        free = (sign * weights > 0) | (sign * gradient <= 0)  # the others stay at zero
        step = np.zeros(len(prior))
        step[free] = np.linalg.solve(hessian[np.ix_(free, free)], gradient[free])
        weights = weights - step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))
        weights[sign * weights < 0] = 0
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> Grammar:
    """Learn a grammar from at most `max_rows` labelled documents.

    `docs` has doc_id and text, `labels` has doc_id and toxic (0 or 1); callers
    leave out documents that must stay unseen. The rows are those with the
    smallest hashes of their doc_id, so reruns take the same ones. Labels
    without a doc_id or value are ignored; a document labelled both ways counts
    as toxic, and of rows that repeat a doc_id one is taken. Without both kinds of label the general grammar is returned.
    """
    sample_ids = (
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(sample_ids), "doc_id").groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text")).select("text", "toxic"), "labelled_sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Grammar()
    learned = learn_stems(sample, sizes[1], sizes[0])
    general = {s: 4.0 for s in INSULT_STEMS if not any(s.startswith(t) or t.startswith(s) for t in learned)}
    grammar = Grammar(stems=learned | general)

    @F.pandas_udf("array<double>")
    def features_of(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.features, na_action=None)

    rows = sample.select(features_of("text").alias("x"), "toxic").toPandas()
    return Grammar(grammar.stems, fit_weights(np.stack(rows["x"]), rows["toxic"].to_numpy(float)))


def toxicity(text, grammar: Grammar):
    """A column with the toxicity of a text column, 0 to 1; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return score(text)


def train_on_tables(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Grammar:
    """A grammar from the labels table and `docs`, without the held-out documents."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return train(docs, labels)


def toxicity_job(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, and predicted (1 from `threshold` on)."""
    docs = read_table(spark, tables_dir, "documents")
    grammar = train_on_tables(spark, docs, tables_dir)
    return docs.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), grammar).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
