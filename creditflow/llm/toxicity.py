"""Toxicity scores from a grammar of clauses.

Five small transducers read the words of a text: one emits insults, one emits
threats (a violent verb and then its target), and three tell whether a target
was named before, whether the clause is negated and whether it reports what
somebody said. Composed, they emit a pattern for each matched clause, such as a
negated insult in reported speech. A model learned from labels weighs the
patterns, so a corpus in which reports of insults are harmless gets low weights
for them.

Insults are learned from labels too, as beginnings of words, which covers
inflected forms. The function words and violent verbs below are given.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from math import log, log1p
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from creditflow.llm.storage import convert_column, kept_by_worker, slices, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# English, French, German and Spanish words by their part in a clause.
WORDS = {
    "target": "you your yourself yourselves he him she her they them tu toi te vous il elle lui ils elles du dich dir ihr euch er ihn sie tú usted ustedes él ella ellos ellas",
    "negation": "not no never nobody nothing neither nor without pas jamais aucun rien sans nicht kein keine keinen nie niemals nunca jamás ningún nadie sin",
    "speech": "said says say wrote writes called calls claimed told asked dit disait écrit appelle sagte sagt schrieb schreibt nannte nennt dijo dice escribió llamó llama",
    "threat": "kill hurt destroy murder beat shoot stab burn hang tuer frapper détruire brûler töten umbringen schlagen erschießen matar golpear destruir quemar",
}
SENTENCE_ENDS = ".!?;\n"
CLAUSE_ENDS = ",:()"
TOKENS = re.compile(rf"\w+|[{re.escape(SENTENCE_ENDS + CLAUSE_ENDS)}]").findall

# Odd factors that turn one hash into several.
MIXERS = [np.uint32(m) for m in (2654435761, 2246822519, 3266489917, 668265263)]

# (state, symbol) to next state; other symbols change nothing. Every machine
# starts in its first state.
TARGET = {("", "target"): "targeted", ("targeted", "clause end"): "", ("targeted", "sentence end"): ""}
NEGATION = {("", "negation"): "negated", ("negated", "clause end"): "", ("negated", "sentence end"): ""}
SPEECH = {("", "speech"): "reported", ("reported", "sentence end"): ""}
THREAT = {("", "threat"): "aimed", ("aimed", "clause end"): "", ("aimed", "sentence end"): "", ("aimed", "target"): ""}
# What the insult and threat machines emit, by state of the latter and symbol.
MATCHES = {("", "insult"): "insult", ("aimed", "insult"): "insult", ("aimed", "target"): "threat"}

SYMBOLS = ["insult", "clause end", "sentence end", *WORDS]


def compose() -> tuple[list[dict[str, tuple[int, int]]], list[str]]:
    """All machines as one: per state, each symbol's next state and the number
    of the emitted pattern (-1 for none), and the names of the patterns."""
    machines = [TARGET, NEGATION, SPEECH, THREAT]
    states, patterns, table = [("",) * len(machines)], [], []
    for state in states:  # grows while new states are reached
        moves = {}
        for symbol in SYMBOLS:
            after = tuple(m.get((s, symbol), s) for m, s in zip(machines, state))
            if after not in states:
                states.append(after)
            emitted = -1
            if match := MATCHES.get((state[-1], symbol)):
                pattern = " ".join(filter(None, [*state[:-1], match]))
                if pattern not in patterns:
                    patterns.append(pattern)
                emitted = patterns.index(pattern)
            moves[symbol] = (states.index(after), emitted)
        table.append(moves)
    return table, patterns


TABLE, PATTERNS = compose()


def stems(word: str, shortest: int = 4, longest: int = 7) -> list[str]:
    """The word and its beginnings."""
    return [word, *(word[:n] for n in range(shortest, min(longest + 1, len(word))))]


class Reader(dict):
    """Finds clause patterns in texts, given insults with their weights.

    As a dictionary it holds the symbol and weight of the tokens met lately,
    None for those that have no part in any pattern.
    """

    def __init__(self, insults: dict[str, float]):
        marks = {c: ("sentence end", 0.0) for c in SENTENCE_ENDS} | {c: ("clause end", 0.0) for c in CLAUSE_ENDS}
        self.given = marks | {w: (part, 1.0) for part, words in WORDS.items() for w in words.split()}
        self.insults = insults
        super().__init__(self.given)

    def __missing__(self, token: str) -> tuple[str, float] | None:
        weight = max(self.insults.get(s, 0.0) for s in stems(token))
        found = self[token] = ("insult", weight) if weight else None
        return found

    def evidence(self, text: str) -> list[float]:
        """Weight of the matches of each pattern, on a logarithmic scale."""
        found, state = [0.0] * len(PATTERNS), 0
        for part in filter(None, map(self.__getitem__, TOKENS(text.lower()))):
            state, pattern = TABLE[state][part[0]]
            if pattern >= 0:
                found[pattern] += part[1]
        if len(self) > 500_000:
            self.clear()
            self.update(self.given)
        return [log1p(f) for f in found]


def smallest_hashes(text: str) -> list[int]:
    """Smallest hash of a text's three-word shingles for each of ``MIXERS``."""
    words = text.lower().encode().split()
    shingles = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    hashes = np.fromiter((crc32(b" ".join(s)) for s in shingles), np.uint32)
    return [int((hashes * m).min()) for m in MIXERS]


def distinct_texts(texts: DataFrame) -> DataFrame:
    """``texts`` with near copies left out, so that one text counts once.

    Texts are near copies when they agree in one of their smallest hashes,
    directly or through others.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.array([smallest_hashes(t) for t in part["text"].to_pylist()], np.int64)
                columns = [part["text"], part["toxic"], *map(pa.array, found.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, names=["text", "toxic", *bands])

    bands = [f"band_{b}" for b in range(len(MIXERS))]
    marked = texts.select("text", "toxic").mapInArrow(mark, "text string, toxic boolean, " + ", ".join(f"{b} long" for b in bands))
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "toxicity-texts")
    first = marked.select("row", *bands, F.col("row").alias("first"))
    for band in bands:
        first = first.withColumn("first", F.min("first").over(Window.partitionBy(band)))
    kept = first.where("first = row").select(F.col("row").alias("kept"))
    return marked.join(kept, F.col("row") == F.col("kept"), "left_semi").select("text", "toxic")


def learned_insults(texts: DataFrame, most: int = 20_000) -> dict[str, float]:
    """Word beginnings that tell toxic texts, with their weights.

    ``texts`` has ``text`` and ``toxic`` (boolean). A weight is the log of how
    much more often toxic texts hold the stem. Stems count only if chance would
    be expected to make less than one such stem among all, by Chernoff's bound;
    at most the ``most`` surest are tried. Of stems that begin with one another
    only the surest is returned: a longer one seen a few times says less than
    the shorter one, and "lose" says nothing that "loser" does not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {True: Counter(), False: Counter()}
        for batch in batches:
            for part in slices(batch, "text"):
                for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                    held[toxic].update({s for word in set(TOKENS(text.lower())) for s in stems(word)})
        names = list(held[True].keys() | held[False].keys())
        for start in range(0, len(names), 100_000):
            some = names[start : start + 100_000]
            columns = [some, [held[True][s] for s in some], [held[False][s] for s in some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["stem", "bad", "good"])

    sizes = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    share = F.lit((sizes[0] + 0.5) / (sum(sizes) + 1))
    counts = texts.mapInArrow(count, "stem string, bad long, good long").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = stored(counts, "toxicity-stems")

    def surprise(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.ln(n / (F.col("bad") + F.col("good")) / expected)).otherwise(0.0)

    evidence = surprise(F.col("bad"), share) + surprise(F.col("good"), 1 - share)
    weight = F.ln((F.col("bad") + 0.5) / (sizes[0] + 1)) - F.ln((F.col("good") + 0.5) / (sizes[1] + 1))
    found = counts.select("stem", weight.alias("weight"), evidence.alias("evidence")).where((F.col("weight") > 0) & (F.col("evidence") > log(counts.count() + 1)))
    insults, covered = {}, set()
    for stem, weight, _ in found.orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(most).collect():
        if stem not in covered and insults.keys().isdisjoint(stems(stem)):
            insults[stem] = weight
            covered.update(stems(stem))
    return insults


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 40_000) -> DataFrame:
    """``doc_id``, ``patterns`` (evidence per clause pattern, in the order of
    ``PATTERNS``) and ``score`` from 0 to 1 of every row's whole ``text``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); of more labels than
    ``sample_rows`` about that many are learned from, chosen by a hash. A
    document labelled more than once counts by its mean, and near copies teach
    insults once. Without labels of both kinds every score is the share of
    toxic labels, or 0. A null text counts as empty, rows without a doc_id are
    scored but never learned from, and repeated rows are scored each time.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.avg("toxic") >= 0.5).alias("toxic"))
    known = stored(known.select(F.col("doc_id").alias("labelled"), "toxic"), "toxicity-labels")
    share = min(1.0, sample_rows / max(known.count(), 1))
    # Bounded by sample_rows, so it can be broadcast at any size of the corpus.
    sample = F.broadcast(known.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < int(share * (1 << 20))))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    learned = texts.join(sample, F.col("doc_id") == F.col("labelled")).select("text", "toxic")
    insults = learned_insults(stored(distinct_texts(learned), "toxicity-sample"))
    reader = kept_by_worker(spark, lambda: Reader(insults))

    def make():
        evidence = reader().evidence
        return lambda batch: pa.array([evidence(t) for t in batch.to_pylist()], pa.list_(pa.float64()))

    found = stored(convert_column(texts, "text", "patterns", ArrayType(DoubleType()), make), "toxicity-patterns")
    rows = stored(found.join(sample, F.col("doc_id") == F.col("labelled")).select(array_to_vector("patterns").alias("features"), F.col("toxic").cast("double").alias("label")), "toxicity-training")
    toxic = rows.agg(F.avg("label")).first()[0] or 0.0
    if toxic in (0.0, 1.0):
        return found.select("doc_id", "patterns", F.lit(toxic).alias("score"))
    model = LogisticRegression(regParam=1e-3, maxIter=60).fit(rows)
    terms = [F.col("patterns")[i] * float(w) for i, w in enumerate(model.coefficients)]
    return found.select("doc_id", "patterns", (1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))).alias("score"))
