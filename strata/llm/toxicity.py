"""Toxicity of texts from a learned lexicon, misspellings included.

The lexicon, words and word stems that mark toxic texts, is learned from labelled texts and
held as a trie. A Levenshtein automaton is intersected with it: a state is the set of lexicon
nodes that the letters read so far can lead to, each with the edits spent. States are built
when a text first needs them and most words leave the lexicon after a few letters. Matches are
weighed in their context window: one inside quotation marks counts for less than one outside,
and neighbouring matches add up. The strongest window decides the score of the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import Workspace, remainder, sample, small

#: Labelled texts of either label that the lexicon and the weights are learned from at most.
TRAINING_ROWS = 6000
WORDS = re.compile(r"\w+")
#: Marks the end of a word in a lexicon entry; an entry without it is a stem.
END = "$"
SHORTEST = 3
#: An entry stands in so many different toxic texts at least.
LEAST_TEXTS = 5
#: An entry is so many times as frequent in toxic texts as in clean ones.
TIMES = 20.0
#: Entries from this length on may be misspelled by one edit.
FUZZY_LENGTH = 5
#: What a misspelled match counts of the exact one.
MISSPELLED = 0.75
#: Characters on either side that make a match's context, and what a quoted match counts.
WINDOW, QUOTED = 60, 0.25
QUOTES = re.compile("[\"«»“”„]")


class State:
    """A state of the automaton: lexicon nodes with edits spent, and the best stem passed."""

    __slots__ = ("nodes", "found", "next", "result")

    def __init__(self, nodes: frozenset, found: tuple | None):
        self.nodes, self.found, self.next, self.result = nodes, found, {}, found


class Matcher:
    """Finds the lexicon entry that a word matches, with one edit at most; ``usual`` words match only exactly."""

    def __init__(self, entries: list[str], weights: dict[tuple[str, int], float] | None = None, usual: frozenset[str] = frozenset()):
        self.weights, self.usual = weights, usual
        self.trie: dict = {}
        for entry in entries:
            node = self.trie
            for letter in entry.removesuffix(END):
                node = node.setdefault(letter, {})
            node[END if entry.endswith(END) else ""] = entry
        self.nodes = {}
        self.states: dict = {}
        self.start = self.state({self.key(self.trie): 0}, None)
        self.clean: set[str] = set()
        self.known: dict[str, tuple[str, int]] = {}

    def key(self, node: dict) -> int:
        self.nodes[id(node)] = node
        return id(node)

    def better(self, a: tuple | None, b: tuple | None) -> tuple | None:
        """Of two matches (entry, edits), the closer one; of equally close ones, the one that weighs more."""
        if a is None or b is None:
            return a or b
        weights = self.weights or {}
        return max(a, b, key=lambda m: (-m[1], weights.get(m, 0.0), len(m[0]), m[0]))

    def state(self, reached: dict[int, int], found: tuple | None) -> State:
        """The state with these nodes, after letters that the word may have left out."""
        for at, edits in list(reached.items()):
            if edits == 0:
                for letter, child in self.nodes[at].items():
                    if letter not in (END, ""):
                        reached.setdefault(self.key(child), 1)
        last = None
        for at, edits in reached.items():
            for mark in (END, ""):
                if (entry := self.nodes[at].get(mark)) and (edits == 0 or len(entry.removesuffix(END)) >= FUZZY_LENGTH):
                    match = self.better((entry, edits), None)
                    if mark:
                        last = self.better(last, match)
                    else:
                        found = self.better(found, match)
        key = (frozenset(reached.items()), found)
        if key not in self.states:
            self.states[key] = state = State(key[0], found)
            state.result = self.better(found, last)
        return self.states[key]

    def step(self, state: State, letter: str) -> State:
        reached: dict[int, int] = {}
        for at, edits in state.nodes:
            node = self.nodes[at]
            if letter in node and letter != END:
                child = self.key(node[letter])
                reached[child] = min(edits, reached.get(child, edits))
            if edits == 0:
                reached.setdefault(at, 1)
                for other, child in node.items():
                    if other not in (END, ""):
                        reached.setdefault(self.key(child), 1)
        state.next[letter] = found = self.state(reached, state.found)
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        state = self.start
        for letter in word:
            state = state.next.get(letter) or self.step(state, letter)
            if not state.nodes:
                break
        return state.result

    def matches(self, words: set[str]) -> set[str]:
        """Those of the words that match; every word is looked up once."""
        new = words - self.clean
        for word in new.difference(self.known):
            found = self.match(word)
            if found and (self.weights is None or found in self.weights) and not (found[1] and word in self.usual):
                self.known[word] = found
            else:
                self.clean.add(word)
        if len(self.clean) > 1_000_000:
            self.clean = set()
        return new & self.known.keys()


@dataclass
class Toxicity:
    """Lexicon entries with the weight of an exact (0) or misspelled (1) match, and the score's scale.

    ``usual`` are words of clean texts that only look like misspelled entries.
    """

    entries: list[str]
    weights: dict[tuple[str, int], float] = field(default_factory=dict)
    usual: frozenset[str] = frozenset()
    slope: float = 1.0
    bias: float = -3.0

    def probability(self, strength: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * strength + self.bias))))


def strongest_window(text: str, matcher: Matcher) -> float:
    """The largest sum of weights of matches that stand within one context window."""
    text = text.lower()
    found = matcher.matches(set(WORDS.findall(text)))
    if not found:
        return 0.0
    places = []
    for m in WORDS.finditer(text):
        if m[0] in found:
            before, after = text[max(0, m.start() - WINDOW) : m.start()], text[m.end() : m.end() + WINDOW]
            quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
            places.append((m.start(), matcher.weights[matcher.known[m[0]]] * (QUOTED if quoted else 1)))
    best = total = 0.0
    first = 0
    for place, weight in places:
        total += weight
        while places[first][0] < place - WINDOW:
            total -= places[first][1]
            first += 1
        best = max(best, total)
    return best


def entries_of(words: set[str]) -> set[str]:
    """Every stem of the words, and the words themselves."""
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), 16) + 1)} | {w + END for w in words if len(w) >= SHORTEST}


def choose_entries(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, times: float = TIMES) -> list[str]:
    """Entries at least ``times`` as frequent in toxic texts, each as long as it can be without losing 5 % of its texts."""
    pure = {e for e, n in toxic.items() if n / n_toxic >= times * (clean.get(e, 0) + 0.5) / n_clean}
    longer_by_one = defaultdict(list)
    for entry in pure:
        longer_by_one[entry[:-1]].append(entry)
    chosen: set[str] = set()
    for entry in sorted(pure, key=len):
        if any(entry[:n] in chosen for n in range(SHORTEST, len(entry))):
            continue
        while longer := [e for e in longer_by_one[entry] if toxic[e] >= 0.95 * toxic[entry]]:
            entry = max(longer, key=lambda e: (toxic[e], e))
        chosen.add(entry)
    return sorted(e for e in chosen if not any(e[:n] in chosen for n in range(SHORTEST, len(e))))


def _counted(rows: DataFrame, terms_of) -> dict[tuple[str, int], int]:
    """Texts of each label that hold each term, by counts of each batch that Spark adds up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = terms_of()
        for batch in batches:
            seen: Counter = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.update((t, label) for t in terms(text))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())], ["term", "label", "n"])

    return rows.select("text", F.col("toxic").cast("int")).mapInArrow(count, "term string, label int, n long").groupBy("term", "label").agg(F.sum("n").alias("n"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = TRAINING_ROWS) -> Toxicity:
    """Learns the lexicon, the weights and the scale from about ``rows`` texts of each label at most.

    Rows without a text or label are left out. Without toxic or clean texts the model is empty
    and scores every text low.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("toxic"))
    chosen = sample(labels.where("toxic = 1"), id_col, rows).unionByName(sample(labels.where("toxic = 0"), id_col, rows))
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
    texts = texts.join(small(chosen, 2 * rows, 16), id_col).select("text", "toxic").distinct()  # copies prove nothing
    texts = Workspace(spark, "toxicity").save(texts, "training")
    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Toxicity([])
    n_toxic, n_clean = sizes[1], sizes[0]

    every = lambda: lambda text: entries_of(set(WORDS.findall(text.lower())))
    counted = _counted(texts, every)
    common = counted.where((F.col("label") == 1) & (F.col("n") >= LEAST_TEXTS)).select("term", "n")
    clean = counted.where("label = 0").select("term", F.col("n").alias("n_clean"))
    both = common.join(clean, "term", "left").fillna(0, ["n_clean"])
    pure = both.where(F.col("n") / n_toxic >= TIMES * (F.col("n_clean") + 0.5) / n_clean).collect()
    toxic, clean = {r.term: r.n for r in pure}, {r.term: r.n_clean for r in pure}
    model = Toxicity(choose_entries(toxic, clean, n_toxic, n_clean))

    def matched():
        matcher = Matcher(model.entries)
        term = lambda word, entry, edits: f"1{word}" if edits else f"0{entry}"
        return lambda text: {term(w, *matcher.known[w]) for w in matcher.matches(set(WORDS.findall(text.lower())))}

    counts = {(r.term, r.label): r.n for r in _counted(texts, matched).collect()}
    model.usual = frozenset(t[1:] for t, _ in counts if t[0] == "1" and counts.get((t, 1), 0) / n_toxic < TIMES * counts.get((t, 0), 0) / n_clean)
    # As many clean words that stood in no text yet are to be expected near an entry as stood in one text only.
    matcher = Matcher(model.entries)
    rare = Counter(matcher.match(word)[0] for word in model.usual if counts["1" + word, 0] == 1)
    for entry in model.entries:
        weight = math.log((counts.get(("0" + entry, 1), 0) + 0.5) / n_toxic) - math.log((counts.get(("0" + entry, 0), 0) + 0.5) / n_clean)
        if weight > 1:
            model.weights[entry, 0] = weight
            if (misspelled := MISSPELLED * weight - math.log(1 + rare[entry])) > 0:
                model.weights[entry, 1] = misspelled
    model.entries = [e for e in model.entries if (e, 0) in model.weights]

    strength = strengths(spark, model)
    got = np.array([tuple(r) for r in texts.select(strength(F.col("text")), "toxic").collect()], float)  # two numbers a text
    model.slope, model.bias = fit_scale(got[:, 0], got[:, 1])
    return model


def fit_scale(strength: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and bias of the logistic curve through labelled strengths, by Newton's method with a weak prior."""
    x = np.column_stack([strength, np.ones(len(strength))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - label) + 0.01 * w)
    return float(w[0]), float(w[1])


def strengths(spark: SparkSession, model: Toxicity):
    """A function of a text column: the weight of its strongest window, 0 for null."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def strength(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(shared.value.entries, shared.value.weights, shared.value.usual)
        for texts in batches:
            yield pa.array([strongest_window(text.as_py() or "", matcher) for text in texts], pa.float64())

    def apply(text: Column) -> Column:
        return strength(text)

    return apply


def toxicity_of(spark: SparkSession, model: Toxicity):
    """A function of a text column: the probability that it is toxic; null and empty texts get the lowest."""
    strength = strengths(spark, model)

    def apply(text: Column) -> Column:
        return 1 / (1 + F.exp(-(F.lit(model.slope) * strength(text) + model.bias)))

    return apply


def toxic_documents(spark: SparkSession, sf_dir: str, least: float = 0.3) -> DataFrame:
    """The toxicity of every document, by a model that learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = remainder("doc_id", 4) == 2
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held.alias("held_out"), toxicity_of(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
