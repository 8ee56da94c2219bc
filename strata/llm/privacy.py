"""Personal data in texts, and the terms that give it away.

Emails, addresses of machines, card and phone numbers are found by their form. A corpus can
reveal such an entity by a plain word too, if the word hardly ever occurs without it. So the
words around entities are counted over the whole corpus: a word whose pointwise mutual
information with an entity comes near the entity's own information content discloses it, and is
masked wherever it stands. Copies of one passage prove nothing, so a word must stand next to
the entity among different neighbours.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import Workspace

#: Kinds of personal data in the order in which spans are listed; ``term`` is a disclosing word.
KINDS = ("email", "ip", "card", "phone", "term")
OWNER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\W\d_]+")

#: Characters on either side of an entity whose words are its context.
CONTEXT = 40
#: Contexts that a word needs, and the part of an entity's information that it must give.
LEAST_CONTEXTS, DISCLOSURE = 3, 0.8
#: Texts that are looked at first, to set common words aside, and how many times as many come next.
FIRST_TEXTS, MORE_TEXTS = 2048, 8
#: Tasks that share the first texts: few, so that each meets enough contexts to set a common word aside by itself.
FIRST_TASKS = 4
#: Terms that go to every executor at a time.
TERM_BLOCK = 200_000

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_emails(text: str) -> Iterator[Span]:
    """Emails from left to right: each @ with a domain behind it, and the owner's characters before it."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in OWNER:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def find_entities(text: str) -> list[Span]:
    """(kind, start, end) of personal data by its form, in the order of kinds."""
    found: list[Span] = []
    if "@" in text:
        found += find_emails(text)
    if DIGIT.search(text):
        found += (("ip", *m.span()) for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += (("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15)
    return found


def placed_words(text: str, spans: list[Span]) -> list[tuple[int, int, str, int]]:
    """(start, end, word, hash of its neighbours) of the words outside entities; entities are neighbours too."""
    parts: list[tuple[int, int, bool]] = []
    at = 0
    for start, end in [*sorted((a, b) for _, a, b in spans), (len(text), len(text))]:
        parts += ((*m.span(), True) for m in WORD.finditer(text, at, start))
        parts.append((start, end, False))
        at = max(at, end)
    beside = ["", *(text[a:b] for a, b, _ in parts)]
    return [(a, b, text[a:b].lower(), zlib.crc32(f"{beside[k]} {beside[k + 2]}".encode())) for k, (a, b, word) in enumerate(parts) if word]


def hashed(name: str) -> int:
    """A signed 64-bit number for an entity."""
    number = zlib.crc32(name.lower().encode()) << 32 | zlib.adler32(name.encode())
    return number - (number >> 63 << 64)


def groups_of(kind: str, entity: str) -> list[str]:
    """What an entity is counted under besides itself: its kind, and the owner and domain of an email."""
    owner, _, domain = entity.partition("@")
    return [kind, f"{owner}@", f"@{domain}"] if domain else [kind]


def contexts(text: str) -> set[tuple[int, bool, str | None, int]]:
    """(entity, whether it is a group, word near it, hash of that word's neighbours).

    The entity itself has the word None and the hash of its passage.
    """
    out: set[tuple[int, bool, str | None, int]] = set()
    if spans := find_entities(text):
        words = placed_words(text, spans)
        starts = [w[0] for w in words]
        for kind, start, end in spans:
            low, high = max(0, start - CONTEXT), end + CONTEXT
            near = [w for w in words[bisect_left(starts, low) : bisect_left(starts, high)] if w[1] <= high]
            for k, name in enumerate([text[start:end], *groups_of(kind, text[start:end])]):
                entity = hashed(name)
                out.add((entity, k > 0, None, zlib.crc32(text[low:high].encode())))
                out.update((entity, k > 0, word, around) for _, _, word, around in near)
    return out


def disclosing_terms(docs: DataFrame, text_col: str) -> DataFrame:
    """(term, most) of the words that disclose an entity unless they stand in more than ``most`` different contexts.

    A word's information about an entity reaches the part ``DISCLOSURE`` of the entity's own if
    the entity is near in at least p ** (1 - DISCLOSURE) of the word's contexts, p being the
    entity's share of the texts. Equal contexts and equal texts count once. Entities that stand in
    a few texts only are judged by their groups; a group in most texts tells nothing.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c for text in batch.column(0) for c in contexts(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([c[k] for c in found], t) for k, t in enumerate((pa.int64(), pa.bool_(), pa.string(), pa.int64()))], ["entity", "grouped", "term", "around"])

    total = texts.select(F.xxhash64("text")).distinct().count()
    seen = texts.mapInArrow(near, "entity long, grouped boolean, term string, around long").distinct()
    pairs = seen.groupBy("entity", "grouped", "term").agg(F.count("*").alias("n"))
    entities = pairs.where(F.col("term").isNull()).select("entity", "grouped", F.least(F.lit(1.0), F.col("n") / max(1, total)).alias("share"))
    entities = entities.where("NOT grouped OR share <= 0.5")
    often = pairs.where(F.col("term").isNotNull() & (F.col("n") >= LEAST_CONTEXTS)).join(entities, ["entity", "grouped"])
    return often.groupBy("term").agg(F.max(F.col("n") / F.pow("share", F.lit(1 - DISCLOSURE))).alias("most"))


def _blocks(terms: DataFrame) -> list[list[tuple]]:
    """The rows of different terms in bounded blocks for the executors."""
    blocks = -(-terms.count() // TERM_BLOCK)
    return [[tuple(r) for r in terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k).collect()] for k in range(blocks)]


def rare_enough(texts: DataFrame, candidates: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Stores the candidates (term, most) that stand in no more than ``most`` different contexts of the texts."""
    kept, blocks = [], _blocks(candidates)
    for k, block in enumerate(blocks):
        shared = texts.sparkSession.sparkContext.broadcast(dict(block))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            most = shared.value
            open_terms, seen = set(most), defaultdict(set)
            for batch in batches:
                for text in batch.column(0):
                    text = text.as_py()
                    if not open_terms.isdisjoint(WORD.findall(text.lower())):
                        for _, _, word, around in placed_words(text, find_entities(text)):
                            if word in open_terms:
                                seen[word].add(around)
                                if len(seen[word]) > most[word]:  # too many already, whatever other texts hold
                                    open_terms.remove(word)
                                    seen[word] = {None}
            held = [(term, around) for term, found in seen.items() for around in found]
            yield pa.RecordBatch.from_arrays([pa.array([h[0] for h in held], pa.string()), pa.array([h[1] for h in held], pa.int64())], ["term", "around"])

        different = texts.mapInArrow(count, "term string, around long").distinct().groupBy("term").agg(F.count("*").alias("n"), F.bool_or(F.col("around").isNull()).alias("many"))
        common = different.join(candidates, "term").where("many OR n > most").select("term")
        own = F.pmod(F.xxhash64("term"), F.lit(len(blocks))) == k
        kept.append(work.save(candidates.where(own).join(common, "term", "left_anti"), f"{name}-{k}"))
    return reduce(DataFrame.unionByName, kept) if kept else candidates


def learn_terms(docs: DataFrame, text_col: str, workspace: Workspace) -> list[list[str]]:
    """Blocks of disclosing terms: their information about an entity reaches ``DISCLOSURE`` of its own.

    A few texts are enough to show that a word has too many contexts, as most words near entities
    do. The others are counted in ever more texts and at last in all. A word thus comes with few
    more contexts than it may have, however large the corpus.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    candidates = workspace.save(disclosing_terms(docs, text_col), "candidates")
    place, total, looked_at = F.pmod(F.xxhash64("text"), F.lit(1 << 30)), docs.count(), FIRST_TEXTS
    while 4 * looked_at < total:
        part = texts.where(place < looked_at * (1 << 30) // total)
        part = part.repartition(FIRST_TASKS) if looked_at == FIRST_TEXTS else part
        candidates = rare_enough(part, candidates, workspace, f"terms-{looked_at}")
        looked_at *= MORE_TEXTS
    candidates = rare_enough(texts, candidates, workspace, "terms")
    return [[term for term, _ in rows] for rows in _blocks(candidates)]


def personal_spans(spark: SparkSession, terms: list[list[str]] | None = None):
    """A function of a text column: an array of (kind, start, end), by kind and start.

    Places count code points; the end is exclusive. ``terms`` are blocks of disclosing terms;
    they are reported where no other span stands. Null and empty texts have no spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    shared = [spark.sparkContext.broadcast(set(block)) for block in terms or []]

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for text in texts:
                text = text.as_py() or ""
                found = find_entities(text)
                if shared:
                    taken = list(found)
                    for m in WORD.finditer(text):
                        if any(m[0].lower() in block.value for block in shared) and not any(a < m.end() and m.start() < b for _, a, b in taken):
                            found.append(("term", *m.span()))
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            yield pa.array(out, kind)

    def apply(text: Column) -> Column:
        return spans(text)

    return apply


def mask_text(text: str | None, spans: list[dict]) -> str | None:
    """The text with every span replaced by its kind, such as <EMAIL>; of overlapping spans the first one counts."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += text[at : span["start"]], f"<{span['kind'].upper()}>"
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def masked(text: Column, spans: Column) -> Column:
    """A text column with the spans of ``personal_spans`` masked; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([mask_text(t.as_py(), s.as_py()) for t, s in zip(texts, found)], pa.string())

    return mask(text, spans)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its personal data by kind and all spans to mask."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    spans = personal_spans(spark, learn_terms(docs, "text", Workspace(spark, "privacy")))
    found = docs.select("doc_id", spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "term")
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
