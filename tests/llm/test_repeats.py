"""Removal of repeated passages against a search through all windows."""

import hashlib
import random
import re

from strata.llm.repeats import documents_without_repeats, without_repeats


def searched(rows, width=20):
    """(id, kept text, words, removed words) of each (id, text), by a dictionary of all windows."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    place = lambda i: (i is None, i or 0)
    first = {}
    for i, words in split:
        for k in range(len(words) - width + 1):
            w = tuple(words[k : k + width])
            first[w] = min(first.get(w, (place(i), k)), (place(i), k))
    out = []
    for i, words in split:
        gone, own = set(), set()
        for k in range(len(words) - width + 1):
            w = tuple(words[k : k + width])
            if first[w][0] < place(i) or w in own:
                gone.update(range(k, k + width))
            own.add(w)
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(out, key=repr)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeats_equal_a_search_of_all_windows(spark, odd, none):
    # Made-up texts from few words: long runs, periods, copies cut anywhere, and the odd rows.
    draw = random.Random(5)
    text = lambda n, v: " ".join(f"w{draw.randrange(v)}" for _ in range(n))
    base = [text(900, 5000), text(60, 3), "a " * 500, "a b " * 90, text(300, 40)]
    made = [(100 + i, t) for i, t in enumerate(base)]
    for i in range(60):
        t = draw.choice(base).split()
        a = draw.randrange(len(t))
        made.append((draw.randrange(300, 900), text(draw.randrange(30), 50) + " " + " ".join(t[a : a + draw.randrange(10, 700)]) + "\n" + text(draw.randrange(30), 50)))
    made = list(dict(made).items()) + [(None, base[0])]
    df = spark.createDataFrame(made, "doc_id long, text string").repartition(7)
    assert rows(without_repeats(df, "doc_id", "text")) == searched(made)
    assert rows(without_repeats(df, "doc_id", "text", 7)) == searched(made, 7)
    # Made-up copies that start or end with their text, where windows see no neighbours.
    cuts = [(i, " ".join(base[4].split()[a : a + 24])) for i, a in enumerate(range(0, 276, 3))] + [(999, base[4])]
    assert rows(without_repeats(spark.createDataFrame(cuts, "doc_id long, text string"), "doc_id", "text")) == searched(cuts)
    assert rows(without_repeats(odd, "doc_id", "text")) == searched([(r.doc_id, r.text) for r in odd.collect()])
    assert without_repeats(none, "doc_id", "text").count() == 0


def test_repeats_of_all_documents(spark, documents, data_dir):
    expected = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, kept, n, gone in searched([(r.doc_id, r.text) for r in documents.collect()])]
    assert rows(documents_without_repeats(spark, f"{data_dir}/sf0.001")) == sorted(expected, key=repr)
