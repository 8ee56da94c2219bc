"""The filter audit against playing every order on every text."""

import re
from itertools import permutations

from strata.llm.filters import audit_filters, filter_interactions


def failures(text, repeated):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": repeated,
    }


def played(docs, labels):
    """(part, order, step) to the seven counts, text by text; docs are (id, text, part), labels id to (quality, toxic)."""
    first, out, removed_by = {}, {}, {}
    for i, text, _ in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        first.setdefault(text or "", i)
    for i, text, part in docs:
        fails, part = failures(text or "", first[text or ""] != i), part or ""
        quality, toxic = labels.get(i, (0, 0))
        for order in permutations("ABCDE"):
            alive = True
            for step, f in enumerate(order, 1):
                removed = alive and fails[f]
                row = out.setdefault((part, "".join(order), step), [0] * 6)
                for k, yes in enumerate((alive and not fails[f], removed, fails[f] and not alive, fails[f] and sum(fails.values()) == 1, removed and quality == 1, removed and toxic == 1)):
                    row[k] += yes
                removed_by[part, f] = removed_by.get((part, f), 0) + removed
                alive = alive and not fails[f]
    return {k: (*row, removed_by[k[0], k[1][k[2] - 1]]) for k, row in out.items()}


def counts(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_audit_equals_playing_each_text(spark, none):
    # Made-up texts: null, blank, capitals, symbols, long ones, repeats of each, null parts and labels.
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", " ", long, long, long.upper(), "#", long + " |", "a " * 300, "a " * 300, long, "HI", None]
    docs = [(i, t, [None, "x", "", "y"][i % 4]) for i, t in enumerate(texts)]
    labels = {0: (1, 0), 4: (1, 1), 5: (0, 1), 7: (None, 1), 9: (1, None)}
    table = spark.createDataFrame([(*d, 5, "n") for d in docs], "doc_id long, text string, lang string, mask int, part string")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] * 2, "doc_id long, quality int, toxic int")
    assert counts(audit_filters(table, marks, "doc_id", "text", "lang")) == played(docs, labels)
    assert audit_filters(table.limit(0), marks, "doc_id", "text", "lang").count() == 0
    unlabelled = counts(audit_filters(table, marks.limit(0), "doc_id", "text", "lang"))
    assert unlabelled == played(docs, {})


def test_audit_of_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert counts(filter_interactions(spark, folder)) == played(docs, labels)
