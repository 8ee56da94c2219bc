"""Splitting of whole CSV files against Python's csv module, and each problem a file can have."""

import csv
import io
import random

from strata.sources.csv_text import read_csv_text

COLUMNS = ["id", "name", "note"]


def read(spark, texts, **options):
    files = spark.createDataFrame(list(enumerate(texts)), "file int, content string")
    found = [[] for _ in texts]
    for r in sorted(read_csv_text(files, "content", COLUMNS, **options).collect(), key=lambda r: (r.file, r.line or 0)):
        found[r.file].append((r.problem, r.id, r.name, r.note))
    return found


def test_lines_equal_the_csv_module(spark):
    draw = random.Random(3)
    parts = ["a", " ", '"', ",", "\n", "\r\n", "é", "NA", "", "x" * 40]
    texts, expected = [], []
    for _ in range(60):
        names = draw.sample(COLUMNS, 3)
        rows = [["".join(draw.choices(parts, k=draw.randrange(5))) for _ in names] for _ in range(draw.randrange(1, 6))]
        out = io.StringIO()
        csv.writer(out, lineterminator=draw.choice(["\n", "\r\n"]), quoting=draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerows([names, *rows])
        texts.append(out.getvalue() + draw.choice(["", "\n", "\r\n\n"]))
        expected.append([(None, *(r[names.index(c)] for c in COLUMNS)) for r in rows])
    assert read(spark, texts) == expected


def test_problems_and_missing_fields(spark):
    none = (None, None, None)
    long = "q" * 300_000
    cases = {
        "": [("no header", *none)], "\n\r\n": [("no header", *none)], None: [("no header", *none)],
        "id,name\n": [(None, *none)], "\nname,id\r\n7\r\n": [(None, None, "7", None)],
        'id,other\n1,2': [("unknown column", "1", None, None)], "id,id\n1,2": [("repeated column", "1", None, None)],
        "id,name\n1,2,3": [("surplus fields", "1", "2", None)], "id,name\n1,2,": [("surplus fields", "1", "2", None)],
        'id,name\n1,"2\n3,4': [("unclosed quote", "1", '"2', None), (None, "3", "4", None)],
        'id,"name\n1,2': [("unclosed quote", "1", None, None)],
        'id,name\n1,5" pipe\n2,"a"b': [(None, "1", '5" pipe', None), (None, "2", "ab", None)],
        f'id,name\n1,"{long}"\n': [(None, "1", long, None)],
    }
    assert read(spark, list(cases)) == list(cases.values())


def test_empty_lines_stay_unless_dropped(spark):
    text = 'id,name,note\n,,\n1,,\n"",,""\n , ,\n,,,,,\n'
    kept = [(None, "", "", ""), (None, "1", "", ""), (None, "", "", ""), (None, " ", " ", ""), ("surplus fields", "", "", "")]
    assert read(spark, [text])[0] == kept
    assert read(spark, [text], drop_empty_lines=True)[0] == [kept[1], kept[3]]
