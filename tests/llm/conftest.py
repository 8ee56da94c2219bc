import pytest

# Made up for the tests: null, empty and blank texts, repeated rows and ids, one long text, odd characters.
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak near the river bank"
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, PROSE), (4, PROSE), (5, PROSE + " tonight"), (6, (PROSE + " ") * 2000),
    (7, "a\x1cb  c　<|endoftext|> It's WE'LL"), (8, "mail jo.doe@mail.example.com or +1 (202) 555-0147, card 4111 1111 1111 1111, ip 10.0.0.256"),
    (9, "4111111111111112 and 192.168.0.1"), (None, "no id at all"), (10, "é́ ß 日本語 テキスト"), (11, "word"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd rows, with further columns whose names the operators use themselves."""
    rows = [(i, t, "x", 0.5, 7) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, score double, n_words int")


@pytest.fixture(scope="session")
def none(odd):
    return odd.limit(0)


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
