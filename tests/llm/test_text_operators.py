"""Each text operator against a brute-force version, an exact round trip or held-out accuracy."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import contamination, language, nearest, overlap, packing, privacy, quality, sharding, tokens, toxicity
from strata.llm.shared import Workspace, remainder

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_token_counts_equal_the_library(odd, none, documents):
    whole = Tokenizer.from_file(WORD_BPE)
    for df in (odd, documents):
        expected = sorted(((r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False).ids)) for r in df.collect()), key=repr)
        assert rows(tokens.count_tokens(df, "doc_id", "text", WORD_BPE), "doc_id", "n_bytes", "n_tokens") == expected
    assert tokens.count_tokens(none, "doc_id", "text", WORD_BPE).count() == 0


def test_packing_is_a_round_trip_without_gaps(odd, none, documents):
    whole = Tokenizer.from_file(BYTE_BPE)
    for df in (odd, documents):
        pieces = packing.pack(df, "doc_id", "text", BYTE_BPE).toPandas()
        expected = Counter(tuple(whole.encode(r.text or "", add_special_tokens=False).ids) + (0,) for r in df.collect())
        assert pieces.length.sum() == sum(len(k) * n for k, n in expected.items())
        once = pieces.groupby("doc_id", dropna=False).filter(lambda g: g.length.sum() == g.doc_tokens.iloc[0])
        for _, group in once.sort_values("start").groupby("doc_id", dropna=False):
            assert tuple(np.frombuffer(b"".join(group.ids), "<u4")) in expected
        laid = pieces.sort_values(["sequence_id", "offset"])
        assert (laid.groupby("sequence_id").length.cumsum() - laid.length == laid.offset).all()
        assert laid.groupby("sequence_id").length.sum().max() <= 1024
        assert laid.sequence_id.nunique() == laid.sequence_id.max() + 1
        assert laid.length.sum() > 0.98 * 1024 * (laid.sequence_id.nunique() - 1)
    assert packing.pack(none, "doc_id", "text", BYTE_BPE).count() == 0


def test_new_words_take_few_calls_of_the_tokenizer():
    # Made-up texts: every word is new, symbols stand beside words, and the memory overflows many times.
    texts = [" ".join(f"w{k * 977 + i:x}{mark}" for i, mark in enumerate(["", ",", "'s", ".é", "…,", "&'s", "<|endoftext|>", " \n", "&&&", "ß)"] * 40)) for k in range(12)]
    with open(BYTE_BPE, encoding="utf-8") as f:
        units = packing.UnitIds(f.read())
    whole, encoded = units.tokenizer, []

    class Counting:
        def encode_batch_fast(self, batch, **options):
            encoded.extend(batch)
            return whole.encode_batch_fast(batch, **options)

    units.tokenizer = Counting()
    for text in texts:
        units.size *= 1000
        assert np.frombuffer(units.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert units.earlier and len(encoded) < 600  # of 4800 words


def test_passages_equal_a_search_word_by_word(spark, odd, none, documents, data_dir):
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text")
    items = items.union(spark.createDataFrame([(900, "Lazy dog!"), (901, None), (902, ""), (None, "the quick"), (900, "Lazy dog!")], items.schema))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in items.where("item_id IS NOT NULL").collect():
        found = word.findall((r.text or "").translate(LOWER))
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(r.item_id)
    lengths = {len(w) for w in windows}
    search = contamination.passage_hits(items, "item_id", "text")
    for df in (odd, documents):
        expected = []
        for r in df.collect():
            found, hit, names = word.findall((r.text or "").translate(LOWER)), set(), set()
            for n in lengths:
                for k in range(len(found) - n + 1):
                    if own := windows.get(tuple(found[k : k + n])):
                        names |= own
                        hit |= set(range(k, k + n))
            expected.append((r.doc_id, len(found), len(hit), sorted(names)))
        assert rows(df.select("doc_id", search(F.col("text")).alias("f")), "doc_id", "f.n_words", "f.n_hit", "f.item_ids") == sorted(expected, key=repr)
    assert none.select(search(F.col("text"))).count() == 0


def test_passages_with_a_word_out_of_place(spark, odd):
    items = spark.createDataFrame([(1, "quick fox jumps lazy dog")], "item_id long, text string")
    exact, near = (contamination.passage_hits(items, "item_id", "text", slop=s) for s in (0, 4))
    found = odd.where("doc_id = 5").select(exact(F.col("text")).n_hit, near(F.col("text")).n_hit).head()
    assert tuple(found) == (0, 8)


def test_top_k_equals_all_products(spark):
    random = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in random.normal(size=8).round(1)]) for i in range(150)]
    vectors += [(200, vectors[3][1]), (201, vectors[3][1]), (250, None), (251, [1.0, None] * 4), (252, [float("nan")] * 8), (253, [float("inf")] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(5)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i < 250}
    expected = [(q, k + 1, i, -s) for q in whole if q % 50 == 0 for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    assert rows(nearest.top_k(df, "vec_id", "embedding", F.col("vec_id") % 50 == 0), "query_id", "rank", "id", "score") == sorted(expected, key=repr)
    assert nearest.top_k(df.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def brute_groups(df, n, percent):
    sets = {}
    for r in df.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER))
        sets.setdefault(r.doc_id, {tuple(found[k : k + n]) for k in range(max(1, len(found) - n + 1))} if found else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_groups_equal_all_comparisons(spark, odd, none, documents, n, percent):
    # Made-up near copies: the first text with ever more of its words replaced.
    words = documents.where("length(text) > 1500").orderBy("doc_id").first().text.split()
    near = [(10_000 + k, " ".join(f"new{k}-{i}" if i % 97 < k else w for i, w in enumerate(words))) for k in range(6)]
    for df in (odd.where("doc_id IS NOT NULL").select("doc_id", "text"), documents.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))):
        assert set(rows(overlap.similar_groups(df, "doc_id", "text", n, percent), "doc_id", "n_shingles", "component_id")) == brute_groups(df, n, percent)
    assert overlap.similar_groups(none, "doc_id", "text", n, percent).count() == 0
    assert overlap.without_near_copies(odd, "text", n, percent).count() == 10  # of four alike one stays


def test_personal_data_by_hand(spark, odd, none):
    spans = privacy.personal_spans(spark)
    found = odd.where("doc_id IN (8, 9)").select("doc_id", "text", spans(F.col("text")).alias("spans"))
    assert {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in found.collect()} == {
        8: [("email", "jo.doe@mail.example.com"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0147")],
        9: [("ip", "192.168.0.1")],
    }
    masked = {r[0]: r[1] for r in odd.where("doc_id < 10").select("doc_id", privacy.masked(F.col("text"), spans(F.col("text")))).collect()}
    assert masked[9] == "4111111111111112 and <IP>" and masked[1] is None and masked[2] == ""
    assert none.select(spans(F.col("text"))).count() == 0


def test_a_word_that_only_stands_with_one_entity_discloses_it(spark):
    # Made-up texts: "zorblax" always stands near one address, "please" and "at" near all of them.
    texts = [f"please ask zorblax {name} at boss@corp.example.com" for name in ("today", "again", "first", "twice", "later", "once")]
    texts += [f"w{k} please write at p{k}@corp.example.com" for k in range(60)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert privacy.learn_terms(df, "text", Workspace(spark, "privacy-test")) == [["zorblax"]]


def test_copies_do_not_hide_a_disclosing_word(spark):
    # Made-up texts: "zorblax" stands near one address in ten contexts, one of them in a text with many copies.
    texts = [f"ask zorblax {name} at boss@corp.example.com" for name in "today again first twice later once soon never often daily".split()]
    texts += texts[:1] * 1000 + [f"w{k} please write at p{k}@corp.example.com" for k in range(1000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert privacy.learn_terms(df, "text", Workspace(spark, "privacy-test")) == [["zorblax"]]


def test_a_word_near_rare_entities_discloses_them(spark):
    # Made-up texts: every address and number stands in one text only; "zorblax" stands near those of one domain.
    texts = [f"ask zorblax {name} at {name}@zorb.example.com" for name in "today again first twice later".split()]
    texts += [f"w{k} please write at p{k}@corp{k}.example.com" for k in range(40)] + [f"w{k} please write at {chr(97 + k % 20)}{chr(97 + k // 20)}" for k in range(40, 400)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert privacy.learn_terms(df, "text", Workspace(spark, "privacy-test")) == [["zorblax"]]


def test_common_words_are_set_aside_by_few_texts(spark, monkeypatch):
    # Made-up texts: "zorblax" stands near one address only, "at" near all of them and in every other text.
    texts = [f"ask zorblax {name} at boss@corp.example.com" for name in "today again first twice later".split()]
    texts += [f"w{k} please write at p{k}@corp.example.com" for k in range(500)]
    other = spark.range(80_000).select(F.concat(F.lit("please write at "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    df = spark.createDataFrame([(t,) for t in texts], "text string").union(other)
    looks, count = [], privacy.rare_enough

    def counted(texts, candidates, *names):
        looks.append((texts.count(), {r.term for r in candidates.collect()}))
        return count(texts, candidates, *names)

    monkeypatch.setattr(privacy, "rare_enough", counted)
    assert privacy.learn_terms(df, "text", Workspace(spark, "privacy-test")) == [["zorblax"]]
    assert "at" in looks[0][1] and looks[0][0] < 3000 and "at" not in looks[-1][1] and looks[-1][0] == df.count()


def test_shards_have_equal_bytes_and_no_gaps(odd, none, documents):
    table = documents.select("doc_id", F.crc32(F.col("text")).alias("content"), F.length("text").alias("n"), (F.octet_length("text") + 8).alias("size"))
    placed = sharding.kd_shards(table, ["n"], "content", "doc_id", "size", 6).toPandas()
    assert len(placed) == documents.count()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * placed["size"].max()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    odd = odd.select("doc_id", F.hash("text").alias("content"), F.length("text").alias("n"), F.lit(8).alias("size"))
    assert sharding.kd_shards(odd, ["n"], "content", "doc_id", "size", 24).count() == 13
    assert sharding.kd_shards(odd.limit(0), ["n"], "content", "doc_id", "size", 24).count() == 0


def held_out(spark, data_dir, fit, score, label):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = remainder("doc_id", 4) == 2
    model = fit(docs, labels.where(~held), "doc_id", "text", label)
    return model, score(docs.join(labels.where(held), "doc_id"), model).toPandas()


def test_quality_on_held_out_labels(spark, data_dir, odd, none):
    score = lambda df, m: quality.with_statistics(df, "text").select("quality", m.score(F.col("statistics")).alias("p"))
    model, found = held_out(spark, data_dir, quality.fit_quality, score, "quality")
    assert ((found.p >= 0.7) == (found.quality == 1)).mean() > 0.95
    assert score(odd.withColumn("quality", F.lit(1)), model).where("p BETWEEN 0 AND 1").count() == odd.count()
    assert score(none.withColumn("quality", F.lit(1)), model).count() == 0


def test_many_quality_rules_are_one_expression(spark):
    rules = [(((name, k % 2 == 0, k / 7), ("digits", True, 0.1)), k / 10 - 2) for k in range(40) for name in quality.STATISTICS[:2]]
    texts = [{name: (i * 3 + j) / 2 for j, name in enumerate(quality.STATISTICS)} | {"digits": i / 10} for i in range(6)]
    df = spark.createDataFrame([(i, [t[name] for name in quality.STATISTICS]) for i, t in enumerate(texts)], "i int, statistics array<double>")
    found = df.select("i", quality.QualityModel(0.5, rules).score(F.col("statistics")).alias("p"))
    for i, p in rows(found, "i", "p"):
        total = 0.5 + sum(w for rule, w in rules if all((texts[i][name] > bound) == above for name, above, bound in rule))
        assert p == pytest.approx(1 / (1 + np.exp(-total)))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") == 1


def test_toxicity_on_held_out_labels(spark, data_dir, odd):
    score = lambda df, m: df.select("toxic", toxicity.toxicity_of(spark, m)(F.col("text")).alias("p"))
    model, found = held_out(spark, data_dir, toxicity.fit_toxicity, score, "toxic")
    assert (found.p[found.toxic == 1] >= 0.3).mean() > 0.6 and (found.p[found.toxic == 0] >= 0.3).mean() < 0.05
    assert score(odd.withColumn("toxic", F.lit(0)), model).where("p BETWEEN 0 AND 1").count() == odd.count()


def test_misspelled_and_quoted_words():
    matcher = toxicity.Matcher(["moron$", "idiot$", "lowei"], {(e, k): 4.0 for e in ("moron$", "idiot$", "lowei") for k in (0, 1)})
    edits = {"moron": 0, "morron": 1, "moon": 1, "mor0n": 1, "loweiheit": 0, "idiots": 1, "idol": None, "clean": None, "m": None}
    assert {w: (m[1] if (m := matcher.match(w)) else None) for w in edits} == edits
    assert toxicity.strongest_window('you moron', matcher) > toxicity.strongest_window('he said "you moron" to them', matcher) > 0


def test_misspellings_that_training_lacks(spark):
    # Made-up texts: the toxic ones spell their abuse right, and clean ones use "oron", one letter short of "moron".
    texts = [(k, f"w{k} is an {('idiot', 'moron')[k % 2]} there", 1) for k in range(40)] + [(k, f"w{k} is an oron there", 0) for k in range(40, 240)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_of(spark, toxicity.fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"), "doc_id", "text", "toxic"))
    new = spark.createDataFrame([(w, f"he is an {w} there") for w in ("idiot", "idi0t", "idiott", "mor0n", "oron", "word")], "word string, text string")
    assert {r.word for r in new.select("word", score(F.col("text")).alias("p")).where("p >= 0.3").collect()} == {"idiot", "idi0t", "idiott", "mor0n"}


def test_abuse_in_few_of_many_toxic_texts(spark):
    # Made-up texts: "snollop" is the only abuse in 30 of 4000 toxic ones.
    texts = [(k, f"w{k} is an {'snollop' if k < 30 else 'idiot'} there", 1) for k in range(4000)] + [(k, f"w{k} is an owl there", 0) for k in range(4000, 8000)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_of(spark, toxicity.fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"), "doc_id", "text", "toxic"))
    assert df.where((score(F.col("text")) >= 0.3) != (F.col("toxic") == 1)).count() == 0


def test_a_rare_language_is_learned(spark):
    # Made-up texts: 20 of 20,000 are in the second language.
    df = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1000 == 7, "xx").otherwise("en").alias("lang"))
    df = df.withColumn("text", F.concat(F.when(F.col("lang") == "xx", "zorbu klaxi mupti ").otherwise("the owl sat there "), F.col("doc_id")))
    predict = language.language_of(spark, language.fit_language_model(df, "doc_id", "text", "lang", 400))
    assert df.where((F.col("lang") == "xx") & (predict(F.col("text")).lang == "xx")).count() == 20


def test_language_on_held_out_texts(spark, data_dir, odd, none):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = remainder("doc_id", 3) == 1
    predict = language.language_of(spark, language.fit_language_model(docs.where(~held), "doc_id", "text", "lang"))
    found = docs.where(held & F.col("lang").isNotNull()).select("lang", predict(F.col("text")).alias("p")).toPandas()
    assert (found.lang == found.p.map(lambda p: p["lang"])).mean() > 0.97
    assert {r[0]: r[1] for r in odd.select("doc_id", predict(F.col("text")).lang).where("doc_id IN (1, 2, 3, 11)").collect()}.items() >= {1: "und", 2: "und", 3: "und"}.items()
    assert none.select(predict(F.col("text"))).count() == 0


def test_linked_sets_share_the_tokens_they_need():
    # Made-up sets of numbers: each pair differs in as many of them as the similarity allows.
    random, bands = np.random.default_rng(1), overlap.Bands(80)
    for size in [1, 2, 5, 9, 10, 40, 333, 2000]:
        for _ in range(20):
            both = random.integers(0, 1 << 63, size, np.uint64)
            extra = random.integers(0, 1 << 63, size // 4, np.uint64)
            cut = random.integers(0, len(extra) + 1)
            pair = [np.sort(np.concatenate([both, part])) for part in (extra[:cut], extra[cut:])]
            grams, begins = np.concatenate(pair), np.cumsum([0, len(pair[0]), len(pair[1])])
            held = [set(), set()]
            for row, token in bands.tokens(grams, begins):
                for k in (0, 1):
                    held[k] |= set(token[row == k].tolist())
            shared, needs = held[0] & held[1], bands.needs(grams, begins)
            assert any(all(sum(t & 1 == odd for t in shared) >= needs[odd, k] for k in (0, 1)) for odd in (0, 1))
