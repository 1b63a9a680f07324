"""Language, toxicity, domain and token operators against held-out rows, brute force and exact round trips."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, domain_scores, language_id, toxicity

DOCS = "doc_id long, text string, lang string, source string"


def sentence(rnd: random.Random, syllables: list[str], n: int = 60) -> str:
    return " ".join("".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 3))) for _ in range(n))


# Invented languages for the test.
TONGUES = {"aa": ["ka", "to", "mi", "shu"], "bb": ["ent", "ver", "och", "üb"], "cc": ["ou", "eau", "ré", "il"]}


@pytest.fixture(scope="module")
def tongues(spark):
    rnd = random.Random(5)
    rows = [(i, sentence(rnd, TONGUES[k]), k, None) for i, k in enumerate(list(TONGUES) * 60)]
    return spark.createDataFrame(rows, DOCS)


def test_held_out_languages_are_recognised(spark, tongues):
    held_out = F.col("doc_id") % 4 == 0
    models = language_id.train(tongues.where(~held_out))
    found = tongues.where(held_out).select("lang", language_id.identify(spark, models)(F.col("text")).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0.5 < r["f"]["score"] <= 1 for r in found)


def test_without_known_languages_every_text_is_unknown(spark, tongues, scratch):
    for i, rows in enumerate((tongues.limit(0), tongues.withColumn("lang", F.lit(None).cast("string")).limit(3))):
        rows.write.parquet(f"{scratch}/{i}/documents.parquet")
        found = language_id.document_languages(spark, f"{scratch}/{i}").collect()
        assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * (3 * i)


def test_texts_without_letters_have_no_language(spark, tongues):
    models = language_id.train(tongues)
    odd = spark.createDataFrame([(None,), ("",), ("12 - 3\n",), ("k",), ("KATOMI " * 200_000,)], "text string")
    found = [r["f"] for r in odd.select(language_id.identify(spark, models)(F.col("text")).alias("f")).collect()]
    assert [f["lang"] for f in found[:3]] == ["und"] * 3 and [f["score"] for f in found[:3]] == [0.0] * 3
    assert found[3]["lang"] in TONGUES and found[4]["lang"] == "aa"


def test_toxic_strings_give_texts_away(spark):
    rnd = random.Random(7)
    plain = ["ar", "bel", "cor", "dun", "eth", "fil", "gor", "hem"]
    rows = []
    for i in range(600):
        text, toxic = sentence(rnd, plain, 80), i % 4 == 0
        if toxic:  # an insult made up for the test
            words = text.split()
            for _ in range(4):
                words.insert(rnd.randrange(len(words)), "zwackelplotz" + rnd.choice(plain))
            text = " ".join(words)
        rows.append((i, text, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = toxicity.train(docs.drop("toxic"), docs.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    found = docs.where("doc_id % 5 = 0").select("toxic", toxicity.toxicity(learned)(F.col("text")).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity(learned)(F.col("text")).alias("s"))
    assert [r["s"] for r in odd.collect()] == [0.0, 0.0]


def test_threshold_fits_the_true_mix_at_every_sample_size(spark, monkeypatch):
    # Here a text gains one byte for each exclamation mark; a tenth of the ordinary texts have one.
    monkeypatch.setattr(toxicity, "gain", lambda _: lambda text: F.length(F.regexp_extract(text, "!*$", 0)).cast("double"))
    rnd = random.Random(8)
    rows = [(i, f"text {i}" + "!" * (rnd.randint(1, 6) if i % 10 == 0 else int(rnd.random() < 0.1)), int(i % 10 == 0)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert [toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), per_class=n).threshold for n in (8000, 800)] == [1.5, 1.5]


def test_no_labels_give_no_toxic_texts(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    learned = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(learned)(F.col("text")).alias("s")).first()["s"] == 0.0


def test_target_texts_score_lower(spark, tongues):
    docs = tongues.withColumn("good", F.when(F.col("lang") == "aa", True))
    scored = domain_scores.score_domains(docs, domain_scores.train_models(docs, "text", "good"), "doc_id", "text").join(docs, "doc_id")
    by_lang = {r["lang"]: r for r in scored.groupBy("lang").agg(F.max("difference").alias("most"), F.min("difference").alias("least")).collect()}
    assert by_lang["aa"]["most"] < 0 < min(by_lang["bb"]["least"], by_lang["cc"]["least"])


def test_domains_of_equal_spelling_differ_in_wording(spark):
    # Both domains have the same words in the same numbers; only the pairs differ.
    rnd = random.Random(6)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(80)]
    pairs = {True: list(zip(vocabulary[::2], vocabulary[1::2])), None: list(zip(vocabulary[::2], vocabulary[3::2] + vocabulary[1:2]))}
    rows = [(i, " ".join(w for _ in range(30) for w in rnd.choice(pairs[good])), good) for i, good in enumerate([True, None, None] * 40)]
    docs = spark.createDataFrame([*rows, (rows[0][0], "...", True)], "doc_id long, text string, good boolean")
    models = domain_scores.train_models(docs, "text", "good")
    found = domain_scores.score_domains(docs, models, "doc_id", "text", docs.where("good")).collect()
    assert len(found) == len(rows) + 1 and sum(r["difference"] is None for r in found) == 1
    good = {i for i, _, g in rows if g}
    assert all((r["difference"] < 0) == (r["doc_id"] in good) for r in found if r["difference"] is not None)


@pytest.mark.parametrize("most_frequent", [1, 30, 200_000])
def test_domain_scores_equal_brute_force(spark, monkeypatch, most_frequent):
    monkeypatch.setattr(domain_scores, "MOST_FREQUENT", most_frequent)
    rnd = random.Random(10)
    texts = [None, "", "...", "once", "Ünd ünd AND and"] + [" ".join(rnd.choice("abcdefghij") * rnd.randint(1, 3) for _ in range(rnd.randint(1, 40))) for _ in range(60)]
    rows = [(i, t, True if i % 3 == 0 else None) for i, t in enumerate(texts)]
    grams, counts = [], {True: Counter(), None: Counter()}
    for _, t, good in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        grams.append(Counter([(x,) for x in w] + list(zip(w, w[1:]))))
        counts[good].update(grams[-1])
    size = {d: sum(c.values()) for d, c in counts.items()}

    def bits(found: Counter, domain: bool | None, own: bool) -> float:
        total = 0.0
        for g, n in found.items():
            share = (counts[domain][g] - n * own) / size[domain]
            total -= n * log2(0.5 * share + 0.5 * (counts[True][g] + counts[None][g]) / sum(size.values()))
        return total / sum(found.values())

    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").withColumn("document", F.lit("clash")).withColumn("own", F.lit("clash"))
    found = domain_scores.score_domains(docs, domain_scores.train_models(docs, "text", "good"), "doc_id", "text", docs.where("good")).collect()
    assert len(found) == len(rows)
    for r in found:
        _, _, good = rows[r["doc_id"]]
        if grams[r["doc_id"]]:
            want = [bits(grams[r["doc_id"]], d, d == good) for d in (True, None)]
            assert [r["target_bits"], r["background_bits"], r["difference"]] == pytest.approx([*want, want[0] - want[1]])
        else:
            assert r["difference"] is None


def test_domain_scores_take_little_disk(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "MOST_FREQUENT", 1)  # every n-gram has to meet its counts
    rnd = random.Random(12)
    vocabulary = ["".join(rnd.choice("abcdefgh") for _ in range(3)) for _ in range(100)]
    rows = [(i, " ".join(rnd.choice(vocabulary) for _ in range(500)), i % 2 == 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scores = domain_scores.score_domains(docs, domain_scores.train_models(docs, "text", "good"), "doc_id", "text", docs.where("good"))

    def exchanged() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(f.length() for f in map(files.apply, range(files.size())) if f.getName().endswith(".data"))

    # What is exchanged stays to be measured, and the counts are as if there were too many to broadcast.
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        before = exchanged()
        assert scores.where("difference is not null").count() == len(rows)
        assert 0 < exchanged() - before < 2 * sum(len(text) for _, text, _ in rows)
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def test_domain_without_texts_gives_no_scores(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string").withColumn("good", F.lit(None).cast("boolean"))
    rows = domain_scores.score_domains(docs, domain_scores.train_models(docs, "text", "good"), "doc_id", "text").collect()
    assert [r["difference"] for r in rows] == [None, None]


def test_tokens_equal_those_of_merging_pair_by_pair(spark):
    rnd = random.Random(3)
    parts = ["a", "b", " ", "\n", "  ", "é", "ß", "你好", "😀", "'s", "'re", "1", "23", "!", "<|endoftext|>", "the", "\x1c", "　", " ", "ing", "aaa", "--", "\t", "\x00"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 40))) for _ in range(1500)]
    texts += ["".join(rnd.choice("abcdeinst") for _ in range(60)) for _ in range(500)] + ["a" * 30_000, ""]
    mine, theirs = bpe.load(), Tokenizer.from_str(bpe.load().definition)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "i long, text string")
    coded = docs.select("i", bpe.encoder(spark, mine)(F.col("text")).alias("ids"))
    for r in coded.select("i", "ids", bpe.token_count(F.col("ids")).alias("n"), bpe.decoder(spark, mine)(F.col("ids")).alias("back")).collect():
        text = texts[r["i"]] if r["i"] >= 0 else ""
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert bytes(r["ids"]) == b"".join(i.to_bytes(4, "little") for i in expected)
        assert (r["n"], r["back"]) == (len(expected), text)
