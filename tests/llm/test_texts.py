"""Token counts, encoding, language, decontamination and near copies of texts."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm.bpe_codec import encode_and_decode
from orderlens.llm.decontamination import find_leaks
from orderlens.llm.jaccard_join import similar_documents
from orderlens.llm.jobs import word_vocabulary
from orderlens.llm.language import fit_languages, predict_language
from orderlens.llm.token_counts import count_tokens

DOCS = "doc_id long, text string, cells string, component_id long"
# Invented texts with odd characters, special strings and very long words.
ODD_TEXTS = [None, "", " \n\t ", "It's 12½ o'clock!!! ΣΑΣ", "a\x1cb\x85c\xa0d é É", "x" * 5000, "<|endoftext|>no<|startoftext|> END",
             "the cat sat on the mat " * 3000, "日本語 текст 🎉🎉", "the cat", "the cat"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(ODD_TEXTS)], DOCS)


def test_tokens_equal_the_library(odd_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    vocabulary = word_vocabulary()
    rows = count_tokens(encode_and_decode(odd_docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [list(r.ids) for r in rows] == expected
    assert [r.n_tokens for r in rows] == list(map(len, expected))
    assert [r.decoded for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_language_of_held_out_documents(spark, sf01, odd_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 2
    model = fit_languages(docs.where(~held_out))
    right = predict_language(docs.where(held_out), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    odd = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0) and odd[7][0] == "en"
    assert all(0 <= score <= 1 for _, score in odd.values())
    numerals = spark.createDataFrame([("½ ²",), ("Ⅷ 12 _",), ("½ the cat",)], "text string")
    assert [r.lang_pred for r in predict_language(numerals, model).collect()] == ["und", "und", "en"]
    empty = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in predict_language(odd_docs, empty).collect()} == {"und"}


def test_a_rare_language_has_its_own_share(spark):
    rows = [(" ".join(f"{a}{b}{i % 9}the" for a in "abcdefgh" for b in "xyz"), "en") for i in range(2000)] + [("talo ja koira", "fi")]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample_rows=20, entries=10)
    assert model.languages == ["en", "fi"] and {"talo", "ja", "koira"} <= set(model.words)


def _shingles(text, size):
    words = text.encode().lower().split() if text else []
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected_groups(texts, size, percent):
    """Compares every pair of texts."""
    sets, lowest = [_shingles(t, size) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    return {i: (len(s), lowest[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, size, percent):
    base = [f"w{i * i % 97}x{i}" for i in range(60)]
    texts = [None, "", "one", "One", "one two", "a b c", "A b\tc"]
    for n in (12, 25, 60):  # copies with up to four changed or missing words, some building on each other
        words = base[:n]
        texts += [" ".join(words), " ".join(words[1:]), " ".join(words[:-2]), " ".join(words).upper()]
        for changes in range(1, 5):
            words = [*words]
            words[(changes * 7) % n] = f"new{changes}"
            texts += [" ".join(words), " ".join(words[: n - changes])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(1))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size=size, percent=percent).collect()}
    assert got == _expected_groups(texts, size, percent)
    assert similar_documents(docs.limit(0)).count() == 0


def test_leaks_with_other_numbers_and_names(spark):
    # Invented questions; the second document asks the first one with other values.
    ask = "A farmer named {} sells {} boxes of apples for {} dollars each morning, so how much does {} earn in {} days?"
    questions = spark.createDataFrame([(1, ask.format("Tom", 12, 3, "Tom", 5)), (2, None), (3, "too short")], "item_id long, text string")
    texts = [ask.format("Tom", 12, 3, "Tom", 5), "Well. " + ask.format("Ann", 40, 9, "Ann", 8) + " Think.",
             ask.format("Ann", 40, 9, "Eve", 8), "A farmer sells apples each morning in the village and earns little.", None, "too short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash string")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in find_leaks(docs, questions).collect()}
    assert got[0, 1] == 0 and got[1, 1] == 4 and {d for d, _ in got} <= {0, 1, 2}
    assert find_leaks(docs, questions.limit(0)).count() == 0


def test_leaks_with_other_names_at_sentence_starts_and_in_lower_case(spark):
    # Invented questions whose names start sentences or stand inside them.
    apples = "{0} has 3 apples. {0} buys 5 more at the market. {0} then eats two of them on the way home. How many are left?"
    trains = "On Monday Anna Berg meets Carl Holm in Lund and they drive 60 km to Malmo, so how long does the trip of Anna and Carl take?"
    texts = [apples.format("Ann"), "Well. " + apples.format("Tom").lower(), trains.lower(), trains,
             "Ann has a dog. Ann buys 5 bones at the market. She then goes on her way home. How many people are there?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame([(1, apples.format("Tom")), (2, trains)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 1), (2, 2), (3, 2)}
    assert {r.doc_id: r.changed_slots for r in got if r.doc_id != 1} == {0: 1, 2: 0, 3: 0}


def test_similar_lines_elsewhere_do_not_hide_a_question(spark):
    # An invented question, copied word for word into a document with similar lines.
    ask = ("A train leaves Paris at 5 pm and drives 80 km each hour, so when does it reach the old town "
           "of Lyon if it stops for 20 minutes?")
    lines = "The bus leaves Geneva at 7 pm and drives 60 km each hour. " * 5
    docs = spark.createDataFrame([(1, f"{lines}{ask}"), (2, f"{ask} {lines}"), (3, lines)], "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame([(1, ask)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.share, r.changed_slots) for r in got} == {1: (1.0, 0), 2: (1.0, 0)}


def test_matches_of_documents_are_not_gathered_for_a_broadcast(spark, capsys):
    # An invented question in many documents: its matches are small as files and large in memory.
    ask = "A baker sells 12 loaves to Tom each day, so how many loaves does Tom buy from the baker in 3 weeks?"
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(ask).alias("text"))
    found = find_leaks(docs, spark.createDataFrame([(1, ask)], "item_id long, text string"))
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.where("share = 1 and changed_slots = 0").count() == 200


def test_documents_stay_if_no_language_can_be_learned(spark):
    # Invented texts; the last one is in a script that no labelled text has.
    texts = [("the dog and the cat", "en"), ("der Hund und die Katze", "de"), ("123 !?", None), (None, None), ("日本語", None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = [{r.text for r in corpus_pipeline.keep_known_languages(spark, d, "").collect()} for d in (unlabelled, docs)]
    assert kept == [{texts[0][0], texts[1][0], texts[4][0]}, {texts[0][0], texts[1][0]}]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    # Invented documents: one language each, a near copy, a benchmark question, and one without letters.
    english = " ".join(f"the house number{i % 7} of street{i} is near and" for i in range(40))
    question = "Which of the seven small towns near the river has the oldest bridge and the widest market square today"
    rows = [(1, english, "en"), (2, english + " indeed", "en"), (3, "12345 !!! ???", None), (4, f"Here it is. {question}", "en"),
            (5, "la maison est sur la colline avec un jardin et des arbres", "fr"), (None, "der Hund und die Katze im Garten", "de"), (5, "la maison est sur la colline avec un jardin et des arbres", "fr")]
    spark.createDataFrame([(i, t, lang, "s", len(t)) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0) for r in out) == [0, 1, 5] and all(len(r.ids) == r.n_tokens > 0 for r in out)
