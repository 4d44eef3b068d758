import random

from pyspark.sql import functions as F

from rfmlab.llm.decontaminate import find_leaks, without_leaks

ITEM = "A train leaves Paris at 9 with 40 passengers and 12 kg of mail, then it meets Anna after 9 hours on the northern line."


def test_reworded_questions_are_found_and_inconsistent_ones_are_not(spark):
    rng = random.Random(1)
    noise = lambda n: " ".join(rng.choices("one two red blue lamp tree river stone cloud".split(), k=n)) + ". "
    reworded = ITEM.replace("9", "7").replace("40", "55").replace("Paris", "Rome").replace("Anna", "Otto").replace("kg", "lbs")
    texts = {
        1: noise(50) + ITEM + " " + noise(2000),
        2: noise(9) + reworded,
        3: reworded.replace("after 7", "after 8"),
        4: noise(300),
        5: None,
        6: "",
        7: " ".join(ITEM.split()[:9]) + " " + noise(40),
        8: ITEM.upper().lower(),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "y"), (None, ITEM, "z")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, None), (12, "short item"), (None, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in find_leaks(docs, items).collect()}
    assert got == {(1, 10): False, (2, 10): True, (None, 10): False}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]
    assert find_leaks(docs, items.where(F.lit(False))).count() == 0
    assert find_leaks(docs.where(F.lit(False)), items).count() == 0


def test_longer_values_new_first_names_added_words_and_shared_values_are_found(spark):
    item = "Anna buys 12 red apples at the market and gives 40 of them to Paul before the old shop closes its doors for the night."
    texts = [
        item.replace("12", "1,000"),
        item.replace("40", "3.5").replace("Paul", "Paul Smith"),
        item.replace("Anna", "Otto"),
        item.replace("before the", "just before the"),
        item.replace("12", "20").replace("40", "20"),
        "Nobody knows when the river will reach the town, but 12 people wait there with Paul and look at the dark water below.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "Anna walks to the old mill by the river.")], "item_id long, text string")
    got = {r.doc_id: r.coverage for r in find_leaks(docs, items).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    assert got[0] == got[2] == got[4] == 1


def test_questions_of_numbers_are_found_with_the_same_values_only(spark):
    item = "12 + 45 - 7 * 3 / 9 = 88, 15, 16 or 23?"
    texts = ["Homework. " + item + " Show your work.", item.replace("45", "46").replace("9", "8").replace("15", "5"), "1 2 3 4 5 6 7 8 9 10 11 12 13", "river " * 200_000 + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.reworded) for r in found) == [(0, False), (3, False)]
