import random

from pyspark.sql import functions as F

from rfmlab.llm.language import page_languages, with_language

#: Syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ern", "ung", "ich"]}


def text(rng, language, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n))


def run(docs):
    return with_language(docs, F.col("declared"), F.col("host"))


def test_text_outweighs_a_wrong_declaration_and_short_texts_lean_on_their_host(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, "aa" if i % 2 else "bb"), "AA" if i % 2 else "bb", f"h{i % 2}.{'xa' if i % 2 else 'xb'}") for i in range(400)]
    rows += [(1000, text(rng, "aa"), "bb", "h0.xb"), (1001, "ab", None, "h1.xa"), (1002, "ab", None, "h0.xb"), (1003, "ab", None, "new.xb"), (1004, "12 34 !", "aa", "h1.xa")]
    rows += [(1005, None, "aa", "h1.xa"), (1006, "", None, None), (None, text(rng, "bb", 20_000), None, None), (0, *rows[0][1:]), (1007, text(rng, "bb"), "zz", "h0.xb")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, declared string, host string, language string")
    got = run(docs).collect()
    assert len(got) == len(rows)
    assert got[0].asDict().keys() == {"doc_id", "text", "declared", "host", "language", "posterior", "accepted"}
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].language == ("aa" if i % 2 else "bb") and by_id[i].accepted for i in range(400))
    assert [by_id[i].language for i in (1000, 1001, 1002, 1003, None, 1007)] == ["aa", "aa", "bb", "bb", "bb", "bb"]
    assert [by_id[i].accepted for i in (1004, 1005, 1006)] == [False] * 3
    assert all(0 <= r.posterior <= 1 for r in got)


def test_nothing_declared_or_no_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None, None)], "doc_id long, text string, declared string, host string")
    assert [(r.language, r.accepted) for r in run(docs).collect()] == [(None, False)]
    assert run(docs.where("doc_id > 1")).count() == 0


def test_rare_languages_are_learned_or_left_as_declared(spark):
    rng = random.Random(6)
    rare = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30))
    rows = [(i, text(rng, "aa" if i % 2 else "bb"), "aa" if i % 2 else "bb", None) for i in range(1200)]
    rows += [(2000 + i, rare(["pyx", "wov", "quj"]), "cc", None) for i in range(6)] + [(3000, rare(["fje", "dzy", "vhö"]), "dd", None)]
    got = {r.doc_id: r for r in run(spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")).collect()}
    assert [(got[i].language, got[i].accepted) for i in (*range(2000, 2006), 3000)] == [("cc", True)] * 6 + [("dd", True)]


def test_pages_are_judged_by_markup_and_host_too(spark, tmp_path):
    rng = random.Random(7)
    page = lambda language, body: f'<!DOCTYPE html><HTML class="x" lang="{language}-XX"><script>var ka = "<p>";</script><body><p>{body}</p></body></html>'
    rows = [(i, f"https://h{i % 2}.{'xa' if i % 2 else 'xb'}:80/p?q=1", page(*(("aa", text(rng, "aa")) if i % 2 else ("bb", text(rng, "bb"))))) for i in range(200)]
    rows += [(1000, "http://new.xa/", "<p>zz</p>"), (1001, "//new.xb/a", "<p>zz</p>"), (1002, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in page_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and (got[3].lang, got[3].host) == ("aa", "h1.xa")
    assert all(got[i].language == ("aa" if i % 2 else "bb") for i in range(200))
    assert (got[1000].language, got[1001].language, got[1002].accepted) == ("aa", "bb", False)
