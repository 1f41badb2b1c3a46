"""Learned operators: held-out accuracy on invented languages and labels, and odd rows."""

from __future__ import annotations

from ordercast.llm.language import detect_languages
from ordercast.llm.nbsvm import quality_scores
from ordercast.llm.urls import ALLOWED_WORDS, BLOCKED_WORDS, Rule, judge_urls, starting_table


def test_language_identification_on_held_out_texts(spark, prose):
    # the second language shares no syllable with the first
    other = str.maketrans("bdklmnr", "fghptvz")
    rows = [(k, prose(k, 30) if k % 2 else prose(k, 30).translate(other), "aa" if k % 2 else "bb") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = detect_languages(docs).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 40
    assert all(row["lang_pred"] == row["lang"] and 0 <= row["score"] <= 1 for row in found)


def test_language_of_odd_rows(odd_docs, no_docs):
    rows = {row["doc_id"]: row for row in detect_languages(odd_docs).collect()}
    assert [rows[k]["lang_pred"] for k in (0, 1, 2)] == ["und"] * 3
    assert rows[5]["lang_pred"] == "aa"
    assert detect_languages(no_docs).count() == 0


def test_quality_scores_on_held_out_texts(spark, prose):
    # made up for the test: poor texts shout
    rows = [(k, prose(k, 60) if k % 3 else prose(k, 60).upper().replace(" ", "!! "), int(k % 3 > 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality_scores(docs, docs).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 60
    assert sum(row["predicted"] == row["quality"] for row in found) >= 0.98 * len(found)


def test_quality_scores_without_a_choice_of_labels(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (3, None)], "doc_id long, quality int")
    rows = quality_scores(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and len({row["score"] for row in rows}) == 1
    assert quality_scores(no_docs, labels).count() == 0


RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
URLS = {1: "https://a.com/x", 2: "http://M.Example.com/en/1?q=/de/", 3: "http://www.example.com/en/", 4: "http://notexample.com/en/",
        5: None, 6: "no address", 7: "https://poker-casino.example.org/en/1", 8: "https://library.example.org/en/1",
        9: "http://a.com", 10: "ftp://X#frag", 11: "https://b.example.com/de/2#/en/"}


def test_urls_follow_the_longest_rule_then_the_model(spark):
    pages = spark.createDataFrame([(k, url, "x") for k, url in URLS.items()], "page_id long, url string, host string")
    rows = {row["page_id"]: row for row in judge_urls(pages, RULES).collect()}
    assert {k: row["rule"] for k, row in rows.items() if row["rule"]} == {
        1: "com/", 2: "example.com/en/", 3: "www.example.com/en/", 4: "com/", 11: "com/"}
    assert [rows[k]["verdict"] for k in (1, 2, 3, 7, 8)] == ["allow", "block", "allow", "block", "allow"]
    assert (rows[2]["host"], rows[2]["path"]) == ("m.example.com", "/en/1")
    assert (rows[5]["host"], rows[6]["path"], rows[9]["path"], rows[10]["host"]) == ("", "", "", "x")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_url_model_knows_its_words_in_new_names_and_allows_unknown_ones(spark):
    """A fifth of the words at a time is kept from training."""
    blocked = {True: [], False: []}
    for k in range(5):
        lists = [[word for i, word in enumerate(words) if i % 5 != k] for words in (BLOCKED_WORDS, ALLOWED_WORDS)]
        unseen = [f"http://{word}.example.com/en/{i}" for i, word in enumerate(ALLOWED_WORDS) if i % 5 == k]
        known = [f"http://{a}.{b}-site.example.org/fr/7" for a, b in zip(lists[0], lists[0][3:])]
        pages = spark.createDataFrame(enumerate([*unseen, *known]), "page_id long, url string")
        for row in judge_urls(pages, [], starting_table(*lists)).collect():
            blocked[row["page_id"] >= len(unseen)].append(row["verdict"] == "block")
    assert sum(blocked[False]) <= 0.02 * len(blocked[False])
    assert sum(blocked[True]) >= 0.9 * len(blocked[True])
