"""Mixing, decontamination, pseudonyms and the pipeline."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordercast.llm import pseudonyms
from ordercast.llm.decontamination import find_benchmark_items
from ordercast.llm.mixing import mix_sources, quotas, route
from ordercast.llm.pseudonyms import DAY_FACTORS, luhn_sum, permute, permute_digits, pseudonymize, with_digits


def test_quotas_share_what_full_sources_cannot_take():
    assert quotas([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    assert quotas([0, 0], [1, 1]) == [0, 0]
    assert quotas([], []) == []


def test_routing_reroutes_shared_documents_before_it_repeats_any():
    # the shared pattern can serve both sources, the first source has nothing else
    flow = route([10, 10], [[0, 1], [1]], [10, 10])
    assert flow == [{0: 10, 1: 0}, {1: 10}]
    assert sum(route([10], [[0]], [25])[0].values()) == 25
    assert sum(route([10], [[0]], [45])[0].values()) == 30


def test_mix_reaches_targets_and_repeats_itself(spark, prose):
    rows = [(k, prose(k, 5 + k * 7 % 90), [None, "a", "b"][k % 3]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, F.array("source"), [5, 2, 1])
    taken = {row["pattern"]: row["taken"] for row in mix.documents.groupBy("pattern").agg(F.sum("taken").alias("taken")).collect()}
    for row in mix.sources.collect():
        name = f'["{row["source"]}"]' if row["source"] else "[null]"
        assert abs(taken[name] - row["target"]) <= 0.01 * row["target"]
    assert mix.documents.where("taken > 3 * size").count() == 0
    again = mix_sources(docs.repartition(7), F.array("source"), [5, 2, 1]).documents
    assert again.exceptAll(mix.documents).count() == 0


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mix_sources(odd_docs, F.array("source"), [1]).documents.count() == odd_docs.count()
    assert mix_sources(no_docs, F.array("source"), [1]).documents.count() == 0


# an invented question, its copy with other values, and one whose values do not fit together
QUESTION = "If Maro buys 3 km of rope and gives 3 km to the baker then how many knots does the rope of the baker hold"
CHANGED = QUESTION.replace("3 km", "8 miles").replace("Maro", "Lena")
INCONSISTENT = QUESTION.replace("3 km", "8 miles", 1).replace("3 km", "9 feet").replace("Maro", "Lena")


def test_benchmark_items_are_found_with_exchanged_values(spark, odd_docs, prose):
    texts = [f"{prose(k, 50)} {text} {prose(k + 9, 50)}" for k, text in enumerate([QUESTION, CHANGED, INCONSISTENT, QUESTION[:20]])]
    docs = spark.createDataFrame([*enumerate(texts), (4, None), (None, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "too short"), (7, QUESTION)], "item_id long, text string")
    rows = {(row["doc_id"], row["item_id"]): row["n_changed"] for row in find_benchmark_items(docs, items).collect()}
    assert rows == {(0, 7): 0, (1, 7): 5}
    assert find_benchmark_items(odd_docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_in_parts(spark, prose):
    words, long = prose(3, 24).split(), prose(4, 400)
    inserted = [*words[:8], "xu", *words[8:16], "xu", "xu", *words[16:]]
    dropped = words[:8] + words[9:16] + words[18:]
    texts = [f"{prose(k + 20, 50)} {' '.join(text)} {prose(k + 30, 50)}"
             for k, text in enumerate([inserted, dropped, long.split()[100:280], words[:8]])]
    items = spark.createDataFrame([(1, " ".join(words)), (2, long)], "item_id long, text string")
    rows = find_benchmark_items(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), items).collect()
    assert {(row["doc_id"], row["item_id"]): round(row["share"], 2) for row in rows} == {(0, 1): 1, (1, 1): 0.88, (2, 2): 0.45}


def test_numbers_of_a_changed_question_may_coincide(spark):
    # an invented question
    question = "A train with {} cars of {} seats stops at {} towns and {} people leave at each so how many stay on board"
    items = spark.createDataFrame([(1, question.format(7, 7, 9, 12))], "item_id long, text string")
    texts = [question.format(*values) for values in [(3, 8, 5, 6), (4, 4, 5, 5), (8, 3, 3, 2)]]
    rows = find_benchmark_items(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), items).collect()
    assert sorted((row["doc_id"], row["n_changed"]) for row in rows) == [(0, 4), (1, 4), (2, 4)]


def test_short_runs_and_short_items_are_found_anywhere(spark, prose):
    words = prose(5, 16).split()
    copied = " ".join([*words[:6], "xu", *words[7:10], "xu", "xu", *words[12:]])
    texts = [f"{prose(k + 40, 50 + k)} {copied} {prose(k + 50, 50)}" for k in range(3)]
    texts += ["ka Is 7 a prime lo", "ka. Is 9 a prime lo", "ka in Paris lo", "ka in Rome lo"]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "Is 7 a prime"), (3, "in Paris"), (4, " ")], "item_id long, text string")
    rows = find_benchmark_items(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), items).collect()
    assert {(row["doc_id"], row["item_id"]): row["n_changed"] for row in rows} == {
        (0, 1): 0, (1, 1): 0, (2, 1): 0, (3, 2): 0, (4, 2): 1, (5, 3): 0}


def test_permutation_is_a_bijection(spark):
    moved = spark.range(1000).select(permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "x").alias("y"))
    assert moved.distinct().count() == 1000 and moved.where("length(y) <> 3").count() == 0
    days = DAY_FACTORS[0] * DAY_FACTORS[1]
    assert spark.range(days).select(permute(F.col("id"), DAY_FACTORS, "k", "date").alias("y")).distinct().count() == days


def test_pseudonyms_keep_formats_and_link_values(spark, odd_docs):
    # invented personal data
    private = ["ana.b@mail.example.com", "4111 1111 1111 1111", "10.20.30.40", "1987-06-05", "+1 (212) 555-0100"]
    texts = [" and ".join(private), f"again {private[1]}.", "4111111111111112 10.20.30.400 1987-02-30 v1.2.3.4.5", None, ""]
    rows = [row.asDict() for row in pseudonymize(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), "key")
            .orderBy("doc_id").collect()]
    assert [row["n_replaced"] for row in rows] == [5, 1, 0, 0, 0]
    assert [row["text"] for row in rows[2:]] == texts[2:]
    assert not any(value in rows[0]["text"] for value in private)
    card = rows[0]["text"].split(" and ")[1]
    assert rows[1]["text"] == f"again {card}." and [len(part) for part in card.split(" ")] == [4] * 4
    assert spark.range(1).select(luhn_sum(F.lit(card.replace(" ", "")), 2) % 10).first()[0] == 0
    assert pseudonymize(odd_docs, "key").select("text").exceptAll(odd_docs.select("text")).count() == 0


def test_pseudonyms_of_national_layouts(spark):
    # invented personal data, and account numbers from public examples of the format
    private = {"03/14/1985": r"\d\d/\d\d/\d{4}", "14.03.1985": r"\d\d\.\d\d\.\d{4}", "3/14/1985": r"\d+/\d+/\d{4}",
               "25/12/1985": r"\d\d/\d\d/\d{4}", "March 14, 1985": r"[A-Z][a-z]+ \d+, \d{4}", "14 Mar 1985": r"\d+ [A-Z][a-z]{2} \d{4}",
               "415-555-0132": r"\d{3}-\d{3}-\d{4}", "415.555.0132": r"\d{3}\.\d{3}\.\d{4}", "020 7946 0958": r"0\d\d \d{4} \d{4}",
               "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB29NWBK60161331926819": r"GB\d\dNWBK\d{14}",
               "DE12 4111 1111 1111 1111": r"DE12( \d{4}){4}"}
    same = ["31/31/1985", "DE88 3704 0044 0532 0130 00", "1.2.3", "10/20", "In May 2020 came 300 400"]
    docs = spark.createDataFrame(enumerate([f"on {x}, then" for x in [*private, *same]]), "doc_id long, text string")
    new = [row["text"][3:-6] for row in pseudonymize(docs, "key").orderBy("doc_id").collect()]
    for (old, layout), changed in zip(private.items(), new):
        assert changed != old and re.fullmatch(layout, changed), (old, changed)
    assert new[len(private):] == same
    for account in new[9:11]:
        plain = account.replace(" ", "")
        assert int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def test_digits_are_computed_once_for_all_letters(spark):
    # digits drawn at random are all the same, unless they are drawn again for single letters
    digits = F.when(F.rand(1) < 0.5, "0" * 16).otherwise("9" * 16)
    made = spark.range(50).select(with_digits(F.lit("1234 5678-1234 5678"), digits).alias("text"), luhn_sum(digits, 2).alias("total"))
    rows = made.collect()
    assert {row["text"] for row in rows} == {"0000 0000-0000 0000", "9999 9999-9999 9999"}
    assert {row["total"] for row in rows} == {0, 144}


def test_joined_pattern_finds_what_its_parts_find(spark):
    # invented personal data, cut up and joined at random so that values touch words, marks and each other
    pieces = ["ana.b@mail.example.com", "10.20.30.40", "1987-06-05", "3/14/1985", "14.03.1985", "March 14, 1985", "14 Mar 1985",
              "078-05-1120", "4111 1111 1111 1111", "+1 (212) 555-0100", "(212) 555-0100", "415-555-0132", "020 7946 0958",
              "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "word", "Word", "é", "_", "%", "@", "+", "-", ".", "/", "(", "1", "\n"]
    pick = random.Random(1)
    texts = ["".join(pick.choice(pieces)[pick.choice([0, 0, 0, 1]):] + pick.choice(["", " ", " "]) for _ in range(12)) for _ in range(3000)]
    kinds = [getattr(pseudonyms, kind) for kind in "EMAIL ADDRESS DATE SOCIAL IBAN CARD PHONE NATIONAL".split()]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    joined, parts = (F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for pattern in (pseudonyms.ANY, "|".join(kinds)))
    assert docs.where(F.size(parts) > 1).count() > 1000
    assert docs.where(joined != parts).isEmpty()
    # letters inside words are passed over by one check, before any alternative is tried
    assert pseudonyms.ANY.startswith(r"(?<!\w)(?:") and pseudonyms.ANY.endswith("))")


def test_pipeline_stages_pass_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, folder)
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs.withColumn("copy", F.explode(F.lit([1, 2, 3]))).select(docs.columns)).count() == 0
        assert kept.count() > 0
        left = kept
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == left.count()


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_pipeline_stages_take_odd_rows(spark, data_root, name, request):
    docs = request.getfixturevalue(name)
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, os.path.join(data_root, "sf0.001")).count()


def test_pipeline_judges_rows_without_an_id_of_their_own(spark, data_root, prose):
    folder = os.path.join(data_root, "sf0.001")
    texts = [(1, prose(1, 90)), (1, prose(1, 90)), (1, prose(2, 90)), (None, prose(3, 90)), (None, prose(3, 90)), (None, "too short"),
             (2, prose(4, 90)), (None, prose(4, 90) + " ka"), (3, "short too")]
    docs = spark.createDataFrame([(*row, None, "s", "x") for row in texts],
                                 "doc_id long, text string, lang string, source string, row_id string")
    rules, copies = (stage for _, stage in corpus_pipeline.STAGES[:2])
    good = rules(spark, docs, folder)
    assert sorted(good.toPandas()["text"]) == sorted(text for _, text in texts if len(text) > 20)
    left = [(row["doc_id"], row["text"]) for row in copies(spark, good, folder).collect()]
    assert sorted(left, key=str) == sorted([texts[0], texts[2], texts[3], texts[6]], key=str)
