"""Toxicity: the label model on planted voters, and held-out accuracy on invented insults."""

from __future__ import annotations

import numpy as np

from ordercast.llm.toxicity import NO_LABEL, fit_label_model, toxicity_scores, vote_bits


def test_label_model_recovers_accuracies_and_sees_copied_voters():
    chance = np.random.default_rng(5)
    toxic = chance.random(20_000) < 0.2
    votes = np.stack([np.where(toxic, chance.random(len(toxic)) < hit, chance.random(len(toxic)) < 0.05)
                      for hit in (0.9, 0.7, 0.6, 0.8)], axis=1).astype(int)
    votes = np.column_stack([votes, votes[:, 1]])
    label = np.where(np.arange(len(toxic)) % 50 == 0, toxic, NO_LABEL)
    keys, count = np.unique(np.column_stack([votes, label]), axis=0, return_counts=True)
    model = fit_label_model(keys[:, :-1], keys[:, -1], count)
    assert abs(model.toxic - 0.2) < 0.02
    assert model.parent[4] == 1 or model.parent[1] == 4
    assert model.vote[4 if model.parent[4] == 1 else 1, 1].round(1).tolist() == [0, 1]
    assert vote_bits(np.array([5]))[0, :4].tolist() == [1, 0, 1, 0]


def test_toxicity_of_held_out_texts(spark, prose):
    # invented insults: words of a stem that other texts lack, with endings that training may not have seen
    rows = [(k, f"{prose(k, 40)} zugu{prose(k + 5, 1)} {prose(k + 1, 20)} zuguzu{prose(k, 1)}" if k % 4 == 0 else prose(k, 62), int(k % 4 == 0))
            for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_scores(docs, docs).join(docs, "doc_id").where("held_out").collect()
    assert len(found) > 100
    assert sum(row["predicted"] == row["toxic"] for row in found) >= 0.98 * len(found)


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    rows = toxicity_scores(odd_docs.union(odd_docs), labels).collect()
    assert len(rows) == 2 * odd_docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    assert all(row["predicted"] == 0 for row in toxicity_scores(odd_docs, labels.limit(0)).collect())
    assert toxicity_scores(no_docs, labels).count() == 0
