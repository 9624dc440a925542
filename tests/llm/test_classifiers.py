"""Tests for the toxicity, quality and language classifiers on small synthetic corpora."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import make_documents_df, random_words
from tests.support import column, collect_by_key
from wardlens.llm import language, quality, toxicity
from wardlens.llm.factorization import FactorizationMachine, TrainingConfig
from wardlens.llm.features import SparseRows

EDGE_CASE_TEXTS = [None, "", " \n", "1234 ?!", random_words(0, 200_000)]
SYLLABLES = {"aa": "ka ki ku ta to", "bb": "sch ung ein ä pf", "cc": "да не ов ти ри"}


def accuracy(scored_df, score_col, label_col):
    return scored_df.agg(
        avg(((col(score_col) >= 0.5) == (col(label_col) == 1)).cast("int"))
    ).first()[0]


def random_language_words(lang, seed, length):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(length)]


def test_forward_pass_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(3, 5))
    model = FactorizationMachine(np.arange(5), np.array([0.2]), weights, factors)
    x = {0: 0.5, 2: -1.0, 3: 0.25}
    interactions = sum(
        factors[:, i] @ factors[:, j] * x[i] * x[j] for i, j in combinations(x, 2)
    )
    logit = 0.2 + sum(weights[i] * x[i] for i in x) + interactions
    rows = SparseRows(np.array([0, 3]), np.array(list(x)), np.array(list(x.values())))
    expected = [1 / (1 + math.exp(-value)) for value in (0.2, logit)]
    assert model.forward(rows)[0] == pytest.approx(expected)


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    """Each of two words is toxic for only one of two groups, so no single word is predictive."""
    rows = []
    for n in range(1200):
        word, group = n % 2, n // 2 % 2
        text = [
            *random_words(n, 8, vocabulary=50),
            ("grub", "snork")[word],
            ("elves", "trolls")[group],
        ]
        rows.append((n, text, int(word == group)))
    docs = make_documents_df(spark, rows, ", toxic int")
    train_df = docs.where("doc_id < 1000")
    test_df = docs.where("doc_id >= 1000")

    def held_out_accuracy(config):
        model = toxicity.fit_toxicity(docs, train_df, config)
        return accuracy(toxicity.score_toxicity(test_df, model), "toxicity", "toxic")

    assert held_out_accuracy(TrainingConfig()) > 0.97
    assert held_out_accuracy(TrainingConfig(rank=0)) < 0.8


def test_toxicity_scores_full_text_and_handles_edge_cases(spark):
    def make_text(n):
        return random_words(n, 20 + 9 * n, vocabulary=300) + [
            f"grubbl{n}",
            "Grubbly!",
        ] * (n % 4 == 0)

    rows = [(n, make_text(n), int(n % 4 == 0)) for n in range(200)]
    docs = make_documents_df(
        spark, [*rows, *rows[:9], (None, "x", 1), (300, None, None)], ", toxic int"
    )
    model = toxicity.fit_toxicity(docs, docs)
    toxic_suffix_text = [*random_words(7, 3000, vocabulary=300), *["GRUBBLERS"] * 9]
    edge_case_df = make_documents_df(
        spark, [*enumerate([*EDGE_CASE_TEXTS, toxic_suffix_text]), (None, "")]
    )
    scores = collect_by_key(
        toxicity.score_toxicity(edge_case_df, model), "doc_id", "toxicity"
    )
    assert scores[0] == scores[1] == scores[None]
    assert all(0 <= score <= 1 for score in scores.values())
    filtered_df = toxicity.drop_toxic(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns
    assert set(column(filtered_df, "doc_id")) == {0, 1, 2, 3, 4, None}


def test_quality_learns_from_structure_and_metadata(spark):
    def make_row(n):
        words, variant = random_words(n, 60), n % 8
        corrupted = {0: [word.upper() + "!!" for word in words], 1: words[:5] * 12}
        return (
            n,
            corrupted.get(variant, words),
            "farm" if variant == 2 else None,
            n * n,
            int(variant > 2),
        )

    extra_schema = ", site string, size long, mark int"
    docs = make_documents_df(spark, map(make_row, range(600)), extra_schema)
    labels = docs.where("doc_id < 400").select("doc_id", col("mark").alias("quality"))
    model = quality.fit_quality(
        docs.union(docs), labels.union(labels), metadata=["site", "size"]
    )
    held_out_df = quality.score_quality(docs.where("doc_id >= 400"), model)
    assert accuracy(held_out_df, "quality", "mark") == 1

    edge_case_df = make_documents_df(
        spark,
        [(n, text, None, None, 0) for n, text in enumerate(EDGE_CASE_TEXTS)],
        extra_schema,
    )
    scored_df = quality.score_quality(
        edge_case_df.withColumn("quality", lit("old")), model
    )
    scores = collect_by_key(scored_df, "doc_id", "quality")
    assert scored_df.columns == [*edge_case_df.columns, "quality"]
    assert scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores.values())


def test_single_class_or_empty_training_data_gives_constant_scores(spark):
    extra_schema = ", toxic int, quality int"
    docs = make_documents_df(spark, [(1, "a", 1, 1), (2, "b", 1, 1)], extra_schema)
    empty_df = make_documents_df(spark, [], extra_schema)
    single_class_model = quality.fit_quality(docs, docs)
    assert (
        column(quality.score_quality(docs, single_class_model), "quality") == [0.75] * 2
    )
    untrained_model = toxicity.fit_toxicity(empty_df, empty_df)
    assert (
        column(toxicity.score_toxicity(docs, untrained_model), "toxicity") == [0.5] * 2
    )
    assert toxicity.drop_toxic(docs, untrained_model).count() == 2
    assert (
        quality.score_quality(empty_df, quality.fit_quality(empty_df, empty_df)).count()
        == 0
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    rows = [
        (n, random_language_words(lang, n, 20), lang)
        for n in range(40)
        for lang in SYLLABLES
    ]
    rows += [(None, None, "dd"), (1, "12", "dd"), (2, "ka", None), rows[0]]
    docs = make_documents_df(spark, rows, ", lang string")
    model = language.fit_language_model(docs)
    assert model.languages == ("aa", "bb", "cc")
    assert 0 < np.count_nonzero(model.weights) < model.weights.size

    mixed_text = random_language_words("aa", 0, 20) + random_language_words(
        "cc", 0, 100_000
    )
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "KAKITO",
        random_language_words("bb", 99, 3),
        mixed_text,
    ]
    predictions = language.identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert column(predictions, "lang_pred") == ["und"] * 4 + ["aa", "bb", "cc"]
    assert [score > 0.5 for score in column(predictions, "lang_score")] == [
        False
    ] * 4 + [True] * 3


def test_temperature_scaling_calibrates_confidence(spark):
    """20% of the labels are flipped, which caps the expected accuracy of any model at 80%."""
    rng, rows = random.Random(0), []
    for n in range(3000):
        true_lang, wrong_lang = rng.sample(["aa", "bb"], 2)
        rows.append(
            (
                n,
                random_language_words(true_lang, n, 12),
                wrong_lang if rng.random() < 0.2 else true_lang,
            )
        )
    docs = make_documents_df(spark, rows, ", lang string")
    model = language.fit_language_model(docs.where("doc_id < 2000"))
    predictions = language.identify_languages(docs.where("doc_id >= 2000"), model)
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    confidence, held_out_accuracy = predictions.agg(
        avg("lang_score"), avg(is_correct)
    ).first()
    assert held_out_accuracy > 0.7
    assert confidence == pytest.approx(held_out_accuracy, abs=0.06)


def test_language_model_fit_on_empty_input_predicts_undetermined(spark):
    model = language.fit_language_model(make_documents_df(spark, [], ", lang string"))
    predictions = language.identify_languages(
        make_documents_df(spark, [(1, "kaki")]), model
    )
    assert predictions.select("lang_pred", "lang_score").collect() == [("und", 0.0)]
