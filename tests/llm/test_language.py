"""Tests for language identification, using synthetic languages and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from tallyfit.llm.language import (
    LanguageModel,
    fit_shares,
    filter_by_language,
    select_shares,
)
from tallyfit.llm.queries import language_predictions
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi nu ta ri po se".split(),
    "bb": "sch ung ver ein heit zu ge lich".split(),
    "cc": "при сто ва ни ко ло ду же".split(),
}
SCHEMA = "text string, lang string"


def generate_language_text(language: str, n_chars: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_chars)
    )[:n_chars]


def identify(spark, model: LanguageModel, texts: list[str | None]) -> list:
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .coalesce(1)
        .select(model.identify("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, 3000, seed), language)
        for language in SYLLABLES
        for seed in range(1, 4)
    ]
    invalid = [
        (None, "aa"),
        ("123", "digits"),
        (generate_language_text("aa", 99), None),
        (generate_language_text("aa", 99), "und"),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(spark.createDataFrame(rows + invalid, SCHEMA))
    )


def test_em_finds_maximum_likelihood_shares():
    likelihoods = np.array([[1.0] * 30 + [0.05] * 10, [0.02] * 30 + [1.0] * 10])
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    shares, log_likelihood = fit_shares(likelihoods, np.array([40]))
    assert (shares[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=2e-3
    )


def test_penalty_controls_language_selection():
    likelihoods = np.array([[1.0] * 39 + [1e-4], [1e-4] * 39 + [1.0]])
    lenient, strict = (
        select_shares(likelihoods, np.array([40]), penalty)[:, 0]
        for penalty in (0.0, 10.0)
    )
    assert lenient == pytest.approx([0.975, 0.025], abs=1e-3) and strict.tolist() == [
        1.0,
        0.0,
    ]


def test_identifies_languages_and_shares_in_mixed_text(spark, model):
    mixed, monolingual = identify(
        spark,
        model,
        [
            f"{generate_language_text('bb', 600)} {generate_language_text('cc', 1400).upper()}",
            generate_language_text("aa", 500_000),
        ],
    )
    assert model.languages == ("aa", "bb", "cc")
    assert mixed.lang == "cc" and mixed.shares == pytest.approx(
        {"bb": 0.3, "cc": 0.7}, abs=0.02
    )
    assert tuple(monolingual) == ("aa", 1.0, {"aa": 1.0})


def test_edge_case_texts_are_classified_independently(spark, model):
    texts = [
        None,
        "",
        " 12 ?! 🎉 \u0301",
        "日本語のテキスト" * 9,
        "ka",
        "ka",
        f"{generate_language_text('aa', 90)} {generate_language_text('bb', 70)}",
    ]
    predictions = identify(spark, model, texts)
    assert list(map(tuple, predictions[:3])) == [("und", 0.0, {})] * 3
    assert (
        predictions[3].lang in model.languages
        and predictions[3].score == 0
        and predictions[4].lang == "aa"
    )
    assert identify(spark, model, texts[::-1]) == predictions[::-1]


def test_filter_keeps_target_languages_and_their_mixtures(spark, model):
    mixed = " ".join(generate_language_text(language, 200) for language in SYLLABLES)
    texts = [
        generate_language_text("aa", 300),
        generate_language_text("bb", 300),
        mixed,
        None,
        "1",
        "日本語" * 50,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered_df = filter_by_language(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and get_physical_plan(filtered_df).count("over_chunks(") == 1
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0, 1, 2]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["bb"]).collect()
    ] == [1]


def test_saved_model_reproduces_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = [f"{generate_language_text('aa', 90)} {generate_language_text('cc', 70)}"]
    assert identify(spark, LanguageModel.load(spark, str(tmp_path)), texts) == identify(
        spark, model, texts
    )


def test_handles_empty_training_set(spark):
    empty_model = LanguageModel.fit(spark.createDataFrame([], SCHEMA))
    assert identify(spark, empty_model, ["word"])[0].lang == "und"
    filtered_df = filter_by_language(
        documents(spark, enumerate(["word", "1"])), empty_model
    )
    assert [row.text for row in filtered_df.collect()] == ["word"]


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample, "documents")
    }
    rows = language_predictions(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(str(key).encode()) % 5 == 0 for key in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )
