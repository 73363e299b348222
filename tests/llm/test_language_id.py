import numpy as np
import pytest

from orderlake.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.compare import collect_rows
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, generate_text

# Three synthetic languages, each sharing half of its syllables with the next.
LANGUAGES = {"aa": SYLLABLES[:40], "bb": SYLLABLES[20:60], "cc": SYLLABLES[40:80]}


def make_labelled_documents(spark, seeds: range, n_words: int):
    rows = [
        (n, generate_text(n, n_words, LANGUAGES[lang]), lang)
        for n in seeds
        for lang in LANGUAGES
    ]
    return documents(spark, rows, "lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(*row, None) for row in edge_case_rows()] + [
        (1, None, "dd"),
        (2, "123", "dd"),
    ]
    train_df = make_labelled_documents(spark, range(150), 40).union(
        documents(spark, invalid_rows, "lang string")
    )
    return train_language_model(train_df)


def score_predictions(model, labelled_df):
    predictions_df = labelled_df.select(
        "lang", model.predict("text").alias("p")
    ).select("lang", "p.*")
    return predictions_df.withColumn(
        "right", (predictions_df.best_guess == predictions_df.lang).cast("int")
    ).toPandas()


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == tuple(LANGUAGES)
    results = score_predictions(
        model, make_labelled_documents(spark, range(1000, 1100), 30)
    )
    assert (results.language == results.lang).mean() > 0.98


def test_short_text_scores_are_calibrated_and_low_confidence_is_rejected(spark, model):
    results = score_predictions(
        model, make_labelled_documents(spark, range(1000, 1400), 1)
    )
    accepted = results[results.language != "und"]
    assert results.score.mean() == pytest.approx(results.right.mean(), abs=0.08)
    assert 0.2 < len(accepted) / len(results) < 0.9
    assert accepted.right.mean() > results.right.mean() + 0.1


def test_texts_without_letters_or_in_unknown_script_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + ½ = €😀"), (2, "Это совсем другой язык")]
    results = identify_languages(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in results}
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert {by_id[doc_id][1:] for doc_id in (-1, -2, -3, 1)} == {("und", "und", 0.0)}
    assert by_id[2].language == "und" and by_id[2].best_guess in LANGUAGES


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 10_000, LANGUAGES['aa'])} {generate_text(2, 60_000, LANGUAGES['cc'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().best_guess
        == "cc"
    )


def test_capped_training_sample_is_independent_of_partitioning(spark):
    train_df = make_labelled_documents(spark, range(50), 20)
    config = TrainingConfig(max_examples=30, steps=20)
    model_a, model_b = (
        train_language_model(train_df.repartition(n), config) for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(documents(spark, [], "lang string"))
    result_df = identify_languages(documents(spark, [(1, "word")]), model)
    assert collect_rows(result_df) == [(1, "und", "und", 0.0)]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    input_df = make_labelled_documents(spark, range(1000, 1030), 2)
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert collect_rows(identify_languages(input_df, loaded)) == collect_rows(
        identify_languages(input_df, model)
    )
