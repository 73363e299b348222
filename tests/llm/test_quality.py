import numpy as np
import pytest

from orderlake.frames import create_local_df
from orderlake.llm.additive_model import BoostingConfig, fit_additive_model
from orderlake.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from orderlake.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.compare import collect_column, collect_rows
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_text,
)


def generate_page(seed: int) -> str:
    """Generate prose for even seeds and low-quality text (menu, all caps or repetition) for odd."""
    words = generate_text(seed, 20 + seed % 90).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 12)),
    ]
    return low_quality_texts[seed % 3] if seed % 2 else " ".join(words) + "."


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    train_df = documents(
        spark, [*((n, generate_page(n)) for n in range(300)), *edge_case_rows()]
    )
    label_rows = [(n, 1 - n % 2) for n in range(300)] * 2 + [
        (None, 1),
        (-1, 0),
        (-4, None),
        (999, 1),
    ]
    return train_quality_model(train_df, labels(spark, label_rows), max_examples=200)


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).normal(size=(3000, 5))
    targets = (features[:, 1] * features[:, 3] > 0).astype(float)

    def evaluate_accuracy(n_pairs: int) -> float:
        fitted = fit_additive_model(
            features[:2000], targets[:2000], BoostingConfig(pairs=n_pairs)
        )
        assert [term.features for term in fitted.terms[5:]] == [(1, 3)] * n_pairs
        return ((fitted.probabilities(features[2000:]) > 0.5) == targets[2000:]).mean()

    assert evaluate_accuracy(0) < 0.6 and evaluate_accuracy(1) > 0.93


@pytest.mark.parametrize("n_examples", [1, 30])
def test_model_trained_on_single_class_always_predicts_it(n_examples):
    fitted = fit_additive_model(np.ones((n_examples, 3)), np.ones(n_examples))
    assert (fitted.probabilities(np.eye(3)) > 0.5).all()


def test_feature_ratios_are_computed_over_full_text():
    text_vector, empty_vector = extract_text_features(
        [b"Go go GO.\nend | 12\nend | 12", b""]
    )
    features = dict(zip(FEATURE_NAMES, text_vector, strict=True))
    assert (features["n_words"], features["doubled_words"]) == (9, 1 / 9)
    assert (features["distinct_lines"], features["finished_lines"]) == (2 / 3, 1 / 3)
    assert (features["digits"], features["symbols"]) == (4 / 27, 2 / 27)
    assert not empty_vector.any()


def test_drops_low_quality_text_and_keeps_prose_on_unseen_data(spark, model):
    input_df = documents(spark, [(n, generate_page(n)) for n in range(1000, 1100)])
    result_df = drop_low_quality(input_df, model)
    results = result_df.collect()
    assert sorted(row.doc_id for row in results) == list(range(1000, 1100, 2))
    assert_preserves_columns(result_df, input_df, results)
    assert {(name,) for name in FEATURE_NAMES} < model.tables().keys()


def test_scores_every_edge_case_row(spark, model):
    scores = score_quality(documents(spark, edge_case_rows()), model).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[-1] == dict(scores)[-2]


def test_score_defaults_to_one_half_without_labels(spark):
    input_df = documents(spark, edge_case_rows())
    scores_df = score_quality(
        input_df, train_quality_model(input_df, labels(spark, []))
    )
    assert set(collect_column(scores_df, "score")) == {0.5}


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    input_df = documents(spark, [(n, generate_page(n)) for n in range(1000, 1050)])
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert collect_rows(score_quality(input_df, loaded)) == collect_rows(
        score_quality(input_df, model)
    )
