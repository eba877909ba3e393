"""Tests for GRU gradients and language identification on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, max_by

from loamstar.llm.gru import (
    PADDING,
    Weights,
    init_weights,
    label_probabilities,
    loss_and_gradient,
)
from loamstar.llm.language import (
    identify_languages,
    with_language_spans,
    train_language_model,
)
from loamstar.llm.queries import is_held_out, read_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
)


@pytest.fixture(scope="module")
def docs(spark, sample_dump):
    return read_table(spark, sample_dump)


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.filter(~is_held_out()))


@pytest.fixture(scope="module")
def texts(docs, model):
    """Return a high-confidence 2,000-character sample for each language."""
    top_scoring_df = (
        identify_languages(docs.filter("n_chars > 2000"), model)
        .groupBy("lang")
        .agg(max_by("text", "score"))
    )
    return {lang: text[:2000] for lang, text in top_scoring_df.collect()}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(1.5 * param.astype(np.float64) for param in init_weights(3, 4, rng))
    )
    symbols, labels = rng.integers(0, 3, (2, 7, 5))
    symbols[4:, 0] = PADDING
    _, gradient = loss_and_gradient(weights, symbols, labels)
    for param, param_grad in zip(weights, gradient):
        assert param_grad.any()
        for index in map(tuple, np.argwhere(param_grad)):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                param[index] += step
                losses.append(loss_and_gradient(weights, symbols, labels)[0])
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                param_grad[index], abs=1e-7
            )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights = init_weights(3, 4, np.random.default_rng(0))

    def predict_middle_position(*symbols):
        return label_probabilities(weights, np.array(symbols)[:, None])[:, 1, 0]

    assert predict_middle_position(1, 2, 3) == pytest.approx(
        predict_middle_position(1, 2, 3, PADDING, PADDING)
    )
    assert predict_middle_position(1, 2, 3) != pytest.approx(
        predict_middle_position(9, 2, 3)
    )
    assert predict_middle_position(1, 2, 3) != pytest.approx(
        predict_middle_position(1, 2, 9)
    )


def test_identifies_language_of_held_out_documents(docs, model):
    predictions_df = identify_languages(docs.filter(is_held_out()), model).filter(
        "lang_pred != 'und'"
    )
    accuracy_df = predictions_df.groupBy("lang").agg(
        avg((col("lang") == col("lang_pred")).cast("int"))
    )
    assert min(accuracy for _, accuracy in accuracy_df.collect()) > 0.93


def test_scores_reflect_entire_text(spark, model, texts):
    row = identify_languages(
        documents(spark, [(1, texts["en"] * 100 + texts["de"] * 300)]), model
    ).first()
    scores = dict(zip(model.languages, row.lang_scores))
    assert row.lang_pred == "de"
    assert (scores["en"], scores["de"]) == pytest.approx((0.25, 0.75), abs=0.05)


def test_spans_detect_language_boundaries(spark, model, texts):
    spans = (
        with_language_spans(documents(spark, [(1, texts["fr"] + texts["de"])]), model)
        .first()
        .lang_spans
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert labels[:2000].count("fr") > 1800 and labels[2000:].count("de") > 1800


def test_spans_fully_cover_texts_containing_letters(spark, model):
    labelled_df = with_language_spans(documents(spark, make_edge_case_rows()), model)
    for text, spans in labelled_df.select("text", "lang_spans").collect():
        expected_length = len(text) if any(map(str.isalpha, text or "")) else 0
        assert [*(span.start for span in spans), expected_length] == [
            0,
            *(span.end for span in spans),
        ]
        assert all(
            span.lang != next_span.lang for span, next_span in zip(spans, spans[1:])
        )
    assert_extra_columns_preserved(labelled_df)
    assert with_language_spans(documents(spark, []), model).isEmpty()


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_rows()
    predictions_df = identify_languages(documents(spark, rows), model)
    results = predictions_df.select("text", "lang_pred", "score").collect()
    assert len(results) == len(rows)
    for text, language, score in results:
        if any(map(str.isalpha, text or "")):
            assert language in model.languages and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)
    assert_extra_columns_preserved(predictions_df, "score")
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_training_ignores_order_duplicates_ids_and_invalid_rows(spark, docs):
    invalid_df = spark.createDataFrame(
        [(None, "xx"), ("123", "yy"), ("words", None)], "text string, lang string"
    )
    labelled_df = docs.select("text", "lang")
    baseline_model = train_language_model(docs, sample_size=50, steps=2)
    retrained_model = train_language_model(
        invalid_df.union(labelled_df).union(labelled_df).repartition(5),
        sample_size=50,
        steps=2,
    )
    assert (
        baseline_model.languages
        == retrained_model.languages
        == ("de", "en", "es", "fr")
    )
    assert all(map(np.array_equal, baseline_model.weights, retrained_model.weights))


def test_model_trained_without_labels_predicts_undetermined(spark, docs):
    df = documents(spark, [(1, "words")])
    empty_model = train_language_model(docs.limit(0))
    assert collect_sorted_rows(
        identify_languages(df, empty_model).select("lang_pred", "score")
    ) == [("und", 0)]
    assert with_language_spans(df, empty_model).first().lang_spans == []
