import numpy as np
import pyarrow as pa
import pytest

from railwait.llm import quality_classifier as classifier
from railwait.llm.ngrams import NUM_FEATURES, extract_binary_features, unit_lengths
from railwait.llm.svm import Example, fit_linear_svm, fit_sigmoid, sigmoid
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_prose, words
from tests.support import physical_plan, collect_sorted_rows, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_synthetic_text(doc_id: int) -> str:
    """Generate clean prose, or one of three low-quality variants for every fourth ID."""
    clean_text = generate_prose(40 + doc_id % 150, doc_id)
    low_quality_texts = [
        clean_text.upper().replace(" ", "!! "),
        " | ".join(words(60, doc_id)),
        f"{clean_text}\n" * 6,
    ]
    return clean_text if doc_id % 4 else low_quality_texts[doc_id % 3]


def fit_model(**bounds) -> classifier.QualityModel:
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(100, 300)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows] + [
        (999, 0),
        (None, 0),
        (4, None),
        (5, 7),
    ]
    config = classifier.TrainingConfig(**bounds)
    return classifier.fit_quality_model(
        documents(rows + EDGE_CASE_ROWS), table(labels, LABELS_SCHEMA), config
    )


@pytest.fixture(scope="module")
def model() -> classifier.QualityModel:
    return fit_model()


@pytest.mark.parametrize(
    "bounds", [{}, {"max_examples": 70}, {"max_indicators": 15_000}]
)
def test_classifies_held_out_texts(bounds):
    held_out_df = documents(
        (doc_id, make_synthetic_text(doc_id)) for doc_id in range(1_000, 1_200)
    )
    filtered_df = classifier.filter_by_quality_score(held_out_df, fit_model(**bounds))
    assert filtered_df.columns == held_out_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(1_000, 1_200) if n % 4
    ]


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 2)).astype(np.float32)
    labels = np.where(points @ [1, -2] + rng.normal(size=80) > 0.5, 1, -1)
    examples = [
        Example(np.arange(2), point, int(label)) for point, label in zip(points, labels)
    ]
    weights, bias = fit_linear_svm(examples, 2, cost=1.0)

    def compute_loss(params: np.ndarray) -> np.ndarray:
        margins = labels * (params[:, :2] @ points.T + params[:, 2:])
        return (params**2).sum(axis=1) / 2 + np.maximum(0, 1 - margins).sum(axis=1)

    grid = np.mgrid[-3:3:0.1, -3:3:0.1, -2:2:0.1].reshape(3, -1).T
    assert (
        compute_loss(np.array([[*weights, bias]]))[0]
        <= 1.005 * compute_loss(grid).min()
    )


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(size=20_000)
    outcomes = rng.random(len(margins)) < sigmoid(3 * margins + 1)
    assert fit_sigmoid(margins, outcomes) == pytest.approx((3, 1), abs=0.15)


def test_log_count_ratios_match_hand_computed_values():
    counts = np.ones((2, NUM_FEATURES))
    counts[:, :2] = [[1, 4], [4, 1]]
    assert np.exp(classifier.log_count_ratios(counts)[:3]) == pytest.approx(
        [4, 1 / 4, 1]
    )


def test_binary_features_are_independent_of_batching():
    texts = ["", "One two three.", "one", generate_prose(500, 1), " "]
    batched = extract_binary_features(pa.array(texts))
    unbatched = [extract_binary_features(pa.array([text])) for text in texts]
    assert [row.tolist() for row in batched.rows()] == [
        features.values.tolist() for features in unbatched
    ]
    assert unit_lengths(batched) == pytest.approx(
        np.concatenate([*map(unit_lengths, unbatched)])
    )
    assert (unit_lengths(unbatched[3]) ** 2).sum() == pytest.approx(3)


def test_scores_all_edge_case_rows(model):
    result_df = classifier.score_quality(documents(EDGE_CASE_ROWS), model)
    scores = collect_sorted_rows(result_df)
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and len(set(scores)) == len(EDGE_CASE_ROWS) - 1
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[2**62] > 0.5
    assert "Exchange" not in physical_plan(result_df)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(4, 1), (6, 1)], 0.5, 1)]
)
def test_model_with_insufficient_labels_rejects_no_documents(labels, low, high):
    model = classifier.fit_quality_model(
        documents(EDGE_CASE_ROWS), table(labels, LABELS_SCHEMA)
    )
    scores = collect_sorted_rows(
        classifier.score_quality(documents(EDGE_CASE_ROWS), model)
    )
    assert all(low <= score <= high for _, score in scores)


def test_empty_input_returns_no_scores():
    model = classifier.fit_quality_model(documents([]), table([(1, 1)], LABELS_SCHEMA))
    assert classifier.score_quality(documents([]), model).isEmpty()
