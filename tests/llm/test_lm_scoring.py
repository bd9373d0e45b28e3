"""Tests for language model scoring.

The attention model is checked against finite differences and held-out text, and unigram scores
against reference token counts.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from booktally.llm.attention import NetworkConfig, AttentionNetwork, ContextWindows
from booktally.llm.attention_layers import ClassPredictor
from booktally.llm.lm_scoring import (
    EncodedDocuments,
    compute_log10_scores,
    score_documents,
    train_language_model,
)
from booktally.llm.subwords import SubwordEncoder
from booktally.llm.unigram import compute_unigram_scores
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

PAIRS = {"cat": "milk", "dog": "bone", "cow": "grass", "bee": "honey"}
FILLERS = ["really", "often", "never", "always", "still"]


def generate_sentences(rng: Random, count: int, foods=PAIRS) -> str:
    """Generate sentences whose last word is determined by the first, several words earlier."""
    animals = rng.choices(list(PAIRS), k=count)
    return "".join(
        f" {a} {rng.choice(FILLERS)} wants some {foods[a]}." for a in animals
    )


def encode_corpus(spark, corpus: list[tuple]) -> EncodedDocuments:
    return EncodedDocuments.of(documents(spark, corpus))


@pytest.fixture
def network():
    config = NetworkConfig(
        width=4, hidden=5, context=6, stride=4, classes=5, own_embeddings=7
    )
    network = AttentionNetwork(np.arange(12) ** 2, config)
    network.parameters = np.random.default_rng(1).normal(
        0, 0.5, len(network.parameters)
    )
    return network


@pytest.fixture(scope="module")
def training():
    rng = Random(5)
    return [(n, generate_sentences(rng, 40)) for n in range(2400)]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        encode_corpus(spark, training), shard_tokens=200_000, first_shard_passes=16
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(12, size=(2, 3, 6))
    loss_mask = rng.random((3, 6)) < 0.8
    gradient = network.gradient(inputs, targets, loss_mask)
    initial_params = network.parameters

    def loss(parameters: np.ndarray) -> float:
        network.parameters = parameters
        return -network.log_probabilities(inputs, targets)[loss_mask].mean()

    steps = 1e-6 * np.eye(len(initial_params))
    numerical_gradient = [
        (loss(initial_params + step) - loss(initial_params - step)) / 2e-6
        for step in steps
    ]
    assert np.allclose(gradient, numerical_gradient, atol=1e-6)


def test_probabilities_sum_to_one_and_are_causal(network):
    inputs = np.tile([3, 11, 0, 7, 9, 2], (12, 1))
    targets = np.repeat(np.arange(12)[:, None], 6, axis=1)
    before = network.log_probabilities(inputs, targets)
    inputs[:, 3] = 10
    after = network.log_probabilities(inputs, targets)
    assert np.allclose(np.exp(before).sum(axis=0), 1)
    assert np.allclose(before[:, :3], after[:, :3]) and not np.allclose(
        before[:, 5], after[:, 5]
    )


def test_chunked_batch_gradient_equals_mean_of_window_gradients(network):
    rng = np.random.default_rng(3)
    inputs, targets = rng.integers(12, size=(2, 400, 1, 6))
    loss_mask = np.ones((400, 1, 6), bool)
    window_gradients = [
        network.gradient(*window) for window in zip(inputs, targets, loss_mask)
    ]
    batch_gradient = network.gradient(inputs[:, 0], targets[:, 0], loss_mask[:, 0])
    assert np.allclose(batch_gradient, np.mean(window_gradients, axis=0))


def test_large_logits_are_numerically_stable_in_float32(network):
    network.parameters = (8 * network.parameters).astype(np.float32)
    inputs = np.tile([3, 11, 0, 7, 9, 2], (12, 1))
    targets = np.repeat(np.arange(12)[:, None], 6, axis=1)
    log_probs = network.log_probabilities(inputs, targets)
    assert np.isfinite(log_probs).all() and np.allclose(
        np.exp(log_probs).sum(axis=0), 1
    )
    assert np.isfinite(network.gradient(inputs, targets, targets >= 0)).all()


def test_class_probabilities_match_reference_softmax_with_dead_relu_units():
    rng = np.random.default_rng(9)
    shapes = {"hidden": (4, 6), "hidden_bias": 6, "output": (6, 5), "output_bias": 5}
    weights = {
        name: rng.standard_normal(shape, np.float32) for name, shape in shapes.items()
    }
    weights["hidden_bias"][:3] = -100
    vectors = rng.standard_normal((40, 4), np.float32)
    classes = rng.integers(5, size=40)
    predictor = ClassPredictor(weights, 40)
    predictor.load(weights)
    hidden = np.maximum(
        vectors.astype(float) @ weights["hidden"] + weights["hidden_bias"], 0
    )
    exp_logits = 2 ** (hidden @ weights["output"] + weights["output_bias"])
    expected = exp_logits[np.arange(40), classes] / exp_logits.sum(axis=1)
    assert np.allclose(predictor.chances(vectors, classes), expected, rtol=1e-4, atol=0)


def test_network_is_picklable_after_forward_pass(network):
    inputs, targets = np.random.default_rng(4).integers(12, size=(2, 5, 6))
    network.log_probabilities(targets, inputs)
    unpickled = pickle.loads(pickle.dumps(network))
    expected = network.log_probabilities(inputs, targets)
    assert np.array_equal(unpickled.log_probabilities(inputs, targets), expected)


def test_overlapping_windows_score_each_token_once():
    bounds = np.cumsum([0, *range(1, 30)])
    _, targets, loss_mask = ContextWindows.over(bounds, 6, 4).batch(
        np.arange(bounds[-1]), slice(None), 6
    )
    assert targets[loss_mask].tolist() == list(range(bounds[-1]))


def test_document_score_matches_token_by_token_scoring(model):
    encoder = SubwordEncoder()
    texts = pa.array(["before", generate_sentences(Random(6), 9), "after"])
    token_stream, bounds = encoder.encode(texts, encoder.vocabulary_size)
    token_ids = token_stream[bounds[1] : bounds[2]].tolist()
    expected = 0.0
    for position, target in enumerate(token_ids):
        start = 0 if position < 16 else (position - 4) // 12 * 12
        context = [token_ids[-1], *token_ids][start : position + 1]
        inputs = np.array([context + [0] * (16 - len(context))])
        expected += model.log_probabilities(inputs, inputs * 0 + target)[
            0, position - start
        ]
    scores = compute_log10_scores(model, token_stream, bounds)
    assert scores[1] == pytest.approx(expected / math.log(10), rel=1e-5)


def test_attention_learns_long_range_dependency(spark, model):
    swapped = dict(zip(PAIRS, reversed(PAIRS.values())))
    held_out = [
        (0, generate_sentences(Random(7), 200)),
        (1, generate_sentences(Random(7), 200, swapped)),
    ]
    scores = dict(
        rows(score_documents(encode_corpus(spark, held_out), model), "doc_id", "score")
    )
    random_guess_score = -200 * math.log10(4 * 5 * 4)
    assert scores[1] < random_guess_score < 1.2 * scores[0]


def test_context_disambiguates_subwords_within_a_class(spark, training):
    training_subset = encode_corpus(spark, training[:400])
    model = train_language_model(
        training_subset, NetworkConfig(classes=1), first_shard_passes=16
    )
    swapped = dict(zip(PAIRS, reversed(PAIRS.values())))
    held_out = [
        (0, generate_sentences(Random(7), 200)),
        (1, generate_sentences(Random(7), 200, swapped)),
    ]
    scores = dict(
        rows(score_documents(encode_corpus(spark, held_out), model), "doc_id", "score")
    )
    assert scores[1] < -200 * math.log10(4 * 5 * 4) < scores[0]


def test_rarest_subwords_produce_distinct_predictions():
    network = AttentionNetwork(np.arange(5000, 0, -1), NetworkConfig())
    network.parameters = np.random.default_rng(5).normal(
        0, 0.5, len(network.parameters)
    )
    inputs = np.repeat([[4998], [4999]], 16, axis=1)
    assert not np.allclose(*network.log_probabilities(inputs, inputs * 0))


def test_training_is_independent_of_row_order_and_partitioning(spark, training):
    dfs = [
        documents(spark, training[:40]),
        documents(spark, training[39::-1]).coalesce(1),
    ]
    original_params, reordered_params = (
        train_language_model(EncodedDocuments.of(df), shard_tokens=4000).parameters
        for df in dfs
    )
    assert np.allclose(original_params, reordered_params, atol=1e-6)


def test_untrained_model_scores_edge_case_rows(spark):
    input_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).selectExpr("*", "text AS original")
    encoded_docs = EncodedDocuments.of(input_df)
    empty_docs = encode_corpus(spark, [])
    untrained_model = train_language_model(empty_docs)
    scored_rows = rows(
        score_documents(encoded_docs, untrained_model),
        "original",
        "n_subwords",
        "score",
    )
    assert len(scored_rows) == len(make_edge_case_rows())
    for text, num_subwords, score in scored_rows:
        assert (num_subwords == 1) == (not text)
        assert score == pytest.approx(-num_subwords * math.log10(50_258), rel=1e-4)
    assert score_documents(empty_docs, untrained_model).collect() == []


def tokens(text: str | None) -> list:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), None]


@pytest.mark.parametrize(
    ("learned", "broadcast_words"), [(25, 10**6), (25, 30), (0, 30)]
)
def test_unigram_scores_match_reference(spark, learned, broadcast_words):
    rng = Random(8)
    corpus = make_edge_case_rows(long_words=3000) + [
        (n, random_text(rng, 50).title()) for n in range(30)
    ]
    counts = Counter(token for _, text in corpus[:learned] for token in tokens(text))
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            "mine",
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 1) / denominator) for token in doc_tokens),)
        for doc_id, doc_tokens in ((doc_id, tokens(text)) for doc_id, text in corpus)
    ]
    scored_df = compute_unigram_scores(
        with_conflicting_columns(documents(spark, corpus)),
        documents(spark, corpus[:learned]),
        broadcast_words=broadcast_words,
    )
    columns = ["doc_id", "row", "n_tokens", "n_known", "train_tokens", "base_score"]
    assert_same_rows(rows(scored_df, *columns), expected)
