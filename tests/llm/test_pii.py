"""Tests for PII patterns, CRF inference and labelling. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import itertools
import re
import tracemalloc
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from booktally.llm.pii import detect_pii, mask_pii, train_pii_model
from booktally.llm.pii_examples import generate_labelled_example
from booktally.llm.pii_graph import MentionGraph
from booktally.llm.pii_patterns import PII_KINDS, is_card, find_pattern_spans
from booktally.llm.skip_chain import Graph, SkipChainCRF
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) < 256,
    ),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 9 <= sum(map(str.isdigit, candidate)) <= 15,
    ),
]
TEXT_FRAGMENTS = ["a@b.c", "_", "@", ".", " ", "-", "+1", "(", "é"]
TEXT_FRAGMENTS += ["1.2.3", "256", "007", "4111111111111111"]


def generate_paragraphs(rng: Random) -> str:
    sentences = (random_text(rng, rng.randint(1, 15)).capitalize() for _ in range(12))
    return "".join(sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(4)
    corpus = [(n, generate_paragraphs(rng)) for n in range(200)] + make_edge_case_rows(
        long_words=2000
    )
    return train_pii_model(with_conflicting_columns(documents(spark, corpus)))


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_optimised_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def test_validates_card_numbers_and_handles_very_long_tokens():
    assert is_card("4111 1111-1111 1111") and not is_card("4111111111111112")
    assert not is_card("0" * 11) and is_card("0" * 19) and not is_card("0" * 20)
    assert find_pattern_spans("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []


@pytest.fixture
def field():
    crf = SkipChainCRF(4, 2, 3)
    crf.parameters[:] = np.random.default_rng(0).normal(0, 0.5, len(crf.parameters))
    return crf


def make_graph(edges: list[tuple]) -> Graph:
    return Graph(np.array([[0, 1], [1, 2], [2, 3], [3, 0], [1, 1]]), *np.array(edges).T)


def enumerate_labellings(
    crf: SkipChainCRF, graph: Graph
) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible labellings and their probabilities."""
    node_weights = crf.parameters[:12].reshape(4, 3)
    edge_weights = crf.parameters[12:].reshape(2, 3, 3)
    labellings = np.array(list(itertools.product(range(3), repeat=5)))
    scores = (
        node_weights[graph.features].sum(axis=1)[np.arange(5), labellings].sum(axis=1)
    )
    scores += edge_weights[
        graph.edge_types, labellings[:, graph.tails], labellings[:, graph.heads]
    ].sum(axis=1)
    return labellings, np.exp(scores) / np.exp(scores).sum()


TREE_EDGES = [(0, 1, 0), (1, 2, 0), (3, 4, 0), (1, 4, 1)]


@pytest.mark.parametrize(
    ("edges", "tolerance"), [(TREE_EDGES, 1e-3), ([*TREE_EDGES, (0, 3, 1)], 0.01)]
)
def test_belief_propagation_matches_exact_marginals(field, edges, tolerance):
    labellings, probabilities = enumerate_labellings(field, make_graph(edges))
    exact = [np.bincount(labels, probabilities) for labels in labellings.T]
    assert np.allclose(field.marginals(make_graph(edges)), exact, atol=tolerance)


def test_gradient_matches_finite_differences(field):
    graph = make_graph(TREE_EDGES)
    initial_params = field.parameters.copy()
    gradient = field.gradient(graph, enumerate_labellings(field, graph)[0][100])

    def loss(parameters: np.ndarray) -> float:
        field.parameters[:] = parameters
        return -np.log(enumerate_labellings(field, graph)[1][100])

    steps = 1e-5 * np.eye(len(initial_params))
    numerical_gradient = [
        (loss(initial_params + step) - loss(initial_params - step)) / 2e-5
        for step in steps
    ]
    assert np.allclose(gradient, numerical_gradient, atol=2e-3)


def test_skip_edges_improve_held_out_f_score_over_linear_chain(model):
    rng = Random(99)
    texts, spans = zip(
        *(generate_labelled_example(generate_paragraphs(rng), rng) for _ in range(200))
    )
    pattern_spans = [find_pattern_spans(text) for text in texts]
    mentions = MentionGraph(texts, pattern_spans)
    is_unmatched = mentions.labels(pattern_spans) == 0
    labels = mentions.labels(spans)
    full_graph = mentions.graph
    is_adjacent = full_graph.heads - full_graph.tails == 1

    def f_score(graph: Graph) -> float:
        y_pred = model.marginals(graph).argmax(axis=1)[is_unmatched]
        y_true = labels[is_unmatched]
        return (
            2
            * np.sum((y_pred == y_true) & (y_true > 0))
            / (np.sum(y_pred > 0) + np.sum(y_true > 0))
        )

    linear_chain = Graph(
        full_graph.features, *(edge_array[is_adjacent] for edge_array in full_graph[1:])
    )
    assert (
        f_score(full_graph) > 0.85
        and f_score(full_graph) > f_score(linear_chain) + 0.15
    )


def test_masks_repeated_mentions_only_when_text_has_a_context_cue(spark, model):
    filler = " and so on" * 5000
    expected = {
        f"ask Mr. Quillon now{filler} then Quillon left": f"ask Mr. [NAME] now{filler} then [NAME] left",
        f"ask someone now{filler} then Quillon left": None,
        "😀 to ada.brightwell@mail.example, as Ada Brightwell said": "😀 to [EMAIL], as [NAME] said",
        "use +1 (202) 555-0143 or just 555-0143 at home": "use [PHONE] or just [PHONE] at home",
        "order 555-0143 is ready": None,
        "paid by 4111111111111111 on the card ending 1111 today": (
            "paid by [CARD] on the card ending [CARD] today"
        ),
        "from 192.0.2.1 not 192.0.2.256": "from [IP] not 192.0.2.256",
        "call +4222222222222 now": "call [PHONE] now",
        "ask Mr. Li now and then Li left": "ask Mr. [NAME] now and then [NAME] left",
        "ask Mr. Brown of the brown hat that Brown wore": (
            "ask Mr. [NAME] of the brown hat that [NAME] wore"
        ),
        "ask Mr. Quillon now and QUILLON or Quilon later": (
            "ask Mr. [NAME] now and [NAME] or [NAME] later"
        ),
        "ask someone now and QUILLON or Quilon later": None,
        "we went to Varnholm again and " * 60: None,
    }
    result_df = detect_pii(documents(spark, enumerate(expected)), model)
    masked = dict(
        rows(result_df.select("text", mask_pii(F.col("text"), F.col("spans"))))
    )
    assert masked == {
        text: expected_text or text for text, expected_text in expected.items()
    }


@pytest.mark.parametrize("count", [200, 3000])
def test_single_cue_propagates_to_all_repeated_mentions(spark, model, count):
    # Synthetic cases: (mention that identifies the entity, repeated mention, PII kind of both).
    cases = [
        ("Mr. Quillon", "Quillon", "name"),
        ("Mr. Quillon", "Dr. Quillon", "name"),
        ("Dear Ada Quillon", "Ada Quillon", "name"),
        ("+1 (202) 555-0143", "555-0143", "phone"),
        ("4111111111111111", "1111", "card"),
    ]
    expected = {}
    for anchor, mention, kind in cases:
        repeated_text = f" and then {mention} came up" * count
        expected[f"ask {anchor} now{repeated_text}"] = [kind] * (count + 1)
        expected[f"{repeated_text} so ask {anchor} now"] = [kind] * (count + 1)
        expected[repeated_text] = []
    result_df = detect_pii(documents(spark, enumerate(expected)), model).orderBy(
        "doc_id"
    )
    assert [kinds for (kinds,) in result_df.select("spans.kind").collect()] == list(
        expected.values()
    )


def test_name_adjacent_to_repeated_mention_anchors_its_own_repeats():
    graph = MentionGraph(
        ["so Ada met Mr Quillon and Ada Quillon and then Ada"], [[]]
    ).graph
    edges = set(zip(graph.tails.tolist(), graph.heads.tolist()))
    assert edges == {(1, 2), (3, 4), (2, 4), (3, 0), (3, 5)}


def test_messages_propagate_to_end_of_long_chain():
    crf, nodes = SkipChainCRF(2, 1, 2), np.arange(200)
    crf.parameters[:] = [0, 0, 0, 5, 10, 0, 0, 10]
    graph = Graph(
        (nodes == 0).astype(int)[:, None], nodes[:-1], nodes[1:], 0 * nodes[1:]
    )
    assert (crf.marginals(graph)[:, 1] > 0.9).all()


def test_belief_propagation_converges_on_frustrated_cycles():
    crf, (tails, heads) = SkipChainCRF(1, 1, 2), np.triu_indices(5, 1)
    crf.parameters[:] = [0, 0.1, 0, 3, 3, 0]
    graph = Graph(np.zeros((5, 1), int), tails, heads, 0 * tails)
    assert np.allclose(crf.marginals(graph), 0.5, atol=0.05)


def test_memory_per_byte_is_bounded_for_long_numeric_text(model):
    rng = Random(6)
    text = " ".join(str(rng.randrange(10**5)) for _ in range(150_000))
    tracemalloc.start()
    marginals = model.marginals(MentionGraph([text], [find_pattern_spans(text)]).graph)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(marginals) == 150_000 and peak_bytes < 180 * len(text)


def test_edge_case_rows_are_preserved_with_no_spans(spark, model):
    input_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = detect_pii(input_df, model)
    assert rows(result_df, "doc_id", "text", "spans") == [
        (*row, []) for row in make_edge_case_rows()
    ]
    assert detect_pii(input_df.limit(0), model).collect() == []


def test_model_trained_on_empty_corpus_detects_pii(spark):
    model = train_pii_model(documents(spark, []))
    [row] = detect_pii(
        documents(spark, [(1, "see Mrs Okarro at a@b.c")]), model
    ).collect()
    assert row.spans == [(PII_KINDS[4], 8, 14, False), (PII_KINDS[0], 18, 23, True)]
