"""Tests for the block-max index against dense dot products, and the classifier on held-out data."""

from __future__ import annotations

import math
import pickle
from collections import Counter
from random import Random

import numpy as np
import pytest

from booktally.frames import create_local_dataframe
from booktally.llm.arrays import HashLookup, lengths_to_offsets, mix64
from booktally.llm.block_max import BlockMaxIndex, SparseVectors
from booktally.llm.toxicity import (
    BagsOfWords,
    ToxicityConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import rows
from tests.llm.corpora import (
    WORDS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

# Synthetic insults; the last is a stem that gets a random suffix on each use.
INSULTS = ["xyzzy", "quux", "wozzle", "jexq{}"]


def text(rng: Random, toxic: bool) -> str:
    words = rng.choices(WORDS, k=rng.randint(30, 300))
    for _ in range(max(2, len(words) // 40) * toxic):
        words[rng.randrange(len(words))] = rng.choice(INSULTS).format(rng.choice(WORDS))
    return " ".join(words)


def labels(spark, label_rows):
    return create_local_dataframe(spark, label_rows, "doc_id long, toxic int")


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    return SparseVectors(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(3)
    return [(n, text(rng, n % 6 == 0)) for n in range(900)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [
        (None, 1),
        (5, None),
        (99_999, 1),
        (6, 0),
        (1000, 0),
        (-1000, 0),
    ]
    labels_df = labels(
        spark, [(n, int(n % 6 == 0)) for n in range(600)] + edge_case_labels
    )
    docs_df = with_conflicting_columns(documents(spark, corpus + make_edge_case_rows()))
    return train_toxicity_model(docs_df, labels_df, ToxicityConfig(max_examples=500))


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_index_returns_exact_top_k(block_size):
    rng = np.random.default_rng(block_size)
    densities = np.geomspace(0.002, 0.5, 30)
    dense = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < densities) / 4
    queries = np.vstack([dense, np.eye(30), np.zeros((1, 30)), dense])
    results = BlockMaxIndex(to_sparse_vectors(dense), 30, block_size).search(
        to_sparse_vectors(queries), 7
    )
    for query, entries, dot_products in zip(queries, *results):
        scores = dense @ query
        top_k = [
            entry
            for entry in np.argsort(-scores, kind="stable")[:7]
            if scores[entry] > 0
        ]
        assert entries.tolist() == top_k + [-1] * (7 - len(top_k))
        assert dot_products.tolist() == scores[top_k].tolist() + [0] * (7 - len(top_k))


def test_held_out_scores_are_accurate_and_evidence_is_nearest_neighbours(
    spark, corpus, model
):
    scored = score_toxicity(documents(spark, corpus[600:]), model).collect()
    errors = np.array([row.score - (row.doc_id % 6 == 0) for row in scored])
    assert np.mean(abs(errors) >= 0.5) <= 0.01 and np.mean(errors**2) < 0.01
    assert abs(errors.mean()) < 0.02 and 490 <= len(model.example_ids) <= 500

    vectors = model.vectorizer.vectors(
        BagsOfWords.of([t for _, t in corpus], model.vectorizer.telling)
    )
    dense = np.zeros((len(corpus), len(model.vectorizer.weights)))
    dense[vectors.owners(), vectors.terms] = vectors.weights
    # Two edge-case examples share a negative ID, so exclude them from both expected and actual.
    dot_products = dense @ dense[model.example_ids[model.example_ids >= 0]].T
    for row in scored:
        actual = [
            example.similarity for example in row.evidence if example.example_id >= 0
        ]
        assert actual == pytest.approx(
            np.sort(dot_products[row.doc_id])[::-1][: len(actual)]
        )
        assert len(row.evidence) == 7 and actual[0] < 0.999


def test_non_toxic_texts_use_tfidf_cosine_similarity_over_all_words(spark):
    rng = Random(5)
    texts = [" ".join(rng.choices(WORDS[:60], k=25)) for _ in range(60)]
    texts += [" ".join(reversed(texts[0].split())), f"{texts[0]} unheard"]
    docs_df = documents(spark, enumerate(texts))
    model = train_toxicity_model(docs_df, labels(spark, [(n, 0) for n in range(40)]))
    doc_freqs = Counter(word for doc in texts for word in set(doc.split()))

    def to_unit_vector(doc: str) -> Counter:
        weights = {
            word: count * (1 + math.log((1 + len(texts)) / (1 + doc_freqs[word])))
            for word, count in Counter(doc.split()).items()
        }
        norm = math.hypot(*weights.values())
        return Counter({word: weight / norm for word, weight in weights.items()})

    vectors = list(map(to_unit_vector, texts))
    for row in score_toxicity(docs_df, model).collect():
        query = vectors[row.doc_id]
        cosines = [
            sum(query[word] * other[word] for word in query) for other in vectors[:40]
        ]
        assert [example.example_id for example in row.evidence] == np.argsort(cosines)[
            :-8:-1
        ].tolist()
        assert [example.similarity for example in row.evidence] == pytest.approx(
            sorted(cosines)[:-8:-1]
        )
        assert (row.evidence[0].similarity == 1) == (
            row.doc_id < 40 or row.doc_id == 60
        )


def test_small_index_retains_both_classes_and_all_discriminative_terms(spark, corpus):
    oversized_doc = (2000, " ".join(f"word{i}" for i in range(20_000)))
    labels_df = labels(spark, [(2000, 0), *((n, int(n % 6 == 0)) for n in range(600))])
    docs_df = documents(spark, [*corpus, oversized_doc])
    model = train_toxicity_model(
        docs_df, labels_df, ToxicityConfig(max_postings=15_000)
    )
    discriminative_terms = model.vectorizer.telling
    bags = BagsOfWords.of(
        [corpus[n][1] for n in model.example_ids], discriminative_terms
    )
    assert 14_900 < len(bags.counts) <= 15_000 and 0.3 < model.toxic.mean() < 0.8
    assert np.isin(discriminative_terms.keys, bags.hashes).all()
    retained_ids = {
        n for (n,) in rows(drop_toxic(documents(spark, corpus[600:]), model), "doc_id")
    }
    assert len(retained_ids ^ {n for n in range(600, 900) if n % 6}) <= 3


def test_document_frequencies_include_unlabelled_texts(corpus, model):
    term_ids = BagsOfWords.of(["wozzle"], model.vectorizer.telling).numbers_in(
        model.vectorizer.vocabulary
    )
    doc_freq = sum("wozzle" in text for _, text in corpus)
    non_empty_count = len(corpus) + sum(
        bool(text and text.strip()) for _, text in make_edge_case_rows()
    )
    expected = 1 + np.log((1 + non_empty_count) / (1 + doc_freq))
    assert model.vectorizer.weights[term_ids[0]] == pytest.approx(expected)


def test_drop_toxic_keeps_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    text_with_toxic_suffix = " ".join(WORDS * 10 + INSULTS[:3] * 300)
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (None, text_with_toxic_suffix)])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(rows(filtered_df, "doc_id", "text", "score")) == Counter(
        (*row, "mine") for row in make_edge_case_rows()
    )
    assert drop_toxic(docs_df.limit(0), model).collect() == []


def test_detects_rare_toxic_term_among_many_frequent_terms(spark):
    rng = Random(8)
    # Synthetic insults: 1,500 that each appear in ten examples, and "wozzle", in only six.
    frequent_insults = " ".join(
        "".join(rng.choices("chjqvxy", k=9)) for _ in range(1500)
    )
    toxic_texts = [f"{frequent_insults} {word}" for word in WORDS[:10]] + [
        f"wozzle {word}" for word in WORDS[:6]
    ]
    texts = toxic_texts + [text(rng, False) for _ in range(40)]
    labels_df = labels(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    held_out_df = documents(spark, [(1, "what a wozzle"), (2, "what a day")])
    assert rows(drop_toxic(held_out_df, model), "doc_id") == [(2,)]
    assert len(model.vectorizer.vocabulary.keys) > 5000


def test_empty_training_set_scores_all_texts_as_non_toxic(spark, corpus):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    scored = score_toxicity(documents(spark, [*corpus[:3], (7, None)]), model).collect()
    assert all(0 < row.score < 0.5 and row.evidence == [] for row in scored)


def test_vocabulary_serializes_only_its_keys():
    hashes = mix64(np.arange(200_000, dtype=np.uint64))
    vocabulary = HashLookup(np.sort(hashes[::2]))
    serialized = pickle.dumps(vocabulary)
    assert len(serialized) < 1.01 * vocabulary.keys.nbytes
    match_indices, key_indices = pickle.loads(serialized).find(hashes)
    assert match_indices.tolist() == list(range(0, len(hashes), 2))
    assert (vocabulary.keys[key_indices] == hashes[::2]).all()
