"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Every word of a text is a term in its vector. Toxic texts consist mostly of ordinary words, so plain
TF-IDF would return neighbours that merely share a topic. The weights are therefore supervised:
*indicative* words and stems, which occur mostly in toxic examples, keep their full weight and all
other words are down-weighted. A text with indicative terms is then closest to the examples that
share them, and a text without any is closest to the non-toxic examples with the most similar words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.llm.arrays import (
    HashLookup,
    lengths_to_offsets,
    lengths_to_segment_ids,
    mix64,
)
from booktally.llm.batches import (
    SLICE_BYTES,
    share,
    split_batches,
    sanitize_text,
    with_text_udf_columns,
)
from booktally.llm.block_max import BlockMaxIndex, SparseVectors
from booktally.llm.skew import bounded_sample
from booktally.llm.words import TokenizedTexts
from booktally.scaling.execution import materialize

_EVIDENCE_SCHEMA = "array<struct<example_id: long, similarity: double, toxic: boolean>>"
_STEM_LENGTHS = (3, 4, 5, 6)
# Keeps the vote weight of an identical example finite.
_MIN_DISTANCE = 0.1
# Weight of a prior non-toxic vote added for every text, so distant neighbours can't decide a score.
_NON_TOXIC_PRIOR_WEIGHT = 1.0
# z-score of the Wilson lower bound on a term's toxic share, which must exceed the minimum.
_CONFIDENCE_Z_SCORE = 1.7
# Representative examples may use this many times the index budget of the non-toxic examples.
_REPRESENTATIVE_PRIORITY = 4
_BAG_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicityConfig:
    """Training configuration for the toxicity classifier.

    Up to ``max_examples`` labelled texts are used to select indicative terms and calibrate scores.
    A term is indicative if the toxic share of the examples containing it is significantly above
    ``min_toxic_share``; the TF-IDF weight of any other word is scaled by ``ordinary_weight``. The
    index holds at most ``max_postings`` postings, which bounds the model size regardless of text
    length. Up to four fifths of that budget goes to a representative example for each indicative
    term, and the rest to a sample.
    """

    neighbours: int = 7
    max_examples: int = 30_000
    max_postings: int = 500_000
    min_toxic_share: float = 0.5
    ordinary_weight: float = 0.1


class BagsOfWords(NamedTuple):
    """Per-text term counts in CSR layout; the entries of text ``i`` start at ``bounds[i]``.

    ``places`` holds each term's index into the distinct ``hashes``.
    """

    bounds: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], indicative_terms: HashLookup) -> BagsOfWords:
        """Count all words and all indicative stems in each text."""
        words = TokenizedTexts(texts)
        hashes, term_indices = np.unique(words.hashes, return_inverse=True)
        # Check one occurrence per distinct word, then stem all occurrences of matching words only.
        occurrences = np.zeros(len(hashes), np.intp)
        has_indicative_stem = np.zeros(len(hashes), bool)
        occurrences[term_indices] = np.arange(len(term_indices))
        has_indicative_stem[
            term_indices[
                _find_indicative_stems(words, occurrences, indicative_terms)[1]
            ]
        ] = True
        stems, source_indices = _find_indicative_stems(
            words, np.flatnonzero(has_indicative_stem[term_indices]), indicative_terms
        )
        stems, stem_indices = np.unique(stems, return_inverse=True)
        term_indices = np.append(term_indices, len(hashes) + stem_indices)
        hashes = np.append(hashes, stems)
        text_term_keys = (
            np.append(words.owners, words.owners[source_indices]) << 32 | term_indices
        )
        text_term_keys, counts = np.unique(text_term_keys, return_counts=True)
        offsets = np.searchsorted(text_term_keys, np.arange(len(texts) + 1) << 32)
        return cls(offsets, text_term_keys & 0xFFFFFFFF, counts, hashes)

    @classmethod
    def from_columns(cls, terms: pa.ListArray, counts: pa.ListArray) -> BagsOfWords:
        """Rebuild the bags from the output of ``columns``, with their hashes sorted."""
        hashes, term_indices = np.unique(
            terms.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
        return cls(offsets, term_indices, counts.flatten().to_numpy(), hashes)

    def columns(self) -> dict[str, pa.ListArray]:
        """Return each text's hashed ``terms`` and their ``counts`` as Arrow list columns."""
        flat_columns = {
            "terms": self.hashes[self.places].view(np.int64),
            "counts": self.counts,
        }
        return {
            name: pa.ListArray.from_arrays(self.bounds, values)
            for name, values in flat_columns.items()
        }

    def numbers_in(self, vocabulary: HashLookup) -> np.ndarray:
        """Return each term's vocabulary id, or the vocabulary size for out-of-vocabulary terms."""
        term_ids = np.full(len(self.hashes), len(vocabulary.keys))
        matched, matched_ids = vocabulary.find(self.hashes)
        term_ids[matched] = matched_ids
        return term_ids[self.places]


@dataclass(frozen=True)
class Vectorizer:
    """Converts bags of words to L2-normalised vectors over the indexed examples' ``vocabulary``.

    An out-of-vocabulary term matches nothing, but contributes to the norm like an ordinary word
    with a document frequency of one. Its weight is the last element of ``weights``.
    """

    telling: HashLookup
    vocabulary: HashLookup
    weights: np.ndarray

    def vectors(self, bags: BagsOfWords) -> SparseVectors:
        """Return each text's in-vocabulary terms and weights; empty for a text without words."""
        term_ids = bags.numbers_in(self.vocabulary)
        text_indices = lengths_to_segment_ids(np.diff(bags.bounds))
        weights = bags.counts * self.weights[term_ids]
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        in_vocab = term_ids < len(self.vocabulary.keys)
        return SparseVectors(
            lengths_to_offsets(in_vocab)[bags.bounds],
            term_ids[in_vocab],
            weights[in_vocab],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration from votes to probabilities."""

    vectorizer: Vectorizer
    index: BlockMaxIndex
    example_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def votes(
        self, neighbour_indices: np.ndarray, similarities: np.ndarray
    ) -> np.ndarray:
        """Return the toxic share of each row of neighbours, weighted by similarity / distance."""
        weights = similarities / (1 - similarities + _MIN_DISTANCE)
        is_toxic = np.append(self.toxic, False)[neighbour_indices]
        return (weights * is_toxic).sum(axis=1) / (
            weights.sum(axis=1) + _NON_TOXIC_PRIOR_WEIGHT
        )

    def score(self, texts: pa.Array) -> dict:
        """Return each text's probability of being toxic, with its neighbours as evidence."""
        vectors = self.vectorizer.vectors(
            BagsOfWords.of(texts.to_pylist(), self.vectorizer.telling)
        )
        neighbour_indices, similarities = self.index.search(vectors, self.neighbours)
        is_valid = neighbour_indices >= 0
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[neighbour_indices[is_valid]],
                similarities[is_valid],
                self.toxic[neighbour_indices[is_valid]],
            ],
            ["example_id", "similarity", "toxic"],
        )
        return {
            "score": _sigmoid(
                self.slope * self.votes(neighbour_indices, similarities)
                + self.intercept
            ),
            "evidence": pa.ListArray.from_arrays(
                lengths_to_offsets(is_valid.sum(axis=1)), evidence
            ),
        }


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train on up to ``max_examples`` labelled texts, with document frequencies from all documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Labels that are null or match no document
    are ignored. Identical texts are deduplicated into one example, which is toxic if any of their
    labels is toxic. Without toxic examples, every score is below 0.5.
    """
    spark = documents.sparkSession
    examples_df = materialize(_sample_examples(documents, labels, config.max_examples))
    indicative_terms, representative_keys = _select_indicative_terms(
        examples_df, config
    )
    term_counts_df = materialize(
        _with_term_counts(examples_df, share(spark, indicative_terms))
    )
    indexed_examples = _select_indexed_examples(
        term_counts_df, representative_keys, config.max_postings
    )
    bags = BagsOfWords.from_columns(
        *(indexed_examples[name].combine_chunks() for name in ("terms", "counts"))
    )
    vectorizer = _fit_vectorizer(
        documents, indicative_terms, HashLookup(bags.hashes), config
    )
    index = BlockMaxIndex(vectorizer.vectors(bags), len(bags.hashes))
    ids, toxic, keys = (
        indexed_examples[name].to_numpy() for name in ("example_id", "toxic", "key")
    )
    model = ToxicityModel(vectorizer, index, ids, toxic > 0, config.neighbours)
    slope, intercept = _calibrate(term_counts_df, share(spark, (model, keys)))
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and the ``evidence`` for it.

    The evidence lists the neighbours that voted, nearest first, with their ``example_id``, cosine
    ``similarity`` and ``toxic`` label. A similarity of 1 means the same words in the same
    proportions, and ties are broken by index order. Each text is scored as a whole; one that is
    null or shares no word with any example gets the lowest score and no evidence. All rows and
    columns are preserved, including duplicate rows, and no shuffle is needed.
    """
    model_broadcast = share(documents.sparkSession, model)
    return with_text_udf_columns(
        documents,
        lambda texts: model_broadcast.value.score(texts),
        f"score double, evidence {_EVIDENCE_SCHEMA}",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    wrapped_df = documents.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(wrapped_df, model)
        .where(F.col("score") < threshold)
        .select("row.*")
    )


def _hash_stems(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem (prefix) hashes of the selected words, and each stem's source word index."""
    hashes = []
    source_indices = []
    lengths = words.ends[word_indices] - words.starts[word_indices]
    for length in _STEM_LENGTHS:
        eligible_indices = word_indices[lengths >= length]
        hashes.append(
            ~words.hashes_up_to(
                words.starts[eligible_indices] + length, eligible_indices
            )
        )
        source_indices.append(eligible_indices)
    return np.concatenate(hashes), np.concatenate(source_indices)


def _find_indicative_stems(
    words: TokenizedTexts, word_indices: np.ndarray, indicative_terms: HashLookup
) -> tuple[np.ndarray, np.ndarray]:
    stems, source_indices = _hash_stems(words, np.sort(word_indices))
    matched, _ = indicative_terms.find(stems)
    return stems[matched], source_indices[matched]


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample the distinct labelled texts, deduplicating by hash before any text is shuffled."""
    key_columns = [F.col("doc_id").cast("long"), F.xxhash64("text").alias("key")]
    doc_labels_df = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") != 0).cast("long")).alias("toxic"))
    )
    deduplicated_df = (
        documents.select(key_columns)
        .distinct()
        .join(doc_labels_df, "doc_id")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    sample_df = bounded_sample(materialize(deduplicated_df), "key", max_examples)
    return (
        documents.select(*key_columns, "text")
        .join(F.broadcast(sample_df), ["doc_id", "key"])
        .select(
            "key",
            F.col("doc_id").alias("example_id"),
            "toxic",
            sanitize_text().alias("text"),
        )
        .dropDuplicates(["key"])
    )


def _select_indicative_terms(
    examples_df: DataFrame, config: ToxicityConfig
) -> tuple[HashLookup, np.ndarray]:
    """Return the terms with a significantly high toxic share, and their representatives' keys.

    A term's representative (the ``witness`` column) is a toxic example that contains it. If more
    than ``max_postings`` terms qualify, those that occur in the most toxic examples are kept.
    """

    def extract_distinct_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = TokenizedTexts(batch["text"].to_pylist())
        stems, source_indices = _hash_stems(words, np.arange(len(words.hashes)))
        hashes = np.append(words.hashes, stems)
        text_indices = np.append(words.owners, words.owners[source_indices])
        unique_indices = np.unique(
            hashes + mix64(text_indices.view(np.uint64)), return_index=True
        )[1]
        return hashes[unique_indices], *(
            batch[name].to_numpy()[text_indices[unique_indices]]
            for name in ("toxic", "key")
        )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 8 * SLICE_BYTES):
            chunks = map(
                extract_distinct_terms, split_batches([batch], "text", SLICE_BYTES)
            )
            hashes, labels, keys = map(np.concatenate, zip(*chunks))
            terms, term_indices = np.unique(hashes, return_inverse=True)
            representative_keys = np.full(len(terms), np.iinfo(np.int64).max)
            np.minimum.at(
                representative_keys, term_indices[labels > 0], keys[labels > 0]
            )
            yield pa.record_batch(
                {
                    "term": terms.view(np.int64),
                    "holders": np.bincount(term_indices),
                    "toxic": np.bincount(term_indices, labels).astype(np.int64),
                    "witness": representative_keys,
                }
            )

    doc_freq = F.col("holders")
    toxic_count = F.col("toxic")
    z = _CONFIDENCE_Z_SCORE
    margin = z * F.sqrt(toxic_count * (doc_freq - toxic_count) / doc_freq + z**2 / 4)
    wilson_lower_bound = (toxic_count + z**2 / 2 - margin) / (doc_freq + z**2)
    selected = (
        examples_df.mapInArrow(
            count_terms, "term long, holders long, toxic long, witness long"
        )
        .groupBy("term")
        .agg(F.sum("holders"), F.sum("toxic"), F.min("witness"))
        .toDF("term", "holders", "toxic", "witness")
        .where(wilson_lower_bound > config.min_toxic_share)
        .orderBy(toxic_count.desc(), "term")
        .limit(config.max_postings)
        .toArrow()
    )
    terms = np.sort(selected["term"].to_numpy().view(np.uint64))
    return HashLookup(terms), selected["witness"].to_numpy()


def _with_term_counts(examples_df: DataFrame, terms_broadcast: Broadcast) -> DataFrame:
    """Replace ``text`` with ``terms`` and ``counts``, dropping examples that have no words."""

    def count_terms(texts: pa.Array) -> dict:
        return BagsOfWords.of(texts.to_pylist(), terms_broadcast.value).columns()

    term_counts_df = with_text_udf_columns(
        examples_df, count_terms, "terms array<long>, counts array<long>"
    )
    return term_counts_df.drop("text").where(F.size("terms") > 0)


def _select_indexed_examples(
    term_counts_df: DataFrame, representative_keys: np.ndarray, max_postings: int
) -> pa.Table:
    """Collect the examples that fit the postings budget.

    They are sorted by label and most frequent term, so that similar examples are adjacent.
    """
    sizes = (
        term_counts_df.select("key", "toxic", F.size("terms")).toArrow().sort_by("key")
    )
    keys, toxic, posting_counts = (column.to_numpy() for column in sizes.columns)
    selected_keys = keys[
        _select_within_budget(
            posting_counts, toxic, np.isin(keys, representative_keys), max_postings
        )
    ]
    selected_keys_df = create_local_dataframe(
        term_counts_df.sparkSession, zip(selected_keys.tolist()), "key long"
    )
    top_term = F.array_max(F.arrays_zip("counts", "terms"))["terms"]
    table = (
        term_counts_df.join(F.broadcast(selected_keys_df), "key")
        .withColumn("lead", top_term)
        .toArrow()
    )
    return table.sort_by([(name, "ascending") for name in ("toxic", "lead", "key")])


def _select_within_budget(
    sizes: np.ndarray, labels: np.ndarray, is_representative: np.ndarray, budget: int
) -> list[int]:
    """Greedily fill the budget with whole examples, interleaving labels, representatives first."""
    order = np.argsort(~is_representative, kind="stable")
    cumulative_costs = np.zeros(len(sizes))
    costs = (
        sizes
        * (sizes <= budget)
        / np.where(is_representative, _REPRESENTATIVE_PRIORITY, 1)
    )
    for label in (0, 1):
        label_indices = order[labels[order] == label]
        cumulative_costs[label_indices] = np.cumsum(costs[label_indices])
    selected = []
    for index in np.argsort(cumulative_costs, kind="stable").tolist():
        if sizes[index] <= budget:
            selected.append(index)
            budget -= int(sizes[index])
    return selected


def _fit_vectorizer(
    documents: DataFrame,
    indicative_terms: HashLookup,
    vocabulary: HashLookup,
    config: ToxicityConfig,
) -> Vectorizer:
    """Compute IDF weights over all documents, down-weighting terms that aren't indicative."""
    size = len(vocabulary.keys) + 1
    lookups_broadcast = share(documents.sparkSession, (indicative_terms, vocabulary))

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the documents containing each term; the last slot counts those with any word."""
        doc_freqs, (indicative_lookup, vocab_lookup) = (
            np.zeros(size, np.int64),
            lookups_broadcast.value,
        )
        for batch in split_batches(batches, "text", SLICE_BYTES):
            bags = BagsOfWords.of(batch["text"].to_pylist(), indicative_lookup)
            doc_freqs[:-1] += np.bincount(
                bags.numbers_in(vocab_lookup), minlength=size
            )[:-1]
            doc_freqs[-1] += np.count_nonzero(np.diff(bags.bounds))
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), size
    )
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 1)))
    scales = np.full(size, config.ordinary_weight)
    scales[indicative_terms.find(vocabulary.keys)[0]] = 1
    return Vectorizer(indicative_terms, vocabulary, idf * scales)


def _calibrate(
    term_counts_df: DataFrame, model_broadcast: Broadcast
) -> tuple[float, float]:
    """Fit the logistic calibration to the leave-one-out votes of all examples, indexed or not.

    Scores then reflect the base rate of toxic texts, although they fill half the index or more.
    """

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys = model_broadcast.value
        for batch in batches:
            for start in range(0, len(batch), _BAG_BATCH_SIZE):
                chunk = batch.slice(start, _BAG_BATCH_SIZE)
                vectors = model.vectorizer.vectors(
                    BagsOfWords.from_columns(chunk["terms"], chunk["counts"])
                )
                neighbour_indices, similarities = model.index.search(
                    vectors, model.neighbours + 1
                )
                is_not_self = (
                    np.append(keys, 0)[neighbour_indices]
                    != chunk["key"].to_numpy()[:, None]
                )
                in_top_k = is_not_self & (
                    is_not_self.cumsum(axis=1) <= model.neighbours
                )
                toxic_shares = model.votes(neighbour_indices, similarities * in_top_k)
                yield pa.record_batch({"vote": toxic_shares, "label": chunk["toxic"]})

    labelled_votes = term_counts_df.mapInArrow(
        compute_votes, "vote double, label long"
    ).toArrow()
    labelled_votes = labelled_votes.sort_by(
        [("vote", "ascending"), ("label", "ascending")]
    )
    return _fit_logistic(
        labelled_votes["vote"].to_numpy(), labelled_votes["label"].to_numpy()
    )


def _fit_logistic(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, weakly regularised towards a majority vote."""
    features = np.stack([votes, np.ones_like(votes)], axis=1)
    prior, l2_penalty = np.array([8.0, -4.0]), 0.1
    # A fixed upper bound on the Hessian keeps steps from overshooting (Böhning and Lindsay, 1988).
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + l2_penalty * np.eye(2)
    )
    weights = prior.copy()
    for _ in range(2000):
        errors = _sigmoid(features @ weights) - labels
        weights -= inverse_hessian_bound @ (
            errors @ features + l2_penalty * (weights - prior)
        )
    return max(float(weights[0]), 0.0), float(weights[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
