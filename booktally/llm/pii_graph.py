"""Build skip-chain graphs (Sutton and McCallum, 2004) from texts for PII labelling.

Each node is a word. *Chain* edges link adjacent words and are typed by the separator between them.
*Skip* edges link every mention of an entity in a text, at any distance, to its anchor: the mention
closest to a pattern match or cue word. Names belong to the same entity if they match ignoring case
and doubled letters, and numbers if they share their last four digits. A mention with no evidence
of its own only receives messages, so repetition can never outweigh or substitute for a cue.

Plain lowercase words outside pattern matches are always labelled non-PII, so they need no node and
only contribute to their neighbours' features.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from booktally.llm.arrays import (
    HashLookup,
    lengths_to_offsets,
    hash_byte_ranges,
    concat_ranges,
    mix64,
)
from booktally.llm.pii_patterns import PII_KINDS, Span
from booktally.llm.skip_chain import Graph, SkipChainCRF
from booktally.llm.words import TokenizedTexts

# Words that typically precede PII, by cue type.
CUE_WORDS = {
    "title": (
        "Mr",
        "Mrs",
        "Ms",
        "Miss",
        "Mme",
        "Monsieur",
        "Madame",
        "Señor",
        "Señora",
    ),
    "address": (
        "Dr",
        "Prof",
        "Dear",
        "Name",
        "Signed",
        "Regards",
        "Sincerely",
        "Contact",
    ),
    "phone": ("call", "phone", "telephone", "mobile", "fax"),
    "card": ("ending", "card"),
}
_TITLE_CUE = list(CUE_WORDS).index("title") + 1
_LOWER, _CAPITALISED, _UPPER, _MIXED, _FIRST_NUMBER = range(5)
# Lower bounds of the digit-count buckets that determine a number's shape.
_NUMBER_LENGTHS = (1, 3, 4, 5, 7, 12, 20)
_NO_WORD_SHAPE = _FIRST_NUMBER + len(_NUMBER_LENGTHS)
# Separators allowed between words of one mention. Any other separator ends the chain.
_GAPS = (" ", "-", ".", "@", "_", ". ", ", ", ": ", " (", ") ")
_OTHER_GAP = len(_GAPS)
_SAME_NAME, _SAME_NUMBER, _SAME_ENDING = range(len(_GAPS), len(_GAPS) + 3)

_SHAPES = _NO_WORD_SHAPE + 1
_GAP_TYPES = len(_GAPS) + 1
_CUE_TYPES = len(CUE_WORDS) + 1
_LABELS = len(PII_KINDS) + 1
# Cardinality of each feature column: the pattern label, then the word's shape crossed with the
# previous gap and shape, the next gap and shape, and the cue and whether a capitalised word follows.
_FEATURE_SIZES = (
    _LABELS,
    _SHAPES * _GAP_TYPES * _SHAPES,
    _SHAPES * _GAP_TYPES * _SHAPES,
    _SHAPES * _CUE_TYPES * 2,
)


def create_untrained_crf() -> SkipChainCRF:
    """Create a CRF sized for these graphs. Label 0 is non-PII; the rest follow ``PII_KINDS``."""
    return SkipChainCRF(sum(_FEATURE_SIZES), _SAME_ENDING + 1, _LABELS)


class MentionGraph:
    """The skip-chain ``graph`` for a batch of texts, built using each text's pattern spans."""

    def __init__(self, texts: Sequence[str], matched: Sequence[Sequence[Span]]) -> None:
        self._words = words = TokenizedTexts(texts)
        shapes, self._gaps = _shapes(words), _gaps(words)
        self._verdicts = self._word_labels(matched)
        is_node = (shapes != _LOWER) | (self._verdicts > 0)
        self._nodes = np.flatnonzero(is_node)

        chain_targets = self._nodes[
            is_node[self._nodes - 1] & (self._gaps[self._nodes] != _OTHER_GAP)
        ]
        follows_word = self._gaps[self._nodes] != _OTHER_GAP
        cues = np.where(follows_word, _classify_cues(words.hashes[self._nodes - 1]), 0)
        node_ids = np.cumsum(is_node) - 1
        features = self._features(shapes, cues)
        mentions, entity_ids = _find_candidate_mentions(
            words, shapes, self._gaps, self._verdicts
        )
        anchors, skip_targets, is_one_way = self._skip_edges(
            node_ids[mentions], entity_ids, node_ids[chain_targets], cues, features
        )
        skip_types = _classify_skip_edges(
            words, shapes, self._nodes[anchors], self._nodes[skip_targets]
        )
        self.graph = Graph(
            features,
            np.concatenate([node_ids[chain_targets - 1], anchors]),
            np.concatenate([node_ids[chain_targets], skip_targets]),
            np.concatenate([self._gaps[chain_targets], skip_types]),
            np.concatenate([np.zeros(len(chain_targets), bool), is_one_way]),
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each node's label, given the ground-truth spans of each text."""
        return self._word_labels(spans)[self._nodes]

    def new_spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Return each text's spans of consecutive same-label words, excluding pattern matches."""
        words = self._words
        is_new_pii = (labels > 0) & (self._verdicts[self._nodes] == 0)
        positions = self._nodes[is_new_pii]
        labels = labels[is_new_pii]
        continues_span = (np.diff(positions, prepend=-2) == 1) & (
            np.diff(labels, prepend=0) == 0
        )
        span_starts = np.flatnonzero(
            ~continues_span | (self._gaps[positions] == _OTHER_GAP)
        )
        spans: list[list[Span]] = [[] for _ in words.origins[1:]]
        for first, stop in zip(span_starts, [*span_starts[1:], len(positions)]):
            text_index = words.owners[positions[first]]
            start = words.starts[positions[first]]
            end = words.ends[positions[stop - 1]]
            start -= (
                words.points[start - 1] == ord("(")
                and ord(")") in words.points[start:end]
            )
            offset = words.origins[text_index]
            spans[text_index].append(
                Span(int(start - offset), int(labels[first] - 1), int(end - offset))
            )
        return spans

    def _word_labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        words = self._words
        labels = np.zeros(len(words.starts), np.int64)
        for offset, text_spans in zip(words.origins, spans):
            for start, kind, end in text_spans:
                first = np.searchsorted(words.ends, offset + start, side="right")
                labels[first : np.searchsorted(words.starts, offset + end)] = kind + 1
        return labels

    def _features(self, shapes: np.ndarray, cues: np.ndarray) -> np.ndarray:
        nodes = self._nodes
        node_shape = shapes[nodes]
        gap_before = self._gaps[nodes]
        gap_after = self._gaps[nodes + 1]
        prev_shape = np.where(
            gap_before == _OTHER_GAP, _NO_WORD_SHAPE, shapes[nodes - 1]
        )
        next_shape = np.where(
            gap_after == _OTHER_GAP, _NO_WORD_SHAPE, shapes.take(nodes + 1, mode="clip")
        )
        name_continues = (gap_after == _GAPS.index(" ")) & (next_shape == _CAPITALISED)
        columns = [
            self._verdicts[nodes],
            (node_shape * _GAP_TYPES + gap_before) * _SHAPES + prev_shape,
            (node_shape * _GAP_TYPES + gap_after) * _SHAPES + next_shape,
            (node_shape * _CUE_TYPES + cues) * 2 + name_continues,
        ]
        return np.stack(columns, axis=1) + lengths_to_offsets(_FEATURE_SIZES)[:-1]

    def _skip_edges(
        self,
        mentions: np.ndarray,
        entity_ids: np.ndarray,
        chain_targets: np.ndarray,
        cues: np.ndarray,
        features: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return ``(anchors, targets, is_one_way)`` for edges from anchors to their other mentions.

        An entity's anchor is its mention closest to evidence; titles win ties between cues. An edge
        is two-way if its target is also near evidence and no closer mention has the same context.
        """
        node_ids = np.arange(len(features))
        chain_starts = np.maximum.accumulate(
            np.where(np.isin(node_ids, chain_targets), 0, node_ids)
        )
        last_cued = np.maximum.accumulate(np.where(cues > 0, node_ids, -1))[mentions]
        has_cue = last_cued >= chain_starts[mentions]
        distances = np.where(has_cue, mentions - last_cued + 1, np.inf)
        distances[self._verdicts[self._nodes[mentions]] > 0] = 0
        distances = _propagate_evidence_distances(
            distances, entity_ids, chain_starts[mentions]
        )

        context_hashes = mix64(entity_ids.astype(np.uint64))
        for column in (*features[mentions].T, *(features[last_cued].T * has_cue)):
            context_hashes = mix64(context_hashes + column.astype(np.uint64))
        order = np.lexsort((cues[last_cued] * has_cue, distances, entity_ids))
        mentions = mentions[order]
        entity_ids = entity_ids[order]
        is_two_way = np.zeros(len(mentions), bool)
        is_two_way[np.unique(context_hashes[order], return_index=True)[1]] = True
        is_two_way &= np.isfinite(distances[order])
        anchors = mentions[np.searchsorted(entity_ids, entity_ids)]
        is_target = mentions != anchors
        return anchors[is_target], mentions[is_target], ~is_two_way[is_target]


def _shapes(words: TokenizedTexts) -> np.ndarray:
    """Classify each word's shape from its first and last characters."""
    char_classes = words.map_characters(
        lambda c: 2 if c.isdigit() else c.isupper(), np.uint8
    )
    first = char_classes[words.starts]
    last = char_classes[words.ends - 1]
    shapes = np.where(first == 1, np.where(last == 1, _UPPER, _CAPITALISED), _LOWER)
    shapes[(first == 2) | (last == 2)] = _MIXED
    numbers = np.flatnonzero((first == 2) & (last == 2))
    digit_counts = words.ends[numbers] - words.starts[numbers]
    shapes[numbers] = (
        _FIRST_NUMBER + np.searchsorted(_NUMBER_LENGTHS, digit_counts, side="right") - 1
    )
    return shapes


def _gaps(words: TokenizedTexts) -> np.ndarray:
    """Return the separator type before each word, plus one entry for after the last word."""
    starts = words.ends[:-1]
    lengths = words.starts[1:] - words.ends[:-1]
    first = words.points[starts]
    second = words.points[starts + 1]
    gap_types = np.full(len(words.starts) + 1, _OTHER_GAP)
    for gap_type, gap in enumerate(_GAPS):
        matches = (lengths == len(gap)) & (first == ord(gap[0]))
        gap_types[1:-1][
            matches & (second == ord(gap[1])) if len(gap) == 2 else matches
        ] = gap_type
    return gap_types


def _classify_cues(hashes: np.ndarray) -> np.ndarray:
    """Return the 1-based cue type for each word hash, or 0 if the word is not a cue."""
    cues = TokenizedTexts([" ".join(words) for words in CUE_WORDS.values()])
    order = np.argsort(cues.hashes)
    positions, cue_indices = HashLookup(cues.hashes[order]).find(hashes)
    cue_types = np.zeros(len(hashes), np.int64)
    cue_types[positions] = cues.owners[order][cue_indices] + 1
    return cue_types


def _find_candidate_mentions(
    words: TokenizedTexts,
    shapes: np.ndarray,
    gaps: np.ndarray,
    pattern_labels: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return word indices of candidate names and PII numbers, and their text-scoped entity ids."""
    text_salts = mix64(words.owners.view(np.uint64))
    keys = words.hashes + text_salts

    in_email = (pattern_labels == PII_KINDS.index("email") + 1) & (shapes == _LOWER)
    names = np.flatnonzero((shapes == _CAPITALISED) | (shapes == _UPPER) | in_email)
    # Treat a word that also appears in lowercase in the same text as a common word, unless it is
    # capitalised mid-sentence or follows a title somewhere in that text.
    unique_keys, key_ids = np.unique(keys[names], return_inverse=True)
    lowercase_key_ids = HashLookup(unique_keys).find(
        keys[(shapes == _LOWER) & ~in_email]
    )[1]
    after_title = (_classify_cues(words.hashes[names - 1]) == _TITLE_CUE) & (
        gaps[names] != _OTHER_GAP
    )
    is_likely_name = (gaps[names] == _GAPS.index(" ")) | np.isin(
        key_ids, key_ids[after_title]
    )
    is_common_word = np.isin(key_ids, lowercase_key_ids) & (
        in_email[names] | ~is_likely_name
    )
    names = names[~is_common_word & (_classify_cues(words.hashes[names]) == 0)]
    keys[names] = _hash_normalised_words(words, names) + text_salts[names]

    numbers = np.flatnonzero(
        (shapes >= _FIRST_NUMBER) & (words.ends - words.starts >= 4)
    )
    last_digits = (words.points[words.ends[numbers] - 1 - i] for i in range(4))
    suffix_keys = sum(
        digit.astype(np.uint64) << 15 * i for i, digit in enumerate(last_digits)
    )
    keys[numbers] = suffix_keys + text_salts[numbers]

    mentions = np.concatenate([names, numbers])
    return mentions, np.unique(keys[mentions], return_inverse=True)[1]


def _hash_normalised_words(
    words: TokenizedTexts, word_indices: np.ndarray
) -> np.ndarray:
    """Hash the selected words after lowercasing them and collapsing doubled letters."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    # Include the preceding character so a word's first letter can't merge with another word's last.
    positions = concat_ranges(starts - 1, ends)
    offsets = lengths_to_offsets(ends - starts + 1)
    letters = words.map_characters(
        lambda character: ord(character.lower()[0]), np.uint32
    )[positions]
    keep_mask = np.diff(letters, prepend=0) != 0
    keep_mask[offsets[:-1]] = False
    offsets = letters.itemsize * lengths_to_offsets(keep_mask)[offsets]
    return hash_byte_ranges(
        letters[keep_mask].view(np.uint8), offsets[:-1], offsets[1:]
    ).view(np.uint64)


def _propagate_evidence_distances(
    distances: np.ndarray, entity_ids: np.ndarray, chain_ids: np.ndarray
) -> np.ndarray:
    """Return each mention's distance to evidence, including indirect evidence via shared chains.

    For example, given "Mr Roe", the mention "Jane Roe" provides evidence for a standalone "Jane".
    """
    while True:
        has_evidence = np.isin(entity_ids, entity_ids[np.isfinite(distances)])
        newly_reached = np.isin(chain_ids, chain_ids[has_evidence]) & ~has_evidence
        if not newly_reached.any():
            return distances
        distances = np.where(newly_reached, 1, distances)


def _classify_skip_edges(
    words: TokenizedTexts, shapes: np.ndarray, anchors: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    number_edge_types = np.where(
        words.hashes[anchors] == words.hashes[targets], _SAME_NUMBER, _SAME_ENDING
    )
    return np.where(shapes[targets] >= _FIRST_NUMBER, number_edge_types, _SAME_NAME)
