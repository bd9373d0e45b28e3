"""Rule-based cleaning that mends a text line by line before it judges the whole.

Each line is tested for navigation, boilerplate and punctuation, and those that fail are removed. A
page with a menu and a footer so keeps its article, while one that is little else loses too much and
is rejected. Both steps follow published web corpora (Raffel et al., 2020; Penedo et al., 2023).

Everything is a built-in expression on the row's own text: no Python worker and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.llm.batches import unique_column_name, sanitize_text

# How the links and buttons of a page begin.
NAVIGATION_PHRASES = (
    *(
        "add to cart",
        "back to top",
        "click here",
        "continue reading",
        "follow us",
        "log in",
    ),
    *("main menu", "next page", "previous page", "read more", "share on", "share this"),
    *("sign in", "sign up", "skip to"),
)
# What legal notices, consent banners and placeholders say.
BOILERPLATE_PHRASES = (
    *("accept cookies", "all rights reserved", "cookie policy", "enable javascript"),
    *(
        "lorem ipsum",
        "our newsletter",
        "privacy policy",
        "terms of service",
        "terms of use",
    ),
    *("use cookies", "use of cookies", "uses cookies"),
)
REPEAT_WINDOW = 5

# In these patterns, white space is that of ASCII.
_SYMBOL = "[#*$%&|<>]"
_SYMBOL_OR_REPEATED_PUNCTUATION = rf"{_SYMBOL}|[!?]{{2,}}"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_SENTENCE_END = r"""(?s)\A.*[.!?…。！？।؟]["'\p{Pe}\p{Pf}\p{Pi}\s]*+\z"""
# Steps from word to word, each followed by one space, and captures the window that starts there.
_NEXT_WINDOW = rf"\G(?=({'[^ ]+ ' * REPEAT_WINDOW}))[^ ]+ "


@dataclass(frozen=True)
class QualityRules:
    """When a line is removed, and when a document is rejected.

    A line is ``navigation`` if it lists three or more items of ``menu_item_words`` words on average
    at most, or begins with a navigation phrase and has ``link_words`` words at most. It is
    ``boilerplate`` if it holds such a phrase in ``notice_words`` words at most. It fails on
    ``punctuation`` if it doesn't end as a sentence does, or if symbols and runs of ``!`` and ``?``
    make up over ``max_symbol_pct`` of it.

    A document is ``too_short`` below ``min_words``, ``repetitive`` if over ``max_repeat_pct`` of
    its words lie in windows that recur, and ``mostly_removed`` if the removed lines hold over
    ``max_removed_pct`` of its words' characters.
    """

    navigation_phrases: Sequence[str] = NAVIGATION_PHRASES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    menu_item_words: int = 3
    link_words: int = 8
    notice_words: int = 40
    max_symbol_pct: float = 15
    min_words: int = 10
    max_repeat_pct: float = 20
    max_removed_pct: float = 30

    def line_fault(self, line: Column) -> Column:
        """The first rule that the line breaks; null if it breaks none or is blank."""
        words = F.regexp_count(line, F.lit(r"\S+"))
        is_menu = _evaluate_once(
            F.regexp_count(line, F.lit(_MENU_SEPARATOR)),
            lambda bars: (bars >= 2)
            & (words - bars <= (bars + 1) * self.menu_item_words),
        )
        like_link = line.rlike(
            rf"\A\P{{L}}*+{_build_phrase_pattern(self.navigation_phrases)}"
        )
        like_notice = line.rlike(
            rf"\b{_build_phrase_pattern(self.boilerplate_phrases)}"
        )
        symbol_pct = F.try_divide(
            100 * _count_ascii_matches(line, _SYMBOL_OR_REPEATED_PUNCTUATION),
            F.length(line),
        )
        return (
            F.when(~_has_word(line), F.lit(None))
            .when(
                is_menu | (like_link & ~_has_more_words_than(line, self.link_words)),
                "navigation",
            )
            .when(
                ~_has_more_words_than(line, self.notice_words) & like_notice,
                "boilerplate",
            )
            .when(
                ~line.rlike(_SENTENCE_END) | (symbol_pct > self.max_symbol_pct),
                "punctuation",
            )
        )

    def rejection(self, measures: Column, removed_chars: Column) -> Column:
        """The first reason to reject a text with these measures; null if there is none."""
        words = measures["n_words"]
        chars = measures["word_chars"]
        return (
            F.when(words < self.min_words, "too_short")
            .when(
                100 * measures["n_repeat_words"] > self.max_repeat_pct * words,
                "repetitive",
            )
            .when(100 * removed_chars > self.max_removed_pct * chars, "mostly_removed")
        )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the measures of each whole text, what cleaning makes of it, and the verdict.

    The measures are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words`` (words in
    five-word windows that come twice or more). Cleaning gives ``clean_text``, the ``removed_lines``
    with their ``line_no`` from 0 and ``rule``, and the ``removed_chars`` of their words. The
    verdict is ``kept``, or else a ``rejection``.

    A null, empty or blank text has measures of 0 and is too short. A text of any length is read
    whole, and one exactly at a limit stays. Every row, repeated or without an id, is judged on its
    own. Other columns are kept unless a result has their name, and no rows give no rows.
    """
    holder = unique_column_name(documents, "n_repeat_words")
    assessed = _with_assessment(documents, holder, rules)
    names = assessed.schema[holder].dataType.names
    return assessed.withColumns({name: F.col(holder)[name] for name in names}).drop(
        holder
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with their own columns and the cleaned ``text``."""
    holder = unique_column_name(documents)
    kept = _with_assessment(documents, holder, rules).where(F.col(holder)["kept"])
    return kept.withColumn("text", F.col(holder)["clean_text"]).drop(holder)


def _with_assessment(documents: DataFrame, name: str, rules: QualityRules) -> DataFrame:
    def conclude(found: Column) -> Column:
        measures = found["measures"]
        lines = found["lines"]
        passed = F.filter(lines, lambda line: line["rule"].isNull())
        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        removed_chars = _count_word_chars(_words(F.concat_ws("\n", failed["text"])))
        cleaned = (
            measures.withField("clean_text", F.concat_ws("\n", passed["text"]))
            .withField(
                "removed_lines",
                F.transform(failed, lambda line: line.dropFields("text")),
            )
            .withField("removed_chars", removed_chars)
        )
        rejection = rules.rejection(measures, removed_chars)
        return cleaned.withField("rejection", rejection).withField(
            "kept", rejection.isNull()
        )

    def judge(line: Column, number: Column) -> Column:
        rule = rules.line_fault(line)
        return F.struct(number.alias("line_no"), rule.alias("rule"), line.alias("text"))

    def assess(text: Column) -> Column:
        lines = F.transform(F.split(text, "\n"), judge)
        return _evaluate_once(
            F.struct(_compute_metrics(text).alias("measures"), lines.alias("lines")),
            conclude,
        )

    # Catalyst copies an expression into each filter on it, but not one that a generator yields.
    return documents.withColumn(
        name, F.explode_outer(F.transform(F.array(sanitize_text()), assess))
    )


def _compute_metrics(text: Column) -> Column:
    duplicate_lines = _evaluate_once(
        F.filter(F.split(text, "\n"), _has_word),
        lambda lines: F.array_size(lines) - F.array_size(F.array_distinct(lines)),
    )
    return _evaluate_once(
        _words(text),
        lambda words: F.struct(
            F.array_size(words).cast("long").alias("n_words"),
            _count_word_chars(words).alias("word_chars"),
            _count_ascii_matches(text, _SYMBOL).alias("n_symbols"),
            duplicate_lines.cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that recurs. Sorting brings equal windows together."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return own["text"].isin(
                *(F.get(ordered, place + step)["text"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def newly(start: Column, place: Column) -> Column:
            return F.least(start - F.get(starts, place - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, newly), F.lit(0), lambda total, more: total + more
        )

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda text, start: F.struct(text.alias("text"), start.alias("start")),
        )
        any_recurs = F.array_size(F.array_distinct(windows)) < F.array_size(windows)
        starts = _evaluate_once(F.sort_array(placed), starts_of_repeats)
        return (
            F.when(any_recurs, _evaluate_once(starts, covered))
            .otherwise(0)
            .cast("long")
        )

    spaced = F.concat(F.concat_ws(" ", words), F.lit(" "))
    return _evaluate_once(F.regexp_extract_all(spaced, F.lit(_NEXT_WINDOW)), count)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often a loop inside refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _count_word_chars(words: Column) -> Column:
    return F.length(F.concat_ws("", words)).cast("long")


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _has_more_words_than(line: Column, words: int) -> Column:
    return line.rlike(rf"\A\s*+(?:\S++\s++){{{words}}}+\S")


def _count_ascii_matches(text: Column, pattern: str) -> Column:
    """How many characters a pattern matches in all, which must be ASCII ones."""
    return (
        F.octet_length(text) - F.octet_length(F.regexp_replace(text, pattern, ""))
    ).cast("long")


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """A pattern for any of the phrases, in any case, up to the end of a word."""
    return rf"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})\b"
