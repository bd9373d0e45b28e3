"""Deleting runs of lines that came earlier in the corpus, found by winnowing.

This follows Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003), with lines for symbols, and uses built-in functions only.

1. A *window* is a shortest run that is worth deleting. The lowest line hash of each window is
   selected. Every longer run holds a window, so all its copies select the same fingerprint.
2. Positions are joined on their fingerprints, and those that meet no other are done with.
3. Each of the rest is extended to the left and to the right, line by line, and matched with the
   earliest position that extends alike. With the extension in the join key, no match is missed
   and a line that millions of documents hold makes no pairs.
4. Matches that overlap or touch chain into whole runs, which are deleted.

Boilerplate is often shorter than that. To find it in the same pass, each line with a letter or a
digit is a window too, whose match counts only if enough documents hold it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.llm.batches import unique_column_name
from booktally.llm.skew import with_group_aggregates
from booktally.scaling.execution import materialize

MIN_LINES = 3
MIN_WORDS = 50
# Two documents may share a short line by chance; one that more of them hold is boilerplate.
MIN_DOCUMENTS = 3
_NULL_ID_SENTINEL = 2**63 - 1


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    *,
    min_documents: int | None = None,
    count_as: str = "removed_lines",
) -> DataFrame:
    """Delete each run of ``min_lines`` lines, or of ``min_words`` words, that occurred before.

    With ``min_documents``, the later copies of a line that so many documents hold go as well,
    unless it has no letter or digit, like a closing brace.

    Earlier means a lower ``doc_id`` (null is last), or higher up in the same text. Lines are equal
    if they are so without surrounding blanks. Blank lines neither count nor break a run; they go
    only from inside one.

    Every row and column is kept, with ``text`` rewritten and the deleted lines counted in
    ``count_as``. A null text stays null, and a text that is repeated whole becomes empty. Rows that
    share id and text are one document and fare alike; different texts under one id are ordered by
    their hash. No rows give no rows.
    """
    holder = unique_column_name(documents, count_as)
    matches = find_repeats(documents, min_lines, min_words, min_documents)
    lines_of_match = F.sequence("first_line", "last_line")
    deletions = (
        matches.groupBy("document")
        .agg(F.array_distinct(F.flatten(F.collect_list(lines_of_match))).alias("lines"))
        .select(F.struct("document", "lines").alias(holder))
    )
    # A hash join streams the texts, where a merge join would sort them.
    joined = documents.join(
        deletions.hint("shuffle_hash"),
        _document_key() == F.col(holder)["document"],
        "left",
    )
    deleted = F.col(holder)["lines"]
    return joined.withColumns(
        {
            "text": F.when(deleted.isNull(), F.col("text")).otherwise(
                _remove_lines(deleted)
            ),
            count_as: F.coalesce(F.array_size(deleted), F.lit(0)),
        }
    ).drop(holder)


def find_repeats(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int | None = None,
) -> DataFrame:
    """Short matches that together cover all later copies of runs.

    Returns the ``document`` (its ``id`` and ``text_hash``), the match's ``first_line`` and
    ``last_line`` (from 0), and as ``source`` the document and line where it first occurred.
    """
    if any(
        limit is not None and limit < 1
        for limit in (min_lines, min_words, min_documents)
    ):
        raise ValueError("min_lines, min_words and min_documents must be at least 1.")
    selected = select_fingerprints(
        documents, min_lines, min_words, min_documents is not None
    )
    # A row per document and content, so that holders are counted once however often they repeat.
    extended = materialize(
        with_group_aggregates(
            materialize(selected),
            ["fingerprint"],
            {"positions": (F.sum, F.lit(1))},
            spread_by=["document", "line"],
            having=F.col("positions") > 1,
        )
        .select("document", F.inline("extensions"))
        .groupBy("document", "content", "is_long")
        .agg(F.collect_set(F.struct("first_line", "last_line")).alias("matches"))
    )
    earliest = F.struct(
        "document", F.array_min("matches.first_line").alias("first_line")
    )
    enough_holders = F.col("holders") >= F.lit(min_documents).cast("long")
    return (
        with_group_aggregates(
            extended,
            ["content"],
            {"source": (F.min, earliest), "holders": (F.sum, F.lit(1))},
            spread_by=["document"],
        )
        .where(F.col("is_long") | enough_holders)
        .select("document", F.inline("matches"), "source")
        .where(F.struct("document", "first_line") > F.col("source"))
    )


def select_fingerprints(
    documents: DataFrame, min_lines: int, min_words: int, single_lines: bool = False
) -> DataFrame:
    """The lines that are the minimum of a window, each with the runs that it extends to."""
    # A match of two lines is what shows that the blank lines between them lie inside a run.
    reach = max(min_lines - 1, 1)
    runs = [
        _LineRun(first, last, reach, min_lines, min_words)
        for first in range(-reach, 1)
        for last in range(first + reach + 1)
    ]

    def surroundings(_: Column, place: Column) -> Column:
        return F.array(
            *(F.get("lines", place + step) for step in range(-reach, reach + 1))
        )

    alone = _LineRun(0, 0, reach, min_lines, min_words)
    own = alone.line(0)
    extensions = [
        F.when(F.col("is_minimum") & run.is_long(), run.description()) for run in runs
    ]
    is_short_window = F.lit(single_lines) & own["has_letter"] & ~alone.is_long()
    extensions.append(F.when(is_short_window, alone.description()))
    is_minimum = reduce(or_, (run.is_window() & run.has_minimum_here() for run in runs))
    return (
        documents.select(
            _document_key().alias("document"), _hash_lines(min_words).alias("lines")
        )
        .select(
            "document", F.explode(F.transform("lines", surroundings)).alias("around")
        )
        .withColumn("is_minimum", is_minimum)
        .where(is_short_window | F.col("is_minimum"))
        .select(
            "document",
            own["number"].alias("line"),
            own["hash"].alias("fingerprint"),
            F.array_compact(F.array(*extensions)).alias("extensions"),
        )
    )


@dataclass(frozen=True)
class _LineRun:
    """The lines from ``first`` to ``last``, counted from the middle of the column ``around``."""

    first: int
    last: int
    middle: int
    min_lines: int
    min_words: int

    def line(self, step: int) -> Column:
        return F.col("around")[self.middle + step]

    def is_long(self) -> Column:
        """Whether the run lies within its document and is worth deleting."""
        words = self._words(self.first, self.last)
        full = self.last - self.first + 1 >= self.min_lines
        return words.isNotNull() if full else words >= self.min_words

    def is_window(self) -> Column:
        """Whether it is worth deleting, but not without its first line or its last."""
        without_first = self._words(self.first + 1, self.last)
        without_last = self._words(self.first, self.last - 1)
        return (
            self.is_long()
            & (without_first < self.min_words)
            & (without_last < self.min_words)
        )

    def has_minimum_here(self) -> Column:
        """Whether the middle line is the rightmost one with the run's lowest hash."""
        own = self.line(0)["hash"]
        before = [own <= self.line(step)["hash"] for step in range(self.first, 0)]
        after = [own < self.line(step)["hash"] for step in range(1, self.last + 1)]
        return reduce(and_, before + after, F.lit(True))

    def description(self) -> Column:
        hashes = [self.line(step)["hash"] for step in range(self.first, self.last + 1)]
        return F.struct(
            F.xxhash64(*hashes).alias("content"),
            self.is_long().alias("is_long"),
            self.line(self.first)["number"].alias("first_line"),
            self.line(self.last)["number"].alias("last_line"),
        )

    def _words(self, first: int, last: int) -> Column:
        return reduce(
            add, (self.line(step)["words"] for step in range(first, last + 1)), F.lit(0)
        )


def _document_key() -> Column:
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _hash_lines(min_words: int) -> Column:
    """The number, hash and word count of each line that isn't blank. Counting stops at enough."""

    def describe(line: Column, number: Column) -> Column:
        words = F.size(F.split(line, r"\s+", min_words))
        facts = F.struct(
            number.alias("number"),
            F.xxhash64(line).alias("hash"),
            words.alias("words"),
            line.rlike(r"[\p{L}\p{N}]").alias("has_letter"),
        )
        return F.when(line != "", facts)

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r\v\f"))
    )
    return F.array_compact(F.transform(trimmed, describe))


def _remove_lines(deleted: Column) -> Column:
    """The text without the lines of these numbers, in time that grows as sorting them does."""
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), deleted)
    # Sorted, the marks line up with the lines: even for one that stays, odd for one that goes.
    marks = F.sort_array(
        F.concat(
            F.transform(kept, lambda n: 2 * n),
            F.transform(deleted, lambda n: 2 * n + 1),
        )
    )
    return F.array_join(
        F.zip_with(lines, marks, lambda line, mark: F.when(mark % 2 == 0, line)), "\n"
    )
