"""Test winnowing-based line deduplication against a brute-force search over all runs of lines."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from booktally.llm import queries
from booktally.llm.line_dedup import (
    find_repeats,
    remove_repeated_runs,
    select_fingerprints,
)
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def brute_force_line_dedup(
    corpus: list[tuple],
    min_lines: int,
    min_words: int,
    min_documents: float = float("inf"),
) -> dict[int, str]:
    doc_frequency = Counter(
        line for _, text in corpus for line in set(map(str.strip, text.split("\n")))
    )
    alnum_lines = (line for line in doc_frequency if any(map(str.isalnum, line)))
    frequent_lines = {
        (line,) for line in alnum_lines if doc_frequency[line] >= min_documents
    }
    seen, deduped = set(), {}
    for doc_id, text in sorted(corpus):
        lines, deleted = text.split("\n"), set()
        non_blank_lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            for end in range(start + 1, len(non_blank_lines) + 1):
                line_numbers, run = zip(*non_blank_lines[start:end])
                is_long = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if is_long or run in frequent_lines:
                    if run in seen:
                        deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
                    seen.add(run)
        deduped[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        )
    return deduped


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 12), (4, 1000), (1, 50)])
def test_removes_only_later_occurrences_of_repeated_runs(spark, min_lines, min_words):
    rng = Random(min_lines)
    lines = [
        "",
        "  ",
        *(random_text(rng, num_words) for num_words in (1, 1, 2, 3, 5, 7, 11, 12, 30)),
    ]
    lines.append(f" {lines[3]}\r")
    corpus = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(120)
    ]
    deduped_df = remove_repeated_runs(documents(spark, corpus), min_lines, min_words)
    expected = brute_force_line_dedup(corpus, min_lines, min_words)
    assert dict(rows(deduped_df, "doc_id", "text")) == expected != dict(corpus)


def test_query_matches_brute_force_and_keeps_closing_braces(spark, tmp_path):
    rng = Random(9)
    lines = [
        "",
        "}",
        *(random_text(rng, rng.choice([1, 3, 26, 49, 50])) for _ in range(400)),
    ]
    weights = [1 / rank for rank in range(1, len(lines) + 1)]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 12))) for _ in range(150)
    ]
    code_snippets = [f"int f{n}() {{\nreturn {n};\n}}" for n in range(3)]
    corpus = list(enumerate(texts + code_snippets))
    documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    deduped = dict(rows(queries.line_dedup(spark, str(tmp_path)), "doc_id", "text"))
    assert (
        deduped
        == brute_force_line_dedup(corpus, 3, 50, 3)
        != brute_force_line_dedup(corpus, 3, 50)
    )
    assert set(code_snippets) < set(deduped.values())


def test_finds_repeated_run_whose_lines_first_appear_separately(spark):
    corpus = [
        (1, "c\nx\nb\ny\na"),
        (2, "one\na\nb\nc"),
        (3, "two\nthree\na\n\nb\nc\nfour"),
    ]
    [match] = set(find_repeats(documents(spark, corpus)).collect())
    assert (match.document.id, match.first_line, match.last_line) == (3, 2, 5)
    assert (match.source.document.id, match.source.first_line) == (2, 1)


def test_deduplicates_short_line_with_high_document_frequency(spark, tmp_path):
    unchanged_rows = [
        (1, "share this\none\nyes\nyes"),
        (2, "yes\ntwo"),
        (2, "yes\ntwo"),
        (3, None),
        (4, ""),
    ]
    corpus = [
        *unchanged_rows,
        (5, "five\n share this\n\nshare this"),
        (None, "share this\nlast"),
    ]
    input_df = documents(spark, corpus)
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter([*unchanged_rows, (5, "five\n"), (None, "last")])
    for deduped_df in (
        queries.line_dedup(spark, str(tmp_path)),
        corpus_pipeline.line_dedup(
            spark, with_conflicting_columns(input_df), str(tmp_path)
        ),
    ):
        assert Counter(rows(deduped_df, "doc_id", "text")) == expected


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    text = "\n".join(map(str, range(3000)))
    fingerprints_df = select_fingerprints(documents(spark, [(1, text)]), 4, 50)
    line_numbers = sorted(
        line_number for (line_number,) in rows(fingerprints_df, "line")
    )
    assert len(line_numbers) == pytest.approx(3000 * 2 / 5, rel=0.1)
    assert (
        max(
            curr - prev
            for prev, curr in zip([-1, *line_numbers], [*line_numbers, 3000])
        )
        <= 4
    )
    assert not re.search(
        "Python|Pandas|Arrow", fingerprints_df._jdf.queryExecution().toString()
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "\n".join(map(str, range(20_000)))
    unchanged_rows = [*make_edge_case_rows(), (1, long_text), (1, long_text)]
    input_df = documents(
        spark, [*unchanged_rows, (None, long_text), (2, f"new\n{long_text}")]
    )
    input_df = with_conflicting_columns(input_df)
    deduped_df = remove_repeated_runs(input_df)
    assert deduped_df.columns == input_df.columns
    assert Counter(
        rows(deduped_df, "doc_id", "text", "removed_lines", "document")
    ) == Counter(
        [(*row, 0, "mine") for row in unchanged_rows]
        + [(None, "", 20_000, "mine"), (2, "new", 20_000, "mine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
