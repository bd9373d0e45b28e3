"""Tests for line rules on worked examples and metrics against a Python reference. All pages are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from booktally.llm.quality_rules import QualityRules, assess_quality, clean_documents
from booktally.llm.queries import quality_verdicts, read_table
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ARTICLE = [
    "The ferry left the harbour an hour late, and nobody on board seemed to mind very much.",
    "",
    "By noon the coast had sunk behind us, while the gulls kept following for another hour.",
    "Only when the cook rang his bell did the last of the passengers leave the upper deck.",
]
LINE_CASES = {
    "It rained all day.": None,
    'She asked, "Why not?"  \r': None,
    "(See the map.)": None,
    "雨が降った。": None,
    "Prices rose by 5% to $12 & stayed there.": None,
    " \t": None,
    "Sign in at the desk before you go up to the third floor.": None,
    "Sign indicators were low.": None,
    "One reads a | b as saying that a divides b, and b | c likewise for the next two.": None,
    "word " * 40 + "and the privacy policy.": None,
    "Home | News | About us | Contact.": "navigation",
    "Shop » Garden » Tools": "navigation",
    "→ Read more...": "navigation",
    "SKIP TO content": "navigation",
    "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies to work.": "boilerplate",
    "A heading without a stop": "punctuation",
    "Version 2.0 notes": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_distinct_words(count: int, prefix: str = "w") -> str:
    """Return ``count`` distinct four-character words, separated by spaces."""
    return " ".join(f"{prefix}{number:02d}." for number in range(count))


def test_reports_first_violated_rule_for_each_line(spark):
    lines_df = documents(spark, enumerate(LINE_CASES))
    assert (
        dict(rows(lines_df.select("text", QualityRules().line_fault(F.col("text")))))
        == LINE_CASES
    )


def test_keeps_article_text_and_drops_mostly_boilerplate_pages(spark):
    boilerplate = ["Home | News | Sport | Weather", "Log in", "Our terms of use apply."]
    pages = [
        [*boilerplate[:2], *ARTICLE, boilerplate[2]],
        [*boilerplate, ARTICLE[0]],
        ARTICLE,
    ]
    input_df = with_conflicting_columns(
        documents(spark, enumerate(map("\n".join, pages)))
    )
    result_df = assess_quality(input_df).orderBy("doc_id")
    assert rows(
        result_df, "removed_lines.line_no", "removed_chars", "rejection", "kept"
    ) == [
        ([0, 1, 6], 47, None, True),
        ([0, 1, 2], 47, "mostly_removed", False),
        ([], 0, None, True),
    ]
    cleaned_df = clean_documents(input_df.withColumn("kept", F.lit("mine")))
    assert cleaned_df.columns == [*input_df.columns, "kept"]
    assert dict(rows(cleaned_df, "doc_id", "text")) == dict.fromkeys(
        [0, 2], "\n".join(ARTICLE)
    )


def test_keeps_documents_exactly_at_threshold(spark):
    repeated_text = (
        f"{generate_distinct_words(5, 'r')} x {generate_distinct_words(5, 'r')}"
    )
    expected = {
        generate_distinct_words(10): None,
        generate_distinct_words(9): "too_short",
        f"{repeated_text} {generate_distinct_words(39)}": None,
        f"{repeated_text} {generate_distinct_words(38)}": "repetitive",
        f"{generate_distinct_words(14)}\n{'x' * 24}": None,
        f"{generate_distinct_words(14)}\n{'x' * 25}": "mostly_removed",
    }
    result_df = assess_quality(documents(spark, enumerate(expected)))
    assert dict(rows(result_df, "text", "rejection")) == expected


def test_applies_custom_rules(spark):
    rules = QualityRules(
        (), ["alle rechte (c)orbehalten"], min_words=1, max_removed_pct=90
    )
    input_df = documents(spark, [(1, "Read more.\nALLE RECHTE (C)ORBEHALTEN.")])
    assert rows(clean_documents(input_df, rules)) == [(1, "Read more.")]


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng = Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\t",
        "\n",
        "\r\n",
        "\x0b",
        "#<",
        "é😀\xa0",
        "a b a b a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += ["la " * 200_000, "x\n" * 50_000, f"a b {'c' * 500_000} d"]
    input_rows = [*enumerate(texts), *make_edge_case_rows(long_words=200_000)]
    input_df = with_conflicting_columns(documents(spark, input_rows)).withColumn(
        "n_words", F.lit("mine")
    )
    result_df = assess_quality(input_df).where("kept OR NOT kept")
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in input_rows]
    assert_same_rows(rows(result_df, "doc_id", *METRIC_COLUMNS), expected)
    null_result_df = assess_quality(documents(spark, [(1, None)]))
    assert rows(null_result_df, "clean_text", "rejection") == [("", "too_short")]
    assert rows(assess_quality(documents(spark, []))) == []


def test_plan_has_no_python_udf_or_shuffle_and_evaluates_rules_once(
    spark, samples, capsys
):
    clean_documents(read_table(spark, str(samples / "sf0.001"), "documents")).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert plan.count("THEN navigation") == 1


def test_quality_query_covers_all_documents_and_agrees_with_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    texts = dict(rows(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    actual = rows(
        quality_verdicts(spark, data_dir),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    assert len(actual) == len(texts)
    for doc_id, *metrics, base_failed, kept in actual:
        assert tuple(metrics) == reference_metrics(texts[doc_id])
        assert base_failed == (metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0])
        assert not (base_failed and kept)
    labels = dict(rows(read_table(spark, data_dir, "labels"), "doc_id", "quality"))
    label_matches = [
        row[-1] == labels[row[0]] for row in actual if row[0] in labels and not row[-2]
    ]
    assert sum(label_matches) > 0.9 * len(label_matches)
