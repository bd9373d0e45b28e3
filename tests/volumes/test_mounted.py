"""Tests that operations on a mounted directory avoid per-path Hadoop FileSystem calls."""

from __future__ import annotations

from booktally.filesystem import DirectoryClient


def test_creates_moves_and_archives_directories_without_hadoop(spark, tmp_path):
    client = DirectoryClient(spark, f"file:{tmp_path}/50% of a book")
    client._system = None
    client.make("draft/inner")
    client.move("draft", "final")
    assert client.exists("final/inner") and not client.exists("draft")
    client.set_aside("final")
    assert len(list(tmp_path.glob("50% of a book/_superseded/*/final/inner"))) == 1
