"""Dropping near copies where ids repeat or are missing. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

from larder.llm.shingle_join import drop_near_copies

DOCUMENTS = "doc_id long, text string, component_id string, place string"


def prose(start, words=60):
    return " ".join(f"w{start}x{i}" for i in range(words))


def test_each_text_survives_once(spark):
    near = prose(1) + " end"
    rows = [(3, prose(1)), (7, prose(1)), (7, prose(2)), (7, prose(2)), (None, near), (None, prose(4)), (None, prose(4)),
            (2, prose(5)), (9, near), (10, None), (11, ""), (12, "Two words"), (12, "Two words"), (13, "two other")]
    given = spark.createDataFrame([(*row, "a", "b") for row in rows], DOCUMENTS)
    kept = drop_near_copies(given)
    assert kept.columns == given.columns
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter([
        (3, prose(1)), (7, prose(2)), (None, prose(4)), (2, prose(5)), (10, None), (12, "Two words"), (13, "two other")])
    assert drop_near_copies(given.limit(0)).count() == 0


def test_large_group_of_near_copies_keeps_its_original(spark):
    """300 copies with edits of their own link to the original, hardly to each other; 50 more edits than allowed stay."""
    def edited(copy, edits):
        words = prose(0, 200).split()
        for i in range(edits):
            words[7 * i + 3] = f"copy{copy}edit{i}"
        return " ".join(words)
    texts = [edited(0, 0)] + [edited(copy, 3) for copy in range(1, 301)] + [edited(copy, 9) for copy in range(301, 351)]
    kept = drop_near_copies(spark.createDataFrame([(i, text, "a", "b") for i, text in enumerate(texts)], DOCUMENTS))
    assert sorted(row.doc_id for row in kept.select("doc_id").collect()) == [0, *range(301, 351)]
