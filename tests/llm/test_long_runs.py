"""Texts in which one character repeats very often. Pieces and texts are made up for the tests."""

from __future__ import annotations

import time

from larder.llm.piece_codec import PieceCodec


def test_a_long_run_is_streamed_in_linear_time():
    """Paths of one, two and three signs a piece never meet in such a run, so nothing can be handed on early."""
    codec = PieceCodec({"=": (256, -3.0), "==": (257, -3.1), "===": (258, -3.2)}, list(range(256)), -20.0)
    started = time.monotonic()
    ids = [i for group in codec.stream("=" * 99_999) for i in group]
    assert ids == [258] * 33_333
    assert time.monotonic() - started < 30
