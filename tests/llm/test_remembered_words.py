"""Words the encoder remembers between texts. Pieces and words are made up for the tests."""

from __future__ import annotations

from larder.llm import piece_codec
from larder.llm.piece_codec import PieceCodec


def test_rare_words_are_forgotten_and_common_ones_kept():
    codec = PieceCodec({"ab": (256, -3.0), "▁": (257, -1.0)}, list(range(256)), -20.0)
    first = codec.encode(["common"])[0].tolist()
    for start in range(0, 300_000, 20_000):
        codec.encode(["common " + " ".join(f"ab{i}" for i in range(start, start + 20_000))])
    assert len(codec.memory) + len(codec.older) < 3 * piece_codec.MEMORY_WORDS <= 150_000
    assert "common" in codec.memory or "common" in codec.older
    assert codec.encode(["common"])[0].tolist() == first == list(b"common")
