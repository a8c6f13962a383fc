"""Encode texts to SentencePiece ids and back with a Viterbi search that commits as it goes.

The search keeps scores only for the last few characters, as many as the longest piece has. As soon as all
paths that could still win run through one boundary, the ids before it are final and are
handed on, so a text of any length needs little memory. Where no piece runs from a word into the next, all
paths meet before each space; the short stretches between are then searched side by side as arrays, and
remembered.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.llm.text_arrays import mix

SPACE = "▁"
MEMORY_WORDS = 40_000
LONGEST_REMEMBERED = 64
SIDE_BY_SIDE = 1_024
ROWS_CHARS = 1 << 20
_codecs: dict[str, PieceCodec] = {}


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Pieces with log-probabilities.

    ``pieces`` maps a piece to its id and log-probability, ``byte_ids`` holds the 256 ids that stand for single
    bytes. A character without a piece of its own is written in bytes, and so is the mark that stands
    for a space, so that every text comes back unchanged.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], byte_score: float):
        self.pieces = {piece.replace(SPACE, " "): found for piece, found in pieces.items()}
        self.byte_ids, self.byte_score = byte_ids, byte_score
        self.longest = max(map(len, pieces), default=1)
        spelled = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in pieces.items()}
        spelled |= {i: bytes([value]) for value, i in enumerate(byte_ids)}
        self.byte_counts = np.zeros(max(spelled) + 1, np.int64)
        self.byte_counts[list(spelled)] = [len(own) for own in spelled.values()]
        self.byte_starts = np.zeros(max(spelled) + 1, np.int64)
        self.byte_starts[list(spelled)] = np.cumsum([0, *map(len, spelled.values())])[:-1]
        self.spelling = np.frombuffer(b"".join(spelled.values()), np.uint8)
        for value in range(128):
            self.pieces.setdefault(chr(value), (byte_ids[value], byte_score))
        joined = [piece for piece in self.pieces if len(piece) > 1]
        independent = not any("\n" in piece or re.search("[^ ] ", piece) for piece in joined)
        self.units = re.compile(r"\n| *[^ \n]+| +" if independent else "(?s).+")
        hashes = np.array([_hashes(_codes([piece], len(piece)), len(piece))[-1][0, 0] for piece in self.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.hash_ids, self.hash_scores = (np.array(values)[order] for values in zip(*self.pieces.values(), strict=True))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True
        self.memory: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Read a model file. The scores of a byte-pair model are ranks; they become probabilities by Zipf's law."""
        import sentencepiece

        if path not in _codecs:
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            ids = range(model.get_piece_size())
            byte_ids = [i for i in ids if model.is_byte(i)]
            plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
            scores = [model.get_score(i) for i in plain]
            if all(score.is_integer() for score in scores):
                total = math.log(sum(1 / (2.7 - score) for score in scores))
                scores = [-math.log(2.7 - score) - total for score in scores]
            pieces = {model.id_to_piece(i): (i, score) for i, score in zip(plain, scores, strict=True)}
            _codecs[path] = cls(pieces, byte_ids, min(scores) - 1)
        return _codecs[path]

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of the likeliest segmentation, in groups, each as soon as it is final.

        Of equally likely ones the one whose last piece starts first wins. Where the paths have not met, as in a long run of one
        character, they are compared again only once twice as many characters are waiting.
        """
        pieces, longest = self.pieces, self.longest
        waiting = 8 * longest
        base, reach = 0, 0
        best: list[float] = [0.0]
        back: list[tuple[int, tuple[int, ...]]] = [(0, ())]
        for start in range(len(text)):
            if start == reach > base:
                yield self._path(back, start - base)
                base, best, back = start, [0.0], [(0, ())]
            elif start - base >= waiting:
                final = self._common(back, max(1, start - base - longest + 1), start - base)
                if final:
                    yield self._path(back, final)
                    base, best = base + final, best[final:]
                    back = [(max(0, before - final), ids) for before, ids in back[final:]]
                waiting = max(8 * longest, 2 * (start - base))
            here = start - base
            score = best[here]
            for end in range(start + 1, min(start + longest, len(text)) + 1):
                found = pieces.get(text[start:end])
                if found is None:
                    if end > start + 1:
                        continue
                    ids = tuple(self.byte_ids[b] for b in text[start].encode("utf-8", "surrogatepass"))
                    found = ids, self.byte_score * len(ids)
                else:
                    found = (found[0],), found[1]
                while len(best) <= end - base:
                    best.append(-math.inf)
                    back.append((0, ()))
                if score + found[1] > best[end - base]:
                    best[end - base] = score + found[1]
                    back[end - base] = (here, found[0])
                reach = max(reach, end)
        if text:
            yield self._path(back, len(text) - base)

    @staticmethod
    def _path(back, end: int) -> list[int]:
        groups = []
        while end:
            end, ids = back[end]
            groups.append(ids)
        return [i for ids in reversed(groups) for i in ids]

    @staticmethod
    def _common(back, first: int, last: int) -> int:
        """The last boundary that the best paths to all positions from ``first`` to ``last`` share."""
        ends = set(range(first, last + 1))
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(back[latest][0])
        return ends.pop()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """All ids of each text.

        Once many words are remembered, those not seen again until there are as many new ones are forgotten.
        """
        if len(self.memory) > MEMORY_WORDS:
            self.older, self.memory = self.memory, {}
        units = [self.units.findall(text) for text in texts]
        new = set().union(*units).difference(self.memory)
        self.memory.update({unit: self.older[unit] for unit in new.intersection(self.older)})
        new.difference_update(self.older)
        short = sorted((unit for unit in new if len(unit) <= LONGEST_REMEMBERED), key=len)
        for i in range(0, len(short), SIDE_BY_SIDE):
            self._remember(short[i:i + SIDE_BY_SIDE])
        known = self.memory
        long = {unit: self._streamed(unit) for unit in new if unit not in known}
        return [np.frombuffer(b"".join([known[unit] if unit in known else long[unit] for unit in own]), np.int32)
                for own in units]

    def forget(self) -> None:
        self.memory, self.older = {}, {}

    def _streamed(self, unit: str) -> bytes:
        return b"".join(np.array(group, np.int32).tobytes() for group in self.stream(unit))

    def _remember(self, units: list[str]) -> None:
        """Search units side by side, by the same rule as ``stream``; those with a character without a piece go there."""
        length = len(units[-1])
        codes, sizes = _codes(units, length), np.array([len(unit) for unit in units])
        best = np.full((len(units), length + 1), -np.inf)
        best[:, 0] = 0
        step, ids = np.zeros(best.shape, np.int64), np.zeros(best.shape, np.int32)
        found = [self._lookup(hashes) for hashes in _hashes(codes, min(self.longest, length))]
        for start in range(length):
            for size, (scores, piece_ids) in enumerate(found[:length - start], 1):
                score = best[:, start] + scores[:, start]
                better = np.flatnonzero(score > best[:, start + size])
                best[better, start + size], step[better, start + size] = score[better], size
                ids[better, start + size] = piece_ids[better, start]
        path = np.zeros((len(units), length), np.int32)
        at, filled, rows = sizes.copy(), np.full(len(units), length), np.arange(len(units))
        while (moving := np.flatnonzero((at > 0) & (step[rows, at] > 0))).size:
            filled[moving] -= 1
            path[moving, filled[moving]] = ids[moving, at[moving]]
            at[moving] -= step[moving, at[moving]]
        spelled = np.isfinite(best[rows, sizes])
        for row, unit in enumerate(units):
            self.memory[unit] = path[row, filled[row]:].tobytes() if spelled[row] else self._streamed(unit)

    def _lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores (minus infinity for what is no piece) and ids."""
        scores, ids = np.full(hashes.shape, -np.inf), np.zeros(hashes.shape, np.int32)
        rows, places = np.nonzero(self.maybe[hashes >> np.uint64(42)])
        wanted = hashes[rows, places]
        found = np.searchsorted(self.hashes, wanted).clip(max=len(self.hashes) - 1)
        same = self.hashes[found] == wanted
        rows, places, found = rows[same], places[same], found[same]
        scores[rows, places], ids[rows, places] = self.hash_scores[found], self.hash_ids[found]
        return scores, ids

    def decode(self, ids: np.ndarray) -> str:
        counts = self.byte_counts[ids]
        shift = self.byte_starts[ids] - (np.cumsum(counts) - counts)
        return self.spelling[np.repeat(shift, counts) + np.arange(counts.sum())].tobytes().decode("utf-8", "surrogatepass")


def _codes(units: list[str], length: int) -> np.ndarray:
    """Code points, one unit a row, filled up with a value that no text has."""
    codes = np.array(units, dtype=f"<U{length}").view(np.uint32).reshape(len(units), length).astype(np.uint64)
    codes[np.arange(length) >= np.array([len(unit) for unit in units])[:, None]] = 0x110000
    return codes


def _hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each size up to ``longest`` the hashes of all runs of that many code points."""
    runs, total = [], np.zeros(codes.shape, np.uint64)
    for size in range(1, longest + 1):
        total = mix(total[:, :codes.shape[1] - size + 1] + codes[:, size - 1:] + np.uint64(1))
        runs.append(total)
    return runs


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode the column text of each document (doc_id, text).

    Returns doc_id, token_ids, n_tokens and round_trip, whether decoding gives back the text. Null and
    empty texts have no ids.
    """
    path = model_path or default_model()

    def encode(batches):
        codec = PieceCodec.load(path)
        for batch in batches:
            first, column = 0, batch.column("text")
            while first < len(column):
                texts, size = [], 0
                while first + len(texts) < len(column) and size < ROWS_CHARS:
                    texts.append(column[first + len(texts)].as_py() or "")
                    size += len(texts[-1])
                ids = codec.encode(texts)
                same = [codec.decode(own) == text for own, text in zip(ids, texts, strict=True)]
                counts = np.array([len(own) for own in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(np.concatenate(ids))),
                     pa.array(counts), pa.array(same)], ["doc_id", "token_ids", "n_tokens", "round_trip"])
                first += len(texts)
        # The worker goes on to other tasks, which shouldn't find its memory full of words.
        codec.forget()

    return (documents.selectExpr("cast(doc_id as long) as doc_id", "text")
            .mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"))
