"""Find and mask personal data: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns find what stands alone. A character tagger, trained on what they find, adds what they
miss: numbers that run into each other, and phone numbers without a plus sign.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import char_tagger
from larder.llm.char_tagger import CharTagger

KINDS = ("email", "ip", "card", "phone")
TRAINING_TEXTS = 1_500
TRAINING_WINDOWS = 3_000
DECODED_AT_ONCE = 1_000
TAGGED_CHARACTERS = 200_000

_EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
Span = tuple[int, int, str]


def luhn_valid(digits: str) -> bool:
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> list[Span]:
    """From each @ with a domain the name is read backwards, which stays linear on texts without spaces."""
    found, free = [], 0
    for match in _AT_DOMAIN.finditer(text):
        free = max(free, text.rfind("@", free, match.start()) + 1)
        start = free + len(text[free:match.start()].rstrip(_EMAIL_NAME))
        if start < match.start():
            found.append((start, match.end(), "email"))
            free = match.end()
    return found


def _valid(kind: str, text: str) -> bool:
    """Whether a whole piece of text can be personal data of a kind."""
    if kind == "email":
        return _emails(text) == [(0, len(text), "email")]
    if kind == "ip":
        return bool(_IP.fullmatch(text)) and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                                                 for part in text.split("."))
    digits = _digits(text)
    if kind == "card":
        return bool(_CARD.fullmatch(text)) and 12 <= len(digits) <= 19 and luhn_valid(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans by strict patterns, leftmost and not overlapping within a kind, by start and then kind."""
    found = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def labelled_windows(texts: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character codes and tags around the spans of ``texts``.

    To teach what patterns miss, half of the windows put a second span, often of the same kind, right behind the first, and some
    phone numbers lose their plus sign.
    """
    random = np.random.default_rng(seed)
    spans = [(text, span) for text in texts for span in pattern_spans(text)]
    by_kind = {kind: [found for found in spans if found[1][2] == kind] for kind in KINDS}
    codes, tags = [], []
    for _ in range(TRAINING_WINDOWS if spans else 0):
        text, (start, end, kind) = spans[random.integers(len(spans))]
        second = by_kind[kind] if random.random() < 0.5 else spans
        other_text, (other_start, other_end, other_kind) = second[random.integers(len(second))]
        before = text[max(0, start - int(random.integers(0, 70))):start]
        parts = [(before, None), (text[start:end], kind)]
        if random.random() < 0.5:
            parts += [(" ", None), (other_text[other_start:other_end], other_kind)]
            text, end = other_text, other_end
        parts.append((text[end:end + char_tagger.WINDOW], None))
        drop_plus = random.random() < 0.4
        parts = [(part[1:] if drop_plus and name == "phone" else part, name) for part, name in parts]
        row = np.concatenate([np.zeros(len(part), np.int64) if name is None else
                              np.where(np.arange(len(part)) == 0, 1, 2) + 2 * KINDS.index(name) for part, name in parts])
        whole = np.concatenate([char_tagger.character_codes("".join(part for part, _ in parts)), np.zeros(char_tagger.WINDOW, np.int64)])
        codes.append(whole[:char_tagger.WINDOW])
        tags.append(np.concatenate([row, np.zeros(char_tagger.WINDOW, np.int64)])[:char_tagger.WINDOW])
    return np.array(codes), np.array(tags)


def train_personal_data_tagger(documents: DataFrame, texts: int = TRAINING_TEXTS) -> CharTagger | None:
    """Train on the surroundings of pattern matches in at most ``texts`` texts, chosen by a hash.

    Without any match there is nothing to learn from, and None is returned.
    """
    near = F.regexp_extract_all("text", F.lit(r"(?s).{0,90}[0-9@].{0,160}"), F.lit(0))
    sample = (documents.where(F.col("text").rlike("[0-9@]"))
              .select(F.slice(near, 1, 8).alias("pieces"), F.xxhash64("text").alias("place")).distinct()
              .orderBy("place").limit(texts).collect())
    codes, tags = labelled_windows([piece for row in sample for piece in row["pieces"]])
    return char_tagger.train_tagger(codes, tags, KINDS) if len(codes) else None


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans by the tagger for each text, read in overlapping windows.

    Every kind of personal data holds a digit or an @, so only windows with one of these are decoded.
    """
    codes, starts = [], []
    for text in texts:
        wanted = np.array([m.start() for m in _CLUE.finditer(text)], np.int64)
        own = char_tagger.character_codes(text) if len(wanted) else np.zeros(0, np.uint8)
        starts.append(char_tagger.window_starts(len(text), wanted))
        codes.append(char_tagger.cut_windows(own, starts[-1]))
    codes = np.concatenate(codes)
    tags = np.concatenate([tagger.decode(codes[i:i + DECODED_AT_ONCE]) for i in range(0, len(codes), DECODED_AT_ONCE)]
                          or [codes])
    parts = np.split(tags, np.cumsum([len(own) for own in starts])[:-1])
    return [char_tagger.join_windows(len(text), own, part, tagger.kinds) if len(own) else []
            for text, own, part in zip(texts, starts, parts, strict=True)]


def _pieces(text: str, span: Span) -> list[Span]:
    start, end, kind = span
    if _valid(kind, text[start:end]):
        return [span]
    return [(start + m.start(), start + m.end(), kind) for m in re.finditer(r"[^ ]+", text[start:end])]


def combined_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """The pattern spans and those tagged spans that are valid and touch none of them.

    Where the tagger took several numbers for one, those between its spaces count.
    """
    taken = sorted((start, end) for start, end, _ in base)
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    added = []
    for start, end, kind in (piece for span in tagged for piece in _pieces(text, span)):
        earlier = bisect_left(starts, end)
        if _valid(kind, text[start:end]) and not (earlier and reach[earlier - 1] > start):
            added.append((start, end, kind))
    return sorted(base + added, key=lambda span: (span[0], KINDS.index(span[2])))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _found(texts: list[str | None], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans and all spans of each text; the tagger gets texts of about TAGGED_CHARACTERS at once."""
    results: list[tuple[list[Span], list[Span]]] = [([], [])] * len(texts)
    rows = [i for i, text in enumerate(texts) if text and _CLUE.search(text)]
    sizes = accumulate(len(texts[i]) for i in rows)
    for _, group in groupby(zip(rows, sizes, strict=True), key=lambda row: row[1] // TAGGED_CHARACTERS):
        own = [i for i, _ in group]
        some = [texts[i] for i in own]
        tagged = tagged_spans(some, tagger) if tagger else [[]] * len(some)
        for i, text, extra in zip(own, some, tagged, strict=True):
            base = pattern_spans(text)
            results[i] = base, combined_spans(text, base, extra)
    return results


def find_personal_data(documents: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """List the personal data of each text (columns doc_id, text).

    Returns doc_id, the number of pattern matches by kind (n_email, n_ip, n_card, n_phone), base_sha256, a
    digest of their list, spans, the list of all spans as kind:start:end in code points, and n_spans. Null and
    empty texts have none.
    """
    def find(batches):
        for batch in batches:
            found = _found(batch.column("text").to_pylist(), tagger)
            counts = [pa.array([sum(span[2] == kind for span in base) for base, _ in found], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([_written(spans) for _, spans in found], pa.string()),
                 pa.array([len(spans) for _, spans in found], pa.int64())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_spans long")


def mask_personal_data(documents: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Replace personal data in the column text by its kind in brackets, such as [EMAIL]; other columns stay."""
    def mask(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, (_, spans) in enumerate(_found(texts, tagger)):
                if spans:
                    texts[i] = _masked(texts[i], spans)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(mask, documents.schema)


def _masked(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
