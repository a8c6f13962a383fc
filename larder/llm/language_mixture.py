"""Language identification for texts that may mix languages.

Each word gets a likelihood under every language from counts of hashed byte n-grams.
Expectation-maximisation then estimates which share of a text's words each language
has, for the best language, the best two and so on; the set whose likelihood, less a penalty per
language, is highest wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.gram_counts import hashed_counts
from larder.llm.text_arrays import TextSlice, text_slices, word_edges

GRAM_SLOTS = 1 << 16
TRAINING_TEXTS = 4_000
EM_STEPS = 6
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    """log_likelihood[slot, i] is the log probability of an n-gram slot in languages[i]."""

    languages: list[str]
    log_likelihood: np.ndarray


def train_language_model(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn n-gram counts from rows of text and lang; rows with a null in either are left out.

    Each language learns from about ``texts`` different texts at most, chosen by a hash of the text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    different = labelled.select("lang", F.xxhash64("text")).distinct()
    sizes = {row["lang"]: row["count"] for row in different.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((GRAM_SLOTS, 0), np.float32))
    share = F.coalesce(*(F.when(F.col("lang") == name, min(1.0, texts / sizes[name])) for name in languages))
    sample = (labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
              .dropDuplicates(["text", "lang"]))
    number = {name: i for i, name in enumerate(languages)}

    def slots(batch):
        own = np.array([number[name] for name in batch.column("lang").to_pylist()])
        for part in text_slices(batch.column("text")):
            text = np.repeat(np.arange(len(part.starts)), part.ends - part.starts + 1)
            yield own[part.first + text] * GRAM_SLOTS + _gram_slots(part.data)

    counts = hashed_counts(sample, len(languages) * GRAM_SLOTS, slots).reshape(len(languages), GRAM_SLOTS).T + 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _gram_slots(data: np.ndarray) -> np.ndarray:
    """The slot of the three bytes that end at each byte, A-Z lower-cased."""
    codes = _LOWER[data]
    slots = codes * np.uint32(0x9E3779B1)
    slots[1:] += codes[:-1] * np.uint32(0x85EBCA6B)
    slots[2:] += codes[:-2] * np.uint32(0xC2B2AE35)
    return (slots >> np.uint32(16)).astype(np.int64)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, its share of the text's words as score, and all shares as a map, to ``documents``.

    Reads only the text. Null texts and texts without a letter, or any text when the model knows no
    language, get ``und`` and score 0.
    """
    def predict(batches):
        for batch in batches:
            found = [shares for part in text_slices(batch.column("text")) for shares in _language_shares(part, model)]
            best = [max(shares, key=shares.get, default=UNKNOWN) for shares in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()),
                 pa.array([shares.get(name, 0.0) for name, shares in zip(best, found, strict=True)], pa.float64()),
                 pa.array([list(shares.items()) for shares in found], pa.map_(pa.string(), pa.float64()))],
                [*batch.schema.names, *added])

    added = ["lang_pred", "score", "lang_shares"]
    documents = documents.drop(*added)
    types = ", ".join(f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}" for field in documents.schema)
    return documents.mapInArrow(predict, f"{types}, lang_pred string, score double, lang_shares map<string, double>")


def _language_shares(part: TextSlice, model: LanguageModel) -> list[dict[str, float]]:
    begins, ends = word_edges(part.data)
    letters = np.concatenate([[0], np.cumsum(_LETTER[part.data])])
    spelled = letters[ends] > letters[begins]
    begins, ends = begins[spelled], ends[spelled]
    first = np.searchsorted(begins, part.starts)
    counts = np.diff(np.append(first, len(begins)))
    shares: list[dict[str, float]] = [{} for _ in part.starts]
    filled = np.flatnonzero(counts)
    if not len(filled) or not model.languages:
        return shares
    scores = model.log_likelihood[_gram_slots(part.data)]
    edges = np.stack([begins, ends], axis=1).ravel()
    words = np.add.reduceat(scores, edges, axis=0)[::2]
    weights = fit_mixtures(words, first[filled], counts[filled])
    for row, weight in zip(filled, weights, strict=True):
        text = part.data[part.starts[row]:part.ends[row]]
        if _has_letter(text):
            shares[row] = {model.languages[i]: float(weight[i]) for i in np.flatnonzero(weight)}
    return shares


def _has_letter(text: np.ndarray) -> bool:
    """ASCII letters settle it for most texts; the others are decoded."""
    return bool((_LETTER[text] & (text < 128)).any()) or any(map(str.isalpha, text.tobytes().decode("utf-8", "replace")))


def fit_mixtures(words: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Language shares of each text, zero outside its chosen set.

    ``words`` holds log-likelihoods by word and language; text i has ``counts[i]`` words from
    ``first[i]`` on. Equal shares are ranked by the languages' order.
    """
    top = words.max(axis=1, keepdims=True)
    likelihood = np.exp(np.maximum(words - top, -60.0)).astype(np.float64)
    texts = np.repeat(np.arange(len(first)), counts)
    weights = _maximise(likelihood, np.full((len(first), words.shape[1]), 1.0 / words.shape[1]), texts, first, counts)
    order = np.argsort(-weights, axis=1, kind="stable")
    best, best_value = np.zeros_like(weights), np.full(len(first), -np.inf)
    penalty = 2.0 * np.log(counts + 1.0)
    for size in range(1, words.shape[1] + 1):
        # No likelihood exceeds 1, so a text is settled once the penalty alone outweighs its best value.
        open_texts = -size * penalty > best_value
        if not open_texts.any():
            break
        own, own_counts = likelihood[open_texts[texts]], counts[open_texts]
        own_first, own_texts = np.cumsum(own_counts) - own_counts, np.repeat(np.arange(len(own_counts)), own_counts)
        start = np.zeros((len(own_counts), words.shape[1]))
        np.put_along_axis(start, order[open_texts, :size], 1.0 / size, axis=1)
        fitted = _maximise(own, start, own_texts, own_first, own_counts) if size > 1 else start
        value = np.add.reduceat(np.log((own * fitted[own_texts]).sum(axis=1) + 1e-300), own_first) - size * penalty[open_texts]
        better = value > best_value[open_texts]
        rows = np.flatnonzero(open_texts)[better]
        best[rows], best_value[rows] = fitted[better], value[better]
    return best


def _maximise(likelihood, weights, texts, first, counts) -> np.ndarray:
    for _ in range(EM_STEPS):
        shares = likelihood * weights[texts]
        shares /= shares.sum(axis=1, keepdims=True) + 1e-300
        weights = np.add.reduceat(shares, first, axis=0) / counts[:, None]
    return weights
