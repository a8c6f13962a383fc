"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Each model backs off from word pairs to words, and from words to counts that both share: in how
many contexts a word occurs in the whole corpus. The discount takes away a rare expression's own counts,
so it weighs nothing unless one kind of text uses it often. All counts are of different contexts, not of
occurrences: copies of one passage count once. A text's score is the difference of its two
log-likelihoods per word, turned into a probability on labelled texts the models did not learn from.

Words and pairs are counted by 64-bit hashes in tables that grow with the corpus, and texts are scored by joining
their words to these tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.joins import counted_ids
from larder.llm.text_arrays import TextSlice, mix, shingle_hashes, text_slices, word_hashes

LEAST_DISCOUNT = 4.0
MOST_DISCOUNT = 120.0
DISCOUNT_SHARE = 0.01
LEAST_PER_WORD = 1.2
MOST_PER_WORD = 3.0
LEARNING_SHARE = 0.8


@dataclass
class ToxicityModel:
    """Log ratios of toxic to ordinary likelihood, and the weights of the final logistic function.

    ``words`` (word, word_ratio) and ``contexts`` (before, backoff_ratio) hold what exceeds the discount in either class, ``pairs``
    (pair, pair_ratio) the whole ratio of such pairs. All other words have the ratio ``unknown``.
    """

    words: DataFrame | None = None
    contexts: DataFrame | None = None
    pairs: DataFrame | None = None
    unknown: float = 0.0
    calibration: np.ndarray | None = None


def _words_and_before(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of the words before them, and text bounds; nothing (0) is before a text's first word."""
    words, first = word_hashes(part)
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
    before[first[:-1][first[:-1] < len(words)]] = 0
    return words, before, first


def _text_key() -> Column:
    return F.when(F.col("text").isNotNull(), F.xxhash64("text"))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    The shared counts come from all ``documents``. Both models learn from equally many different texts, chosen by a hash, so
    that a word that neither knows speaks for neither; the other labelled texts set the final probabilities. Nulls are left
    out. Without labelled texts of both classes every score is 0.
    """
    marks = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int")).distinct()
    labelled = (documents.select("doc_id", "text").where("text is not null").join(counted_ids(marks), "doc_id")
                .select(_text_key().alias("text_key"), "text", "toxic"))
    texts = labelled.select("text_key", "toxic").distinct().checkpoint()
    number = {0: 0, 1: 0} | {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if not min(number.values()):
        return ToxicityModel()
    learning = [LEARNING_SHARE * min(number.values()) / number[toxic] for toxic in (0, 1)]
    learns = F.pmod("text_key", F.lit(10_000)) / 10_000 < F.when(F.col("toxic") == 1, learning[1]).otherwise(learning[0])
    discount = min(max(LEAST_DISCOUNT, DISCOUNT_SHARE * min(number.values())), MOST_DISCOUNT)

    pairs = (labelled.where(learns).mapInArrow(_runs, "toxic int, run long, before long, word long").distinct()
             .groupBy("before", "word").agg(F.sum(1 - F.col("toxic")).alias("n0"), F.sum("toxic").alias("n1")).checkpoint())
    model = _likelihood_ratios(pairs, documents, discount)
    held = (_differences(labelled.where(~learns), model).join(texts, "text_key")
            .select("difference", "words", "toxic").checkpoint())
    if held.select("toxic").distinct().count() == 2:
        model.calibration = fit_logistic(held, 1 / (1 - np.array(learning)))
    return model


def word_contexts(documents: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """After how many different words each word (of the column word of ``words``, else any) occurs in all documents: word, contexts.

    Sketches estimate the numbers to within some percent, so that the pairs of words stay where they are. Both
    classes share them, so an error hardly moves a score.
    """
    places = _word_places(documents)
    if words is not None:
        places = places.join(words, "word", "left_semi")
    return places.groupBy("word").agg(F.approx_count_distinct("before", 0.05).alias("contexts"))


def _word_places(documents: DataFrame) -> DataFrame:
    return documents.select("text").mapInArrow(_contexts, "before long, word long")


def _contexts(batches):
    """Each word once for every different word before it in a slice of text."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            words, before, _ = _words_and_before(part)
            once = np.unique(mix(before * np.uint64(3) + words), return_index=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(x[once].view(np.int64)) for x in (before, words)], ["before", "word"])


def _runs(batches):
    """Each run of three words of a class once per slice of text: a hash of it, and its last two words."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for part in text_slices(batch.column("text")):
            words, before, first = _words_and_before(part)
            own = np.repeat(toxic[part.first:part.first + len(part.starts)], np.diff(first))
            runs = shingle_hashes(np.concatenate([np.zeros(2, np.uint64), words]), 3)[:len(words)]
            once = np.unique(runs + own.astype(np.uint64), return_index=True)[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[once]), *(pa.array(x[once].view(np.int64)) for x in (runs, before, words))],
                ["toxic", "run", "before", "word"])


def _likelihood_ratios(pairs: DataFrame, documents: DataFrame, discount: float) -> ToxicityModel:
    """The models' tables from ``pairs`` (before, word and its counts n0 and n1 by class) and the contexts of words in ``documents``.

    Only words above the discount use their contexts, so only theirs are counted; of all others a sketch gives the number.
    """
    def kept(count: str) -> Column:
        return F.greatest(F.col(count) - discount, F.lit(0.0))

    exceeds = F.greatest("n0", "n1") > discount
    words = pairs.groupBy("word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).checkpoint()
    sums = words.agg(*(F.sum(x) for x in ("n0", "n1")), *(F.sum(kept(x)) for x in ("n0", "n1"))).first()
    total = [max(count or 0, 1) for count in sums[:2]]
    left = [1 - (own or 0.0) / every for own, every in zip(sums[2:], total, strict=True)]
    places = float(_word_places(documents).agg(F.approx_count_distinct(F.xxhash64("before", "word"), 0.01)).first()[0] or 1)
    words = words.where(exceeds)
    words = words.join(word_contexts(documents, counted_ids(words.select("word"))), "word").select(
        "word", *((kept(f"n{c}") / total[c] + left[c] * F.col("contexts") / places).alias(f"word{c}") for c in (0, 1))).checkpoint()

    before = (pairs.groupBy("before").agg(*(F.sum(f"n{c}").alias(f"all{c}") for c in (0, 1)),
                                          *(F.sum(kept(f"n{c}")).alias(f"kept{c}") for c in (0, 1)))
              .where("kept0 > 0 or kept1 > 0")
              .select("before", "all0", "all1", *(F.greatest(1 - F.col(f"kept{c}") / F.greatest(f"all{c}", F.lit(1)), F.lit(1e-3))
                                                  .alias(f"backoff{c}") for c in (0, 1))).checkpoint())
    likelihood = [kept(f"n{c}") / F.greatest(f"all{c}", F.lit(1)) + F.col(f"backoff{c}") * F.col(f"word{c}") for c in (0, 1)]
    return ToxicityModel(
        words=counted_ids(words.select("word", F.log(F.col("word1") / F.col("word0")).alias("word_ratio"))),
        contexts=counted_ids(before.select("before", F.log(F.col("backoff1") / F.col("backoff0")).alias("backoff_ratio"))),
        pairs=counted_ids(pairs.where(exceeds).join(before, "before").join(words, "word")
                          .select(F.xxhash64("before", "word").alias("pair"), F.log(likelihood[1] / likelihood[0]).alias("pair_ratio"))),
        unknown=float(np.log(left[1] / left[0])))


def _text_words(batches):
    """Every word of every text with the word before it, the text's key and its number of words."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        for part in text_slices(batch.column("text")):
            words, before, first = _words_and_before(part)
            counts = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(keys[part.first:part.first + len(counts)], counts)), pa.array(np.repeat(counts, counts)),
                 pa.array(before.view(np.int64)), pa.array(words.view(np.int64))], ["text_key", "words", "before", "word"])


def _differences(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxic less ordinary log-likelihood per word of each different text that has words: text_key, difference, words.

    A word counts by what exceeds LEAST_PER_WORD: where one class has more texts in some language or on some subject, each
    common word there differs a little, which would outweigh a few insults. No word counts for more than MOST_PER_WORD.
    Copies of a text share a key; their mean is that of one copy.
    """
    ratio = F.coalesce("pair_ratio", F.coalesce("backoff_ratio", F.lit(0.0)) + F.coalesce("word_ratio", F.lit(model.unknown)))
    excess = F.least(F.greatest(F.abs("ratio") - LEAST_PER_WORD, F.lit(0.0)), F.lit(MOST_PER_WORD))
    return (texts.select("text_key", "text").where("text is not null")
            .mapInArrow(_text_words, "text_key long, words long, before long, word long")
            .withColumn("pair", F.xxhash64("before", "word"))
            .join(model.pairs, "pair", "left").join(model.contexts, "before", "left").join(model.words, "word", "left")
            .select("text_key", "words", ratio.alias("ratio"))
            .groupBy("text_key").agg(F.avg(F.signum("ratio") * excess).alias("difference"), F.max("words").alias("words")))


def _features(difference: np.ndarray, words: np.ndarray) -> np.ndarray:
    root = np.sqrt(np.maximum(words, 1))
    return np.stack([np.ones(len(words)), difference * 10, difference * root, np.log(words + 1)], axis=1)


def fit_logistic(held: DataFrame, counts: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Newton's method for a logistic regression of toxic on difference and words; a row of class c stands for ``counts[c]`` rows.

    Each step adds up the slope and curvature in Spark.
    """
    size = 4
    weights = np.zeros(size)

    def sums(batches):
        total = np.zeros((size + 1, size))
        for batch in batches:
            difference, words, toxic = (batch.column(name).to_numpy() for name in ("difference", "words", "toxic"))
            features = _features(difference, words)
            chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
            total[0] += features.T @ (counts[toxic] * (toxic - chance))
            total[1:] += (features * (counts[toxic] * chance * (1 - chance))[:, None]).T @ features
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])

    for _ in range(50):
        total = np.sum([row["sums"] for row in held.mapInArrow(sums, "sums array<double>").collect()], axis=0).reshape(-1, size)
        step = np.linalg.solve(total[1:] + penalty * np.eye(size), total[0] - penalty * weights)
        weights = weights + step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5 on), from the text alone.

    Null, empty and blank texts have no words and score 0.
    """
    documents = documents.drop("score", "predicted")
    if model.calibration is None:
        return documents.withColumn("score", F.lit(0.0)).withColumn("predicted", F.lit(0))
    keyed = documents.withColumn("text_key", _text_key())
    constant, per_ten, per_root, per_log = map(float, model.calibration)
    power = (constant + per_ten * 10 * F.col("difference") + per_root * F.col("difference") * F.sqrt("words")
             + per_log * F.log(F.col("words") + 1))
    scores = _differences(keyed, model).select("text_key", (1 / (1 + F.exp(-power))).alias("score"))
    return (keyed.join(counted_ids(scores), "text_key", "left").drop("text_key")
            .withColumn("score", F.coalesce("score", F.lit(0.0))).withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
