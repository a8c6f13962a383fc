"""Groups of documents whose word shingles nearly coincide.

The overlap of two documents is an entry of the product of the document by
n-gram incidence matrix with its transpose. Only entries that can reach the
wanted similarity matter, so the product is cut down without losing any:

* Documents with equal shingle sets are one row of the matrix.
* N-grams are ordered from rare to common. Two sets of similarity t share one of the
  first ``n - ceil(t * n) + 1`` n-grams of either, so only those columns stay.
* A pair is dropped when its sizes, or its overlap so far plus what remains of the
  shorter document, cannot reach the similarity.

The product runs in two blocks. The first multiplies each n-gram's documents only with the one that has the fewest rarer n-grams,
the likely original of its near copies, which ties most of a group together. The second takes the pairs that are not connected
yet. Where two documents meet at their first common n-gram, all that they can share stands behind it in both; n-grams at which too
little is left are skipped before anything is paired. What stays is checked on the whole
sets, after a look at small min-hash sketches, which a pair of the wanted similarity passes but for a chance
of less than one in a billion.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.gram_counts import hashed_counts
from larder.llm.joins import counted_ids
from larder.llm.text_arrays import mix, shingle_hashes, text_slices, word_hashes

ORDER_BITS = 18
SKETCH_SLOTS = 64
SKETCH_SHARE = 0.4
_SET_TYPE = "doc_id long, n int, set_key long, grams array<long>, sketch array<int>"


def shingle_groups(documents: DataFrame, percent: int = 90, words: int = 3) -> DataFrame:
    """Connect documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs doc_id and text; other columns are ignored. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links, one row per
    input row. A text of fewer than ``words`` words is one shingle; null, empty and blank
    texts have none and are linked with nothing. Rows that share a doc_id count as one
    document; a null doc_id stays alone, with a null component_id. Shingles are compared
    by 64-bit hashes.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    frequency = hashed_counts(documents.select("text"), 1 << ORDER_BITS, lambda batch: _slots(batch, words))
    rare = documents.mapInArrow(_set_reader(words, percent, frequency), _SET_TYPE).checkpoint()
    sets = (rare.where("n > 0 and doc_id is not null").groupBy("set_key", "n")
            .agg(F.min("doc_id").alias("id"), F.min_by("grams", "doc_id").alias("grams"),
                 F.min_by("sketch", "doc_id").alias("sketch")).checkpoint())
    links = _links(documents, sets, percent, words)
    component = connected_components(links)
    named = (sets.select("set_key", "n", "id").join(component, F.col("id") == F.col("node"), "left")
             .select("set_key", "n", F.coalesce("component", "id").alias("component_id")))
    return (rare.select("doc_id", "n", "set_key").join(named, ["set_key", "n"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def drop_near_copies(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Keep one row of each group of texts that ``shingle_groups`` connects: the one with the smallest doc_id.

    Texts are compared, not ids, so rows that share a doc_id or have none are judged by their own text, and of repeated rows one
    stays. A text without words is only a copy of the same text; a null text counts as empty. All columns are kept.
    """
    keyed = documents.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = keyed.groupBy("doc_id", "_text_key").agg(F.count("*").alias("copies")).checkpoint()
    groups = shingle_groups(keyed.select(F.col("_text_key").alias("doc_id"), "text"), percent, words)
    groups = groups.select(F.col("doc_id").alias("_text_key"), "component_id").distinct()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_text_key")
    grouped = rows.join(groups, "_text_key").withColumn("place", place)
    first = grouped.groupBy("component_id").agg(F.min("place").alias("first"))
    judged = (grouped.join(first, "component_id").where("place <> first or copies > 1")
              .select(F.col("doc_id").alias("_id"), F.col("_text_key").alias("_key"), F.expr("place <> first").alias("goes")).checkpoint())
    same = (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    repeated = counted_ids(judged.where("not goes"))
    clear = keyed.join(counted_ids(judged), same, "left_anti")
    return clear.union(keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text_key"])).select(documents.columns)


def _slots(batch: pa.RecordBatch, words: int):
    """Slots of all shingles; those that run over the end of a text only blur the order a little."""
    for part in text_slices(batch.column("text")):
        yield _slot(shingle_hashes(word_hashes(part)[0], words))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - ORDER_BITS)).astype(np.int64)


def _set_reader(words: int, percent: int, frequency: np.ndarray | None):
    """Read each text's shingle set: its size, its key and its rarest n-grams (all, in no order of rarity, without ``frequency``)."""
    def read(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for part in text_slices(batch.column("text")):
                hashes, first = word_hashes(part)
                sizes, keys, kept, sketches = [], [], [], []
                for row in range(len(part.starts)):
                    grams = np.unique(shingle_hashes(hashes[first[row]:first[row + 1]], words))
                    sizes.append(len(grams))
                    keys.append(mix(grams).sum(dtype=np.uint64))
                    sketches.append(_sketch(grams))
                    if frequency is not None and len(grams):
                        count = len(grams) + 1 + (-len(grams) * percent) // 100
                        grams = grams[np.argsort(frequency[_slot(grams)], kind="stable")[:count]]
                    kept.append(grams)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.first, len(sizes)), pa.array(sizes, pa.int32()),
                     pa.array(np.array(keys, np.uint64).view(np.int64)), _lists(kept, np.int64), _lists(sketches, np.int32)],
                    ["doc_id", "n", "set_key", "grams", "sketch"])
    return read


def _lists(arrays: list[np.ndarray], kind: type) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(own) for own in arrays])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays).view(kind)))


def _sketch(grams: np.ndarray) -> np.ndarray:
    """For each slot that has n-grams its number and some bits of the smallest; ``grams`` are sorted."""
    slots, smallest = np.unique(grams % np.uint64(SKETCH_SLOTS), return_index=True)
    return ((slots << np.uint64(20)) + (grams[smallest] >> np.uint64(6)) % np.uint64(1 << 20)).astype(np.uint32)


def _enough_left(a: str, b: str, percent: int) -> str:
    """Whether two documents whose first common n-gram stands at these places can still be similar enough."""
    left = f"least({a}.n - {a}.place, {b}.n - {b}.place)"
    return (f"{left} * {100 + percent} >= ({a}.n + {b}.n) * {percent}"
            f" and least({a}.n, {b}.n) * 100 >= greatest({a}.n, {b}.n) * {percent}")


def _similar_enough(meetings: DataFrame, a: str, b: str, percent: int) -> DataFrame:
    """Pairs a, b whose common n-grams so far, with all that is left behind the last of them, reach the similarity."""
    left = F.expr(f"least({a}.n - {a}.place, {b}.n - {b}.place)")
    return (meetings.groupBy(F.least(f"{a}.id", f"{b}.id").alias("a"), F.greatest(f"{a}.id", f"{b}.id").alias("b"))
            .agg((F.count("*") + F.min(left) - 1).alias("most"), F.max(F.expr(f"{a}.n + {b}.n")).alias("sizes"))
            .where(F.col("most") * (100 + percent) >= F.col("sizes") * percent).select("a", "b"))


def _links(documents: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    sketches = sets.select("id", "sketch")
    entries = sets.select("id", "n", F.posexplode("grams").alias("place", "gram"))
    columns = (entries.groupBy("gram").agg(F.count("*").alias("documents"), F.min(F.struct("place", "id", "n")).alias("pivot"))
               .where("documents > 1").drop("documents"))
    entries = entries.join(columns, "gram").checkpoint()
    first = entries.alias("l").where("l.id <> l.pivot.id").where(_enough_left("l", "l.pivot", percent))
    links = _verified(documents, sketches, _similar_enough(first, "l", "l.pivot", percent), percent, words)

    parts = (entries.join(connected_components(links), F.col("id") == F.col("node"), "left")
             .select("gram", "id", "n", "place", F.coalesce("component", "id").alias("part"),
                     (F.col("id") == F.col("pivot.id")).alias("is_pivot")).checkpoint())
    mixed = (parts.groupBy("gram").agg(F.max(F.when(F.col("is_pivot"), F.col("part"))).alias("main"), F.min("n").alias("least_n"),
                                       F.min("part").alias("one"), F.max("part").alias("other"))
             .where("one < other").select("gram", "main", "least_n"))
    # The smallest partner a document can have here, by its own size and by those of the n-gram's documents.
    partner = F.greatest(F.col("least_n"), F.ceil(F.col("n") * percent / 100))
    open_ = (parts.join(mixed, "gram")
             .where((F.col("n") - F.col("place")) * (100 + percent) >= (F.col("n") + partner) * percent).checkpoint())
    second = (open_.where("part <> main").alias("l").join(open_.alias("r"), "gram")
              .where("l.part <> r.part and (r.part = r.main or l.id < r.id)").where(_enough_left("l", "r", percent)))
    return links.union(_verified(documents, sketches, _similar_enough(second, "l", "r", percent), percent, words))


def _verified(documents: DataFrame, sketches: DataFrame, pairs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    common = F.size(F.array_intersect("sketch_a", "sketch_b"))
    pairs = pairs.checkpoint()
    sketches = sketches.join(counted_ids(_members(pairs)), F.col("id") == F.col("doc_id"), "left_semi")
    pairs = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
             .where(common >= SKETCH_SHARE * F.least(F.size("sketch_a"), F.size("sketch_b")))
             .select("a", "b").checkpoint())
    sets = (documents.join(counted_ids(_members(pairs)), "doc_id", "left_semi")
            .mapInArrow(_set_reader(words, percent, None), _SET_TYPE).select("doc_id", "grams").checkpoint())
    a, b = sets.toDF("a", "grams_a"), sets.toDF("b", "grams_b")
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - overlap
    return (pairs.join(a, "a").join(b, "b").where(overlap * 100 >= union * percent)
            .select("a", "b").checkpoint())


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
