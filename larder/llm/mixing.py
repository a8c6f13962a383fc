"""Mix sources of documents to target weights with Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.joins import counted_ids

BINS = 4_096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """How many words the mix should take from each source.

    ``sizes`` has one row per source: source, source_size. Sources in code point order
    (null last) get the repeating ``weights`` and share ``share`` times all words. No target
    exceeds ``most`` times its source's size; what is cut off goes to the others by weight.
    Sources that are cut first are those with the least room per weight, so one running sum in
    that order finds the common level. Adds target.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    position = F.row_number().over(by_name) - 1
    room = F.col("source_size") * most
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                        (position % len(weights) + 1).cast("int")))
                .withColumn("room", room))
    order = [F.col("room") / F.col("weight"), F.col("source").isNull(), F.col("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    full = F.col("level") >= F.col("room") / F.col("weight")
    common = F.min(F.when(~full, F.struct(order[0].alias("place"), F.col("level")))).over(Window.partitionBy())
    return (weighted.withColumn("level", level).withColumn("common", common["level"])
            .withColumn("target", F.when(full, F.col("room")).otherwise(F.col("common") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 7, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Choose how often each document enters the mix.

    ``documents`` needs doc_id, source and text; the size of a document is its number of
    words. Every document of a source is taken as many whole times as the source's target
    allows. The rest of the target is drawn without replacement: documents are ranked by their
    random odds divided by their inclusion odds and taken from the front until the words
    are reached. The inclusion odds are the wanted share's odds, raised for longer documents.
    The random numbers are hashes of doc_id, or of the text where doc_id is null, so that reruns agree.

    Returns ``columns`` of the documents, size, source_size, target, copies and taken (copies times size), one row per
    input row, rows with equal or null doc_ids included. Null, empty and blank texts have size 0 and are taken as often as whole
    copies go. Null sources are a source of their own. Of rows with equal rank the smaller
    doc_id and then the shorter text come first.
    """
    measured = documents.select(
        F.struct(*columns).alias("row"), "doc_id", "source",
        F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    sized = measured.drop("row").checkpoint()
    rows = sized.withColumn("row", F.struct("doc_id")) if tuple(columns) == ("doc_id",) else measured
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = counted_ids(
        targets.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0))
        .withColumn("whole", F.floor(F.col("ratio") + 1e-9))
        .withColumn("part", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))
        .withColumnRenamed("source", "of"))

    uniform = (F.col("draw").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    odds = F.col("part") / (1 - F.col("part")) * F.log(F.col("size") + 2)
    rank = F.when(F.col("part") > 1e-9, uniform / (1 - uniform) / odds)

    def ranked(sized: DataFrame) -> DataFrame:
        return (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
                .withColumn("rank", rank)
                .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)))

    # Word totals of rank bins tell in which bin a source's target is reached; only the rows of that bin are sorted.
    upto = Window.partitionBy("of").orderBy("bin")
    last = (ranked(sized).where("rank is not null").groupBy("of", "bin")
            .agg(F.sum("size").alias("words"), F.first(F.expr("part * source_size")).alias("wanted"))
            .withColumn("before", F.sum("words").over(upto) - F.col("words"))
            .where("before <= wanted and before + words > wanted")
            .select(F.col("of").alias("last_of"), F.col("bin").alias("last_bin"), F.expr("wanted - before").alias("left")))
    placed = ranked(rows).join(counted_ids(last), F.col("of").eqNullSafe(F.col("last_of")), "left")
    kept = ["row", "size", "source_size", "target", "whole"]
    clear = placed.where("not (bin <=> last_bin) or rank is null").select(
        *kept, F.expr("int(rank is not null and (last_bin is null or bin < last_bin))").alias("drawn"))
    words = F.sum("size").over(Window.partitionBy("of").orderBy("rank", "doc_id", "size")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = (placed.where("bin = last_bin").withColumn("words", words)
            .select(*kept, F.expr("int(words - size / 2 <= left)").alias("drawn")))
    copies = (F.col("whole") + F.col("drawn")).cast("int")
    return (clear.union(edge)
            .select("row.*", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))
