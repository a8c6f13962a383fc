"""Ingest cleaning: typed parsing of the exports and the load rules.

Order of the order rules matters and follows the shop's ingest job:

1. the sign rule - if any amount in the export is negative, drop negative
   and null amounts; if none is negative, drop nothing;
2. drop lines without a customer id;
3. keep the first line per id in file order (src_file, then src_line); null
   ids form one group.

Because (1) runs before (3), an id whose first line is negative keeps its
next valid line.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.parsing import (is_missing, nullify_missing, parse_decimal_text, parse_integer_text,
                                      parse_timestamp_text)

FILE_ORDER = ("src_file", "src_line")


def typed_order_rows(export: DataFrame) -> DataFrame:
    """Order export lines with the four used columns parsed; no line is dropped.

    A value that is not missing and does not parse aborts the job.
    """
    return export.select(
        F.col("src_file"), F.col("src_line").cast("bigint").alias("src_line"),
        parse_integer_text("id", "order id").alias("order_id"),
        parse_integer_text("customer_id", "customer id").alias("customer_id"),
        parse_decimal_text("total_amount", 18, 2, "total_amount").alias("total_amount"),
        parse_timestamp_text("created_at", "created_at").alias("created_at"))


def load_readable_orders(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The orders table from the readable lines of the export, and every line that is not in it, with its reason.

    A line is unreadable if a value is neither missing nor parses. Such lines are set aside before the rules of
    ``ingest_orders`` look at the others. A repeated line names the loaded line of its order id. Each id has one such line to
    meet, so adaptive execution can split an id with very many lines.
    """
    raw = ("id", "customer_id", "total_amount", "created_at")
    typed = {"order_id": parse_integer_text("id", None), "customer_id": parse_integer_text("customer_id", None),
             "total_amount": parse_decimal_text("total_amount", 18, 2, None), "created_at": parse_timestamp_text("created_at", None)}
    readable = reduce(and_, (is_missing(text) | value.isNotNull() for text, value in zip(raw, typed.values(), strict=True)))
    lines = export.select(
        "src_file", F.col("src_line").cast("bigint").alias("src_line"), F.monotonically_increasing_id().alias("line"),
        F.struct(*raw).alias("raw"), readable.alias("readable"), *(value.alias(name) for name, value in typed.items())).checkpoint()

    passes = sign_rule_predicate(has_negative(lines.where("readable")))
    lines = lines.withColumn("reason", F.when(~F.col("readable"), "unreadable_value").when(~passes, "negative_or_null_amount")
                             .when(F.col("customer_id").isNull(), "missing_customer_id"))
    valid = lines.where("reason is null")
    loaded = keep_first_per_key(valid.select("src_file", "src_line", "line", *typed), "order_id", (*FILE_ORDER, "line")).checkpoint()
    kept = loaded.select(F.col("order_id").alias("kept_id"), F.col("src_file").alias("kept_file"),
                         F.col("src_line").alias("kept_line"), F.col("line").alias("kept"))
    repeated = (valid.join(kept, F.col("order_id").eqNullSafe(F.col("kept_id"))).where("line <> kept")
                .withColumn("reason", F.lit("duplicate_key")))
    left_out = lines.where("reason is not null").unionByName(repeated, allowMissingColumns=True)
    return (loaded.select("order_id", "total_amount", F.to_date("created_at").alias("order_date"), "customer_id"),
            left_out.select("src_file", "src_line", "raw.*", "reason", "kept_file", "kept_line"))


def order_versions(typed: DataFrame) -> DataFrame:
    """Each order's history from typed order lines: consecutive equal lines in file order are one version.

    ``valid_from`` is the export day of a version's first line, ``valid_to`` that of the next version. Lines without an order id
    have no history. The lines of one file are collapsed before those of different files meet, so an order
    that every file repeats brings one row a file.
    """
    values = ["customer_id", "total_amount", "created_at"]

    def runs(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy(*order)
        same = F.lag(F.struct(*values)).over(in_order).eqNullSafe(F.struct(*values))
        numbered = rows.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(in_order))
        first = F.min(F.struct(F.col("src_file").alias("file"), F.col("src_line").alias("line"))).alias("first")
        return (numbered.groupBy(*keys, "version", *values).agg(first, F.sum("lines").alias("lines"))
                .select("order_id", "version", *values, F.col("first.file").alias("src_file"),
                        F.col("first.line").alias("src_line"), "lines"))

    lines = typed.where("order_id is not null").withColumn("lines", F.lit(1))
    per_file = runs(lines, ["order_id", "src_file"], ["src_line"])
    versions = runs(per_file, ["order_id"], ["src_file", "src_line"]).withColumn("valid_from", export_day("src_file"))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("version"))
    return versions.select("order_id", F.col("version").cast("int").alias("version"), *values, "valid_from",
                           following.alias("valid_to"), F.col("lines").cast("long").alias("lines"))


def export_day(src_file: str):
    """The day in the name of an export file, such as ``orders_20240131.csv``; null if there is none."""
    pattern = "orders_([0-9]{4})([0-9]{2})([0-9]{2})"
    return F.concat_ws("-", *(F.regexp_extract(src_file, pattern, part) for part in (1, 2, 3))).try_cast("date")


def typed_customer_rows(export: DataFrame) -> DataFrame:
    """Customer export lines: id parsed, name kept exactly unless it is a missing token."""
    return export.select(
        F.col("src_file"), F.col("src_line").cast("bigint").alias("src_line"),
        parse_integer_text("customer_id", "customer id").alias("customer_id"),
        nullify_missing("name").alias("customer_name"))


def has_negative(df: DataFrame, column: str = "total_amount") -> bool:
    """Whether any value is negative."""
    return bool(df.agg(F.max(F.col(column) < 0)).first()[0])


def sign_rule_predicate(negative_seen: bool, null_amounts: str = "auto", column: str = "total_amount"):
    """Rows the sign rule keeps.

    ``null_amounts="auto"`` reproduces the shop's rule: null amounts go only
    when some amount is negative. ``"keep"`` and ``"drop"`` fix the choice.
    """
    amount = F.col(column)
    if null_amounts == "keep":
        return amount.isNull() | (amount >= 0)
    if null_amounts == "drop" or negative_seen:
        return amount.isNotNull() & (amount >= 0)
    return F.lit(True)


def apply_sign_rule(df: DataFrame, null_amounts: str = "auto", column: str = "total_amount",
                    negative_seen: bool | None = None) -> DataFrame:
    """Drop negative amounts, and null ones too when any negative exists.

    ``negative_seen`` passes an already known answer to "is any amount
    negative?"; otherwise one scan of the amounts finds it.
    """
    if negative_seen is None:
        negative_seen = has_negative(df, column) if null_amounts == "auto" else True
    return df.where(sign_rule_predicate(negative_seen, null_amounts, column))


def drop_missing_customer(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def keep_first_per_key(df: DataFrame, key: str, order=FILE_ORDER) -> DataFrame:
    """The first row per key by ``order``; rows with a null key form one group.

    A group-by taking the minimum of (order columns, other columns): it is
    combined map-side, so a key with a third of all rows shrinks to one row
    per task before the shuffle, unlike a window that would sort them all in
    one task.
    """
    others = [c for c in df.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(key).agg(first).select(
        *[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in df.columns])


def ingest_orders(typed: DataFrame, null_amounts: str = "auto", keep_source: bool = False,
                  negative_seen: bool | None = None) -> DataFrame:
    """The orders table from typed order lines: sign rule, missing customer, first per id, date.

    The lines are written to the checkpoint folder first. They are parsed once for both the sign check and the load, and a
    value that does not parse fails the job here, even on a line that a later rule would drop.
    """
    typed = typed.checkpoint()
    signed = apply_sign_rule(typed, null_amounts, negative_seen=negative_seen)
    first = keep_first_per_key(drop_missing_customer(signed), "order_id")
    cols = [F.col("order_id"), F.col("total_amount"), F.to_date("created_at").alias("order_date"),
            F.col("customer_id")]
    if keep_source:
        cols += [F.col("src_file"), F.col("src_line")]
    return first.select(*cols)


def ingest_customers(typed: DataFrame, keep_source: bool = False) -> DataFrame:
    """The customers table from typed customer lines: drop missing ids, first per id."""
    first = keep_first_per_key(drop_missing_customer(typed), "customer_id")
    cols = ["customer_id", "customer_name"] + (["src_file", "src_line"] if keep_source else [])
    return first.select(*cols)


def cleaning_report(typed_customers: DataFrame, typed_orders: DataFrame,
                    null_amounts: str = "auto") -> DataFrame:
    """Lines per (source, reason): the first rule that drops each line, or 'kept'.

    Of an id's lines that pass the other rules one is kept and the rest are duplicates, so counts per id are all it
    takes. Whether any amount is negative, on which the sign rule depends, comes out of the same counts.
    """
    amount, named = F.col("total_amount"), F.col("customer_id").isNotNull()
    ruled = {"auto": None, "drop": True, "keep": False}[null_amounts]
    drops_nulls = F.expr("sum(negative) > 0") if ruled is None else F.lit(ruled)
    orders = _dropped_lines(typed_orders, "order_id", "orders", drops_nulls, {
        "negative": amount < 0, "null_amount": amount.isNull(), "missing": ~named & (amount >= 0),
        "missing_null": ~named & amount.isNull(), "valid": named & (amount >= 0), "valid_null": named & amount.isNull()})
    nothing = F.lit(False)
    customers = _dropped_lines(typed_customers, "customer_id", "customers", F.lit(True), {
        "negative": nothing, "null_amount": nothing, "missing": ~named, "missing_null": nothing, "valid": named, "valid_null": nothing})
    return customers.unionByName(orders)


def _dropped_lines(typed: DataFrame, key: str, source: str, drops_nulls, rules: dict) -> DataFrame:
    """Lines per reason from one aggregate per id and one over the ids."""
    # Counting the other columns reads them, so that a value that does not parse fails the report.
    others = sum((F.count(name) for name in typed.columns if name not in (key, "src_file", "src_line")), F.lit(0))
    per_id = typed.groupBy(key).agg(*(F.count_if(rule).alias(name) for name, rule in rules.items()), others.alias("read"))
    totals = per_id.agg(
        drops_nulls.alias("drops_nulls"), F.sum("read").alias("read"), *(F.sum(name).alias(name) for name in rules),
        F.count_if(F.col("valid") > 0).alias("ids"), F.count_if(F.expr("valid + valid_null > 0")).alias("ids_null"))
    counts = {"negative_or_null_amount": "negative + if(drops_nulls, null_amount, 0)",
              "missing_customer_id": "missing + if(drops_nulls, 0, missing_null)",
              "duplicate_key": "if(drops_nulls, valid - ids, valid + valid_null - ids_null)",
              "kept": "if(drops_nulls, ids, ids_null)"}
    reasons = F.explode(F.array(*(F.struct(F.lit(reason).alias("reason"), F.expr(lines).cast("long").alias("lines"))
                                  for reason, lines in counts.items())))
    return (totals.where("read is not null").select(reasons.alias("line")).where("line.lines > 0")
            .select(F.lit(source).alias("source"), "line.reason", "line.lines"))


def upsert_by_key(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` plus stored rows whose key is not among them.

    A null key never matches, so null-key rows of both sides are kept. The
    anti join shuffles on the key; ids are near-unique, so there is no skew.
    """
    cols = stored.columns
    keys = updates.where(F.col(key).isNotNull()).select(key).distinct()
    untouched = stored.join(keys, on=key, how="left_anti").select(*cols)
    return updates.select(*cols).unionByName(untouched)
