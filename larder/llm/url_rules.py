"""Judge web addresses by a rule list, and by association rules mined from what the list covers."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VERDICT = "verdict="


@dataclass(frozen=True)
class MinedRule:
    """Addresses with all these tokens get the verdict; ``confidence`` is how often that held."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or a parent domain of it, and whose path begins the address's."""
    found = [F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), rule)
             for rule in sorted(rules, key=lambda rule: (-len(rule), rule)) for name, _, start in [rule.partition("/")]]
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Different tokens of an address: its host's labels, and its path's parts with digits written as 0."""
    labels = F.transform(F.split(host, r"\."), lambda label: F.concat(F.lit("host:"), label))
    parts = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("path:"), F.regexp_replace(part, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda token: ~token.isin("host:", "path:")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8) -> list[MinedRule]:
    """Find token combinations that tell the verdict, from rows of tokens and verdict, with FP-growth.

    Rows with a null verdict count against every rule that fits them, so that a list which only names bad
    addresses of a domain does not condemn the whole domain.
    A rule stays if no rule with fewer of its tokens is as confident. The support bounds how many token
    combinations there can be, whatever the number of rows.
    """
    baskets = labelled.select(
        F.concat("tokens", F.array_compact(F.array(F.concat(F.lit(_VERDICT), "verdict")))).alias("items")).where("size(items) > 0")
    if baskets.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rows = (model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT))
            .select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence", "support").collect())
    kept: dict[frozenset[str], MinedRule] = {}
    for row in sorted(rows, key=lambda row: (len(row["antecedent"]), sorted(row["antecedent"]))):
        rule = MinedRule(frozenset(row["antecedent"]), row["verdict"].removeprefix(_VERDICT), row["confidence"], row["support"])
        if not any(other.tokens < rule.tokens and other.confidence >= rule.confidence for other in kept.values()):
            kept[rule.tokens] = rule
    return list(kept.values())


def match_rules(addresses: DataFrame, rules: list[MinedRule], default: str = ALLOW) -> DataFrame:
    """Add mined_verdict to rows with tokens: that of the most confident rule that fits, then the longest, then block.

    An inverted index leads from each token to the rules that start with it, so an address meets only rules it
    shares a token with. Without a fitting rule the verdict is ``default``.
    """
    index: dict[str, list[MinedRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens)].append(rule)

    def judge(tokens: list[str]) -> str:
        own = set(tokens)
        fitting = [rule for token in own for rule in index.get(token, ()) if rule.tokens <= own]
        best = max(fitting, key=lambda r: (r.confidence, len(r.tokens), r.verdict), default=None)
        return best.verdict if best else default

    def match(batches):
        for batch in batches:
            verdicts = [judge(tokens or []) for tokens in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(verdicts, pa.string())],
                                             [*batch.schema.names, "mined_verdict"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in addresses.schema)
    return addresses.mapInArrow(match, f"{schema}, mined_verdict string")


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Judge every page's url (columns page_id, url): page_id, host, path, rule, verdict.

    A listed rule decides where one fits. Its verdicts are also the labels from which rules for the other
    addresses are mined. Null urls and those without :// have an empty host and path.
    """
    rules = RULES if rules is None else rules
    host, path = F.col("host"), F.col("path")
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("rule", listed_rule(host, path, rules)).withColumn("tokens", url_tokens(host, path)))
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, said) for rule, said in rules.items()), F.lit(None).cast("string"))
    judged = judged.withColumn("verdict", verdict)
    mined = mine_rules(judged.select("tokens", "verdict"))
    return (match_rules(judged, mined)
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined_verdict").alias("verdict")))
