"""URL filtering by a list of rules, and by association rules mined where the list is silent.

Pages that the list decides serve as labels. FP-growth finds combinations of host and path tokens
that go with one verdict. Combinations with enough support and confidence judge the other pages,
found through an index from each token to the combinations that hold it.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "verdict="


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null and where `://` is missing."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, null where none does.

    A rule is (verdict, host/path). It fits its host and all subdomains if the path starts with its own.
    """
    rule = verdict = None
    for kind, text in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, kind) if verdict is None else verdict.when(fits, kind)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def url_tokens(host: Column, path: Column) -> Column:
    """Labels of the host and segments of the path, digits as 0, each once."""
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x)),
        F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path="), F.regexp_replace(x, "[0-9]+", "0"))),
    )
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: ~x.isin("host=", "path="))))


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations (rule_tokens) with the verdict they go with, confidence and support.

    labelled: tokens and verdict. min_support is a share of its rows.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    own = found.where(F.col("consequent")[0].startswith(VERDICT) & ~F.exists("antecedent", lambda x: x.startswith(VERDICT)))
    return own.select(
        F.array_sort("antecedent").alias("rule_tokens"), F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100).alias("mined"),
        "confidence", "support")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
               min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Adds host, path, rule, verdict and rule_tokens to every page; pages needs a column url.

    The longest listed rule decides. Elsewhere it is the mined combination with the highest
    confidence, then support, then fewest tokens; its tokens stand in rule_tokens. Pages that
    neither covers get the default. Columns of pages with the new names are replaced; all others stay.
    """
    host, path = url_parts(F.col("url"))
    new = {"host", "path", "rule", "verdict", "rule_tokens"}
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in new])
    parts = pages.select(row.alias("page"), host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "verdict": verdict, "tokens": url_tokens(F.col("host"), F.col("path"))})
    mined = mine_rules(parts.where("verdict IS NOT NULL").select("tokens", "verdict"), min_support, min_confidence)

    # Pages of a site share their tokens, so each combination of tokens is judged once.
    kinds = parts.where("verdict IS NULL").select("tokens").distinct()
    index = mined.withColumn("token", F.explode("rule_tokens"))
    held = kinds.withColumn("token", F.explode("tokens")).join(index, "token")
    whole = held.groupBy("tokens", "rule_tokens", "mined", "confidence", "support").count().where(F.col("count") == F.size("rule_tokens"))
    best = whole.groupBy("tokens").agg(F.max(F.struct("confidence", "support", -F.size("rule_tokens"), "mined", "rule_tokens")).alias("best"))
    return parts.join(best, "tokens", "left").select(
        "page.*", "host", "path", "rule", F.coalesce("verdict", "best.mined", F.lit(default)).alias("verdict"),
        F.when(F.col("verdict").isNull(), F.col("best.rule_tokens")).alias("rule_tokens"))
