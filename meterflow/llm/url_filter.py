"""Judge URLs by rules for hosts and paths, as blocklists state them.

Each URL is expanded into the expressions that a rule for it could have: every suffix of
its host with every start of its path that is as long as some rule's. Expressions and rules
meet on a short prefix of their digests; the full digest confirms a hit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
PREFIX_DIGITS = 8


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` and `path` of `url`; both are empty if it is null or has no `://`."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = ALLOW) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row; they replace such columns.

    Rules are (verdict, host, path). One fits its host and all hosts below it, if the path
    starts with its own. Of several the longest (host and path together) decides, then the
    one with the longer host, then a block. Without any, `rule` is null and the verdict is
    the default.
    """
    pages = with_host_and_path(pages.drop("host", "path", "rule", "verdict"))
    spark, rules = pages.sparkSession, list(rules)
    rule = F.concat("rule_host", "rule_path")
    listed = spark.createDataFrame(rules, "verdict string, rule_host string, rule_path string").select(
        "verdict",
        rule.alias("rule"),
        F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256).alias("full"),
        F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == BLOCK).alias("rank"),
    ).withColumn("short", F.left("full", F.lit(PREFIX_DIGITS)))
    lengths = F.array(*[F.lit(n) for n in sorted({len(path) for _, _, path in rules})]).cast("array<int>")
    # Many pages share a host and path: each pair is judged once.
    urls = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.left("path", n))
    expressions = (
        urls.select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(starts).alias("start"))
        .withColumn("digest", F.sha2(F.concat_ws("\n", "suffix", "start"), 256))
        .withColumn("short", F.left("digest", F.lit(PREFIX_DIGITS)))
    )
    found = (
        expressions.join(listed, "short")
        .where("digest = full")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("best"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        *pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
