"""Allow or block pages by rules on host and path.

A URL is expanded into every host suffix combined with every path prefix that a rule could have.  The expansions
meet the rules on the first 32 bits of their SHA-256 digest; the full digests confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_url_rules(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url", default: str = ALLOW) -> DataFrame:
    """`id, host, path, rule, verdict` of every page.

    `rules` has `action` and `rule`: a host, then a path that begins with `/`.  A rule fits its host and all
    subdomains if the page's path begins with the rule's.  The longest rule wins, and block wins over allow for the
    same rule.  Pages that no rule fits have a null rule and the default verdict; so have null URLs.  Repeated
    pages each get their row.
    """
    digest = F.sha2(F.concat("on_host", "on_path"), 256)
    listed = (rules.where("rule like '%/%' and action is not null").groupBy("rule").agg(F.max("action").alias("action"))  # block comes after allow
              .select("rule", "action", F.substring_index("rule", "/", 1).alias("on_host"), F.expr("substr(rule, instr(rule, '/'))").alias("on_path")))
    lengths = sorted(r[0] for r in listed.select(F.length("on_path")).distinct().collect())
    parsed = pages.select(F.col(id).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = listed.select("rule", "action", digest.alias("digest"), F.substring(digest, 1, 8).alias("key"))
    expanded = (parsed.select("host", "path").distinct()
                .withColumn("labels", F.split("host", r"\."))
                .withColumn("on_host", F.explode(F.expr("transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")))
                .withColumn("on_path", F.explode(F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                                                             lambda n: F.substring(F.col("path"), F.lit(1), n))))
                .select("host", "path", digest.alias("page_digest"), F.substring(digest, 1, 8).alias("key")))
    decided = (expanded.join(keyed, "key").where("page_digest = digest").groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "action")).alias("best")).select("host", "path", "best.rule", "best.action"))
    return (parsed.join(decided, ["host", "path"], "left")
            .select(F.col("id").alias(id), "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict")))
