"""URL rules whose block decisions reach every alias of a blocked page.

Redirects (``meta refresh``) and canonical links join addresses into groups of aliases, found as
connected components. An address with a rule of its own keeps that verdict. Any other address is
allowed if an alias is explicitly allowed, else blocked if an alias is blocked, else allowed.

Addresses with different queries are different pages, but rules look at host and path only. In the same
way, the verdict of an address without a query holds for its queries that no link names.
"""

from __future__ import annotations

import html as html_lib
import re
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfmark.llm.common import connected_components, table

# Host, start of the path, verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"
BASE = r"(?is)<base\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
# Query parameters that tell where a visitor came from, not which page is meant.
TRACKING = r"(?i)^(utm_[^=]*|gclid|gbraid|wbraid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid)(=|$)"
ENTITY = re.compile(r"&#?\w+;")


@F.pandas_udf(StringType())
def resolved(url: pd.Series, base: pd.Series, target: pd.Series) -> pd.Series:
    """Full addresses of link targets, as seen from the page ``url`` with the ``base`` element's address."""
    def one(url: str, base: str, target: str) -> str | None:
        base, target = (ENTITY.sub(lambda m: html_lib.unescape(m[0]), x or "") for x in (base, target))
        try:
            return urljoin(urljoin(url, base), target)
        except ValueError:  # not an address, such as http://[
            return None
    return pd.Series([one(*x) for x in zip(url, base, target)], dtype=object)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def node_of(url: Column) -> Column:
    """Host, path and query without tracking parameters."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING)), "&")
    return F.concat(host_of(url), path_of(url), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as (rule, verdict), or NULL. A rule fits its host and subdomains."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url, html).

    A NULL url, or one without ``://``, has an empty host and path and is allowed. Repeated rows
    are judged each. Relative link targets start from the page's address or its ``base`` element.
    """
    rows = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                        node_of(F.col("url")).alias("node"), "html")
    target = F.explode(F.concat(F.regexp_extract_all("html", F.lit(CANONICAL), 1),
                                F.regexp_extract_all("html", F.lit(REFRESH), 1)))
    links = (rows.where("host <> ''")
             .select("url", F.col("node").alias("src"), F.regexp_extract("html", BASE, 1).alias("base"),
                     target.alias("to"))
             .select("src", resolved("url", "base", "to").alias("to"))
             .where(host_of(F.col("to")) != "")
             .select("src", node_of(F.col("to")).alias("dst")))
    groups = connected_components(links)
    cut = F.regexp_extract("node", r"^[^/?]*", 0), F.regexp_extract("node", r"^[^/?]*([^?]*)", 1)
    known = groups.withColumn("own", matched_rule(*cut, rules)["verdict"])
    verdicts = known.groupBy("component").agg(
        F.when(F.max(F.col("own") == "allow"), "allow").when(F.max(F.col("own") == "block"), "block")
        .alias("shared"))
    alias = groups.join(verdicts, "component").select("node", F.coalesce("shared", F.lit("allow")).alias("shared"))
    plain = alias.where(~F.col("node").contains("?")).toDF("plain", "plain_shared")
    judged = rows.drop("url", "html").withColumn("found", matched_rule(F.col("host"), F.col("path"), rules))
    return (judged.join(alias, "node", "left").join(plain, F.concat("host", "path") == F.col("plain"), "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "shared", "plain_shared", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every crawled page's address."""
    return judge_urls(table(spark, data_dir, "pages"))
