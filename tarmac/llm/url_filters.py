"""Allow and block rules for URLs, carried along redirects and canonical links.

A rule names a host, with all its subdomains, and the start of a path.  Of the
rules that fit a URL the longest decides.  URLs that no rule fits take the
decision of their aliases: pages that lead to one another by a redirect or a
canonical link form one component, and an explicit allow in it outweighs any
block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.words import ascii_lower

COMPILED_RULES = 1000  # up to this number rules travel inside the plan; more are joined
# Tags with links.  Comments and scripts match first, so that tags in there don't count.
LINK_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|<(?:link|meta|base)\s[^>]*>"
SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty without one."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return ascii_lower(rest)


def path_of(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits; null if none does.

    Of rules with the same text an allow wins.
    """
    ranked = sorted(set(rules), key=lambda r: (-len(r.host + r.path), r.verdict, r.host, r.path))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in ranked], F.lit(None).cast("struct<rule:string,verdict:string>"))


def with_best_rule(df: DataFrame, url: str, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with ``_host``, ``_path`` and the struct ``_rule`` of ``best_rule`` for its column ``url``.

    Long lists are joined: each distinct URL meets the rules of its host and of the
    domains above it.
    """
    df = df.withColumns({"_host": host_of(F.col(url)), "_path": path_of(F.col(url))})
    if len(rules) <= COMPILED_RULES:
        return df.withColumn("_rule", best_rule(F.col("_host"), F.col("_path"), rules))
    table = df.sparkSession.createDataFrame([tuple(r) for r in set(rules)], "verdict string, domain string, start string")
    parts = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    rule = F.concat("domain", "start")
    fitting = (df.select("_host", "_path").distinct().withColumn("domain", F.explode(domains)).join(table, "domain")
               .where(F.col("_path").startswith(F.col("start"))).groupBy("_host", "_path")
               .agg(F.min(F.struct(-F.char_length(rule), "verdict", "domain", "start", rule.alias("rule"))).alias("_best")))
    return df.join(fitting, ["_host", "_path"], "left").withColumn("_rule", F.when(
        F.col("_best").isNotNull(), F.struct("_best.rule", "_best.verdict"))).drop("_best")


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` steps carried out."""
    steps = F.filter(F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/"), lambda x: x != ".")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, x: F.when(
        x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(x))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(walked, "/")).otherwise(path)


def resolve(base: Column, target: Column) -> Column:
    """The URL that a link to ``target`` leads to from the page ``base``.

    Null for targets without a host, such as ``about:blank``, and for relative
    ones if ``base`` has none either.
    """
    site = F.regexp_extract(base, rf"^({SCHEME}//[^/?#]*)", 1)
    own_path = F.regexp_extract(base, rf"^{SCHEME}//[^/?#]*([^?#]*)", 1)
    own_path = F.when(own_path == "", "/").otherwise(own_path)
    path = F.regexp_extract(target, r"^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"^[^?#]*(.*)", 1)
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(F.regexp_extract(own_path, "^(.*/)", 1), path))
    return (F.when(target.rlike(f"^{SCHEME}//"), target)
            .when(target.rlike(f"^{SCHEME}") | (site == ""), F.lit(None))
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, f"^({SCHEME})", 1), target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(base, "^([^#]*)", 1), target))
            .when(path == "", F.concat(site, own_path, rest))
            .otherwise(F.concat(site, _without_dots(whole), rest)))


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute up to its own closing quote, or else to the next space; empty without one."""
    start = rf"(?is)^<[^>]*?\s{name}\s*=\s*"
    return F.trim(F.concat(F.regexp_extract(tag, start + '"([^"]*)"', 1), F.regexp_extract(tag, start + "'([^']*)'", 1),
                           F.regexp_extract(tag, start + "([^\"'\\s>][^\\s>]*)", 1)))


def html_links(pages: DataFrame) -> DataFrame:
    """Edges ``a, b`` from each page's URL to its canonical link and its refresh target.

    Relative targets are resolved against the page's ``<base>``, or else its URL.
    """
    tags = F.regexp_extract_all(F.coalesce(F.col("html"), F.lit("")), F.lit(LINK_TAGS), F.lit(0))
    pages = pages.select("url", F.filter(tags, lambda t: t.rlike("(?i)^<(link|meta|base)")).alias("tags"))

    def first(tag: str, name: str = "", word: str = "") -> Column:
        """The first such tag, whose attribute ``name`` has the word among its words."""
        def fits(t: Column) -> Column:
            named = t.rlike(rf"(?i)^<{tag}\s")
            return named & _attribute(t, name).rlike(rf"(?i)(^|\s){word}(\s|$)") if name else named

        return F.coalesce(F.get(F.filter("tags", fits), 0), F.lit(""))

    base = _attribute(first("base"), "href")
    refresh = F.regexp_extract(_attribute(first("meta", "http-equiv", "refresh"), "content"), r"(?is)\burl\s*=\s*(.*)", 1)
    refresh = F.when(refresh.rlike("^[\"']"), F.regexp_extract(refresh, "(?s)^([\"'])(.*?)(\\1|$)", 2)).otherwise(refresh)
    targets = F.array(_attribute(first("link", "rel", "canonical"), "href"), F.trim(refresh))
    found = (pages.select(F.col("url").alias("a"), base.alias("base"), F.explode(targets).alias("b"))
             .where("a is not null and b <> ''"))
    base, target = (F.replace(F.col(c), F.lit("&amp;"), F.lit("&")) for c in ("base", "b"))
    found = found.select("a", F.coalesce(F.when(base != "", resolve(F.col("a"), base)), "a").alias("base"),
                         target.alias("b"))
    return found.select("a", resolve(F.col("base"), F.col("b")).alias("b")).where("b is not null")


def judge_urls(spark: SparkSession, pages: DataFrame, links: DataFrame, rules: Sequence[Rule],
               default: str = "allow") -> DataFrame:
    """``pages`` (``page_id, url``) with ``host, path, rule, verdict``, one row per row.

    ``links`` has edges ``a, b`` between URLs that stand for the same page; they
    may name URLs outside ``pages``, whose rules count too.  ``rule`` is null
    where the verdict comes from aliases or is the default.  Null URLs, and
    those without ``://``, have an empty host and path and get the default.
    """
    members = connected_components(spark, links)
    decided = (with_best_rule(members, "node", rules).where("_rule is not null")
               .groupBy("component").agg(F.min("_rule.verdict").alias("inherited")))  # allow sorts before block
    inherited = members.join(decided, "component").select(F.col("node").alias("_url"), "inherited")
    named = with_best_rule(pages.select("page_id", "url"), "url", rules)
    return named.join(inherited, F.col("url") == F.col("_url"), "left").select(
        "page_id", "url", F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.col("inherited"), F.lit(default)).alias("verdict"))
