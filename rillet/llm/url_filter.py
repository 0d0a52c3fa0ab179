"""Allow or block pages by url rules, and by the company their hosts keep.

The longest fitting rule decides. Pages that no rule fits are judged by host:
hosts with allowed pages are trusted and pass trust along their links
(personalised PageRank); hosts with blocked pages are distrusted and pass
distrust back to those that link to them. A host is blocked when its distrust
reaches a threshold and exceeds its trust.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.stored import join_by_size, stored

# (rule, verdict): a host with all its subdomains, then the beginning of the path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
LINK = r"""(?i)href\s*=\s*["']?\s*([^"'\s>]+)"""
DAMPING = 0.7
# What later steps could add to a score is below DAMPING**STEPS, under 0.0002.
STEPS = 24
STORE_EVERY = 4
# A host whose links all lead to wholly blocked hosts has
# DAMPING * (1 - DAMPING) = 0.21, one with two thirds of its own pages blocked 0.2.
DISTRUST = 0.2


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...], verdict: bool) -> Column:
    """The longest rule that fits, or its verdict."""
    found = F.lit(None).cast("string")
    for rule, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(decision if verdict else rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links`` between different hosts."""
    target = F.regexp_replace("link", r"^//", "x://")
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    hosts = links.select(F.col("host").alias("source"), url_host(target).alias("target"))
    known = (F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))
    return hosts.where(known).groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` after spreading the ``seeds`` (same columns) over the links.

    Trust follows the links and distrust runs against them. Either way a link
    weighs its share of all links of the linking host. So a host passes its trust on
    in parts, and is distrusted as far as its own links lead to distrusted hosts,
    however many others link there too.
    """
    total = links.groupBy("source").agg(F.sum("links").alias("total"))
    shares = links.join(total, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))
    ahead = F.struct(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to"), "share")
    back = F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("source").alias("to"), "share")
    edges = stored(shares.select(F.inline(F.array(ahead, back))), "host-links")
    seeds = stored(seeds.unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0"), "host-seeds")
    scores = seeds.withColumnRenamed("seed", "score")
    for step in range(1, STEPS + 1):
        passed = scores.join(edges.withColumnRenamed("from", "host"), ["host", "kind"]).select(
            F.col("to").alias("host"), "kind", (F.col("score") * F.col("share") * DAMPING).alias("score")
        )
        kept = seeds.select("host", "kind", (F.col("seed") * (1 - DAMPING)).alias("score"))
        scores = passed.union(kept).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if step % STORE_EVERY == 0:  # keeps the plan short and the work safe
            scores = stored(scores, "host-scores")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A null
    url, or one without ``://``, has an empty host, fits no rule and is allowed.
    Hosts that neither have a judged page nor links to or from one are allowed.
    """
    url = F.col("url")
    read = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), "html")
    host, path = F.col("host"), F.col("path")
    ruled = read.withColumns({"rule": fitting_rule(host, path, rules, False), "ruled": fitting_rule(host, path, rules, True)})
    share = lambda verdict: F.avg((F.coalesce("ruled", F.lit("")) == verdict).cast("double"))
    seeds = ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = propagate(host_links(read), seeds)
    judged = join_by_size(ruled.drop("html"), scores, "host", "left")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when((distrust >= DISTRUST) & (distrust > trust), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
