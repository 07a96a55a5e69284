"""URL filter: site rules first, then the reputation of the page's host from labelled pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmend.llm.storage import stored
from tabmend.sources.tables import read_table

# Host and path prefix of each rule, as one text, and its verdict.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Endings of two labels below which anyone can register a name; every other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "com.br", "co.in")
# A host is blocked if, with this many standard deviations to spare, over this share of its pages is bad.
DEVIATIONS = 1.645
MAX_BAD_SHARE = 0.5

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; NULL if none does.

    A rule covers its host and all subdomains, for paths that start with its path.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The part of a host that someone registered: one label more than its suffix."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    two = F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), F.lit(2)), ".")
    three = F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(3)), F.lit(3)), ".")
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), three).otherwise(two)


def suffix(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def _strength(level: DataFrame) -> float:
    """Pages that a prior is worth, by the method of moments for the beta-binomial distribution.

    ``level`` has counts ``pages`` and ``bad`` and the share ``prior`` expected from
    the level above. The more the observed shares stray beyond chance, the weaker the prior.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    strayed = F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2) * F.col("pages")
    moments = level.agg(F.sum(strayed - spread), F.sum(spread * (F.col("pages") - 1))).first()
    if not moments[1]:
        return 10.0
    correlation = min(max(moments[0] / moments[1], 1e-4), 0.5)
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Shrink each host's share of bad pages towards its domain, that to its suffix, and that to all pages.

    ``outcomes`` has ``host`` and ``bad`` (boolean), one row per labelled page; rows
    with a NULL are ignored. Returns ``host, pages, bad, share, low``: the posterior
    mean and its lower bound. Pages are counted per host before anything else, so a
    host with a third of all pages costs one row.
    """
    hosts = outcomes.dropna(subset=["host", "bad"]).groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad")
    )
    hosts = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", suffix(F.col("domain")))
    hosts = stored(hosts, "host-outcomes")
    total = hosts.agg(F.sum("pages"), F.sum("bad")).first()
    share = F.lit((total[1] + 1) / (total[0] + 2) if total[0] else 0.5)
    above = None
    for name in ("suffix", "domain", "host"):
        level = hosts.groupBy(*dict.fromkeys((name, "domain" if name == "host" else "suffix"))).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if above is None:
            level = level.withColumn("prior", share)
        else:
            parent, shares = above
            level = level.join(shares.select(parent, F.col("share").alias("prior")), parent)
        weight = _strength(level)
        level = level.withColumn("share", (F.col("bad") + weight * F.col("prior")) / (F.col("pages") + weight))
        above = name, level
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("pages") + weight + 1))
    return level.select("host", "pages", "bad", "share", (F.col("share") - DEVIATIONS * deviation).alias("low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every page of ``pages`` (``page_id, url``) by its url alone.

    ``outcomes`` has ``page_id`` and ``bad`` for the pages that were labelled. A url
    that a rule fits gets the rule's verdict. Any other is blocked only if the lower
    bound of its host's bad share is above ``MAX_BAD_SHARE``; hosts without labelled
    pages, NULL urls and texts without ``://`` are allowed. Repeated pages and labels
    are counted as often as they occur. Other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = parts.where("host <> ''").join(outcomes.select("page_id", "bad"), "page_id").select("host", "bad")
    known = host_reputation(labelled).select("host", "share", "low")
    fits = fitting_rule(F.col("host"), F.col("path"), rules)
    return parts.join(known, "host", "left").select(
        "page_id",
        "host",
        "path",
        fits["rule"].alias("rule"),
        F.coalesce(fits["verdict"], F.when(F.col("low") > MAX_BAD_SHARE, "block").otherwise("allow")).alias("verdict"),
        F.col("share").alias("bad_share"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url.

    Labels are kept per document, and a document has the id of the page it was taken
    from; a page is bad if its document is of low quality or toxic.
    """
    labels = read_table(spark, folder, "labels")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(read_table(spark, folder, "pages"), outcomes)
