"""URL filtering by host reputation.

Hand-written rules decide first. Every other page is judged by its host:
labelled page outcomes are pooled with beta-binomial priors that shrink a host
towards its registered domain, a domain towards its suffix and a suffix
towards the whole, and a host is blocked when even the lower posterior bound
of its share of bad pages is too high. Everything runs on built-in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import columns_beside
from emporia.operators.joins import hot_keys, salted_left_join
from emporia.session import materialize

#: Strength of a prior, in pages, where the outcomes can't tell it.
WEAKEST, STRONGEST = 1.0, 10_000.0
#: Labels under which a country registers names, by country.
SECOND_LEVELS = {
    "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or", "au": "asn com edu gov id net org",
    "bd": "ac com edu gov net org", "br": "art blog com edu eco gov ind inf jus leg mil net org tv", "cn": "ac com edu gov net org",
    "co": "com edu gov net nom org", "cr": "ac co ed fi go or", "cy": "ac com gov net org", "eg": "com edu gov net org",
    "es": "com edu gob nom org", "fr": "asso com gouv nom prd", "gh": "com edu gov org", "gr": "com edu gov net org",
    "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac co desa go mil my net or sch web",
    "il": "ac co gov k12 muni net org", "in": "ac co edu firm gen gov ind net nic org res", "it": "edu gov",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or sc", "kr": "ac co go hs kg ne or pe re sc",
    "lk": "ac com edu gov net org", "ma": "ac co gov net org", "mx": "com edu gob net org", "my": "com edu gov mil name net org",
    "ng": "com edu gov net org", "np": "com edu gov net org", "nz": "ac co geek gen govt iwi kiwi maori net org school",
    "pe": "com edu gob net nom org", "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov info net org waw",
    "pt": "com edu gov org", "ro": "com info org", "rs": "ac co edu gov in org", "sa": "com edu gov med net org sch",
    "sg": "com edu gov net org per", "th": "ac co go in mi net or", "tr": "av bel biz com dr edu gen gov k12 name net org web",
    "tw": "club com edu gov idv net org", "tz": "ac co go ne or", "ua": "com edu gov in kiev kyiv lviv net odesa org",
    "ug": "ac co go ne or", "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub net org",
    "ve": "co com edu gob net org web", "vn": "ac com edu gov net org", "za": "ac co edu gov law net nom org school web",
    "zm": "ac co com edu gov net org", "zw": "ac co gov org",
}
#: Suffixes of several labels under which anyone may have a site.
SUFFIXES = sorted({f"{x}.{country}" for country, own in SECOND_LEVELS.items() for x in own.split()} | {
    "appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "firebaseapp.com", "fly.dev", "github.io", "gitlab.io",
    "herokuapp.com", "neocities.org", "netlify.app", "onrender.com", "pages.dev", "readthedocs.io", "s3.amazonaws.com",
    "vercel.app", "web.app", "wordpress.com", "workers.dev", "blogspot.co.uk", "blogspot.com.au", "blogspot.com.br"})


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(whole, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(whole, pattern, 2)


def suffix_labels(host: Column) -> Column:
    """How many labels of ``host`` are its public suffix: the longest one listed, else the last label."""
    most = max(s.count(".") for s in SUFFIXES) + 1
    listed = [F.when(F.substring_index(host, ".", -n).isin([s for s in SUFFIXES if s.count(".") == n - 1]), n) for n in range(most, 1, -1)]
    return F.coalesce(*listed, F.lit(1))


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest fitting rule, or null.

    A rule like ``example.com/de/`` fits its host and all subdomains where the
    path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        own, _, start = rule.partition("/")
        fit = ((host == own) | host.endswith("." + own)) & path.startswith("/" + start)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits)


def _shrink(level: DataFrame, parent: DataFrame, up: str) -> DataFrame:
    """Posterior mean of each group's bad share, with its parent's as the prior.

    The prior's strength is the moment estimate of how little groups differ
    from their parents beyond chance.
    """
    joined = level.join(parent.select(up, F.col("mean").alias("prior")), up)
    spread = F.when(F.col("prior").between(1e-9, 1 - 1e-9), F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2)
                    / (F.col("prior") * (1 - F.col("prior"))) * F.col("n"))
    sums = joined.where("n > 0").agg(F.sum(spread).alias("s"), F.count(spread).alias("k"), F.sum("n").alias("n"),
                                     F.sum(F.col("n").cast("double") * F.col("n")).alias("nn")).first()
    strength = STRONGEST
    if sums.k and sums.k > 1:
        room = sums.n - sums.nn / sums.n
        alike = max(0.0, (sums.s - (sums.k - 1)) / room) if room > 0 else 0.0
        strength = min(STRONGEST, max(WEAKEST, (1 - alike) / alike)) if alike > 0 else STRONGEST
    total = F.col("n") + strength
    return joined.withColumn("mean", (F.col("bad") + F.col("prior") * strength) / total).withColumn("weight", total)


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, n, bad, mean, low) for every host of ``pages`` (host, bad).

    ``bad`` is 1 or 0 for labelled pages and null for others. ``mean`` is the
    posterior share of bad pages, ``low`` its bound two deviations below.
    The suffix is the host's public suffix, like ``com`` or ``co.uk``, and the
    registered domain has one label more.
    Without any label every share is one half, and no bound is high.
    """
    def last(more: int) -> Column:
        return F.array_join(F.slice("parts", F.greatest(F.lit(1), F.size("parts") + 1 - more - F.col("labels")), F.size("parts")), ".")

    hosts = materialize(pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                        .withColumn("parts", F.split("host", r"\.")).withColumn("labels", suffix_labels(F.col("host")))
                        .withColumn("domain", last(1)).withColumn("suffix", last(0)).withColumn("top", F.lit(0))
                        .drop("parts", "labels"))
    domains = hosts.groupBy("domain", "suffix", "top").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix", "top").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    whole = suffixes.groupBy("top").agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("mean"))
    suffixes = materialize(_shrink(suffixes, whole, "top"))
    domains = materialize(_shrink(domains, suffixes, "suffix"))
    scored = _shrink(hosts, domains, "domain")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return scored.select("host", "n", "bad", "mean", (F.col("mean") - 2 * deviation).alias("low"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = 0.5) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, verdict and bad_share.

    ``outcomes`` (url, bad) are labelled pages. A rule's verdict stands; other
    pages are blocked if their host's lower bound exceeds ``most_bad``. Pages
    without a host are judged together as one. Null ids and repeated rows are
    judged like any other.
    """
    host, path = url_parts(F.col("url"))
    seen = outcomes.select(url_parts(F.col("url"))[0].alias("host"), F.col("bad").cast("long").alias("bad"))
    unlabelled = pages.select(host.alias("host")).distinct().withColumn("bad", F.lit(None).cast("long"))
    reputation = materialize(host_reputation(seen.unionByName(unlabelled)).select("host", "mean", "low"))
    parted = pages.select(*columns_beside(pages, "host", "path", "rule", "verdict", "bad_share", "mean", "low"),
                          host.alias("host"), path.alias("path"))
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = salted_left_join(parted, reputation, "host", hot_keys(parted, "host"), partitions)
    judged = judged.withColumn("__rule", match_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("low") > most_bad, "block").otherwise("allow")
    return judged.select(*columns_beside(judged, "__rule", "mean", "low"), F.col("__rule.rule").alias("rule"),
                         F.coalesce("__rule.verdict", by_host).alias("verdict"), F.col("mean").alias("bad_share"))
