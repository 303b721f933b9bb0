"""URL verdicts from allow and block rules and from the links between hosts.

A rule names a host and a path prefix and fits the host's subdomains too; the
longest fitting rule decides a URL. URLs without a rule get the verdict of
their host: trust spreads from hosts that rules mostly allow along links, and
distrust spreads against the links, from hosts that rules mostly block to those
that link to them. Both are personalised PageRanks; a host that is distrusted
more than it is trusted is blocked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.storage import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

LINK_PATTERN = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""

# Steps between two looks at whether the scores still move.
STEPS = 4


def url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty
    when the URL is null or has no ``://``."""
    def part(group: int):
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return pages.withColumn("host", F.translate(part(1), UPPER, UPPER.lower())).withColumn("path", part(2))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Longest rule per distinct ``host`` and ``path`` that any rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Of
    equally long rules a blocking one wins.
    """
    rules = rules.select(
        F.col("host").alias("suffix"), F.col("path").alias("prefix"), F.concat("host", "path").alias("rule"), "verdict"
    )
    deepest = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(deepest, 1)))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    order = F.struct(F.length("rule").alias("size"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    return (
        places.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .join(rules, "suffix")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("host", "path")
        .agg(F.max(order).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Number of links ``n`` from host ``source`` to another host ``target``,
    from whole pages with ``host`` and ``html``."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK_PATTERN), F.lit(1)))
    return (
        pages.where("host <> ''")
        .select(F.col("host").alias("source"), targets.alias("target"))
        .withColumn("target", F.translate("target", UPPER, UPPER.lower()))
        .where("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )


def spread_scores(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of ``trust`` and ``distrust`` per host.

    ``seeds`` has ``host`` and ``kind`` (trust or distrust). Trust follows the
    links, distrust runs against them. Each kind's seeds share a mass of 1.
    Steps go on until no new host is reached and no score grows by more than
    ``tolerance`` of itself, so the number of seeds does not matter.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "n")
    reverse = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"), "n")
    flows = forward.unionByName(reverse)
    totals = flows.groupBy("kind", "giver").agg(F.sum("n").alias("total"))
    flows = stored(flows.join(totals, ["kind", "giver"]).select("kind", "giver", "taker", (F.col("n") / F.col("total")).alias("share")), "host-flows")

    sizes = seeds.groupBy("kind").agg(F.count("*").alias("seeds"))
    base = stored(seeds.join(sizes, "kind").select("kind", "host", ((1 - damping) / F.col("seeds")).alias("score")), "host-seeds")
    scores, moving = base, True
    while moving:
        before = scores.select("kind", "host", F.col("score").alias("old"))
        for _ in range(STEPS):
            given = scores.withColumnRenamed("host", "giver").join(flows, ["kind", "giver"])
            moved = given.select("kind", F.col("taker").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
            scores = base.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        growth = F.col("score") - F.coalesce("old", F.lit(0.0))
        moving = not scores.join(before, ["kind", "host"], "left").where(growth > tolerance * F.col("score")).isEmpty()

    def of(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)

    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and
    ``distrust`` of every row of ``pages``.

    ``rule`` is null where none fits, and the verdict is then the host's.
    Hosts that no score reaches are allowed, as are URLs without a host. A null
    ``html`` has no links. Repeated rows are judged each time; other columns
    than ``page_id``, ``url`` and ``html`` are not read.
    """
    placed = url_parts(pages.select("page_id", "url"))
    fits = stored(fitting_rules(placed, rules), "url-rules")
    judged = stored(
        placed.drop("url").join(fits, ["host", "path"], "left"),
        "url-judged",
    )

    def most(verdict: str):
        return F.count(F.when(F.col("verdict") == verdict, 1)) * 2 > F.count("*")

    kind = F.when(F.col("mostly_allowed"), "trust").when(F.col("mostly_blocked"), "distrust")
    seeds = (
        judged.where("host <> ''")
        .groupBy("host")
        .agg(most("allow").alias("mostly_allowed"), most("block").alias("mostly_blocked"))
        .select("host", kind.alias("kind"))
        .where("kind IS NOT NULL")
    )
    links = host_links(url_parts(pages.select("url", "html")))
    scores = stored(spread_scores(links, seeds), "host-verdicts")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust > trust, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust")
    )
