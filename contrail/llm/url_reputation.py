"""Judging pages by URL: explicit rules first, then the reputation of the host.

Reputation comes from pages with a known outcome. A host's share of good pages is shrunk
towards its registered domain's, that towards its suffix's, and that towards the overall
share, each by a beta-binomial prior whose strength is estimated from how much the groups
of that level differ. A page is blocked when even the upper bound of its host's posterior
stays below one half. Hosts without known pages take the nearest level that has some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules (host and path) and their verdicts.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}
#: Common suffixes of two labels.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "org.uk")
#: Standard deviations between the posterior mean and its bound.
BOUND = 1.64
LEVELS = ("suffix", "domain", "host")

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://`` or for null."""
    part = lambda n: F.coalesce(F.regexp_extract(url, _PARTS, n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain and starts the path."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        choice = F.when(fits, rule).otherwise(choice)
    return choice


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), rule)


def with_levels(df: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and ``suffix`` of the column ``host``."""
    last_two = F.substring_index("host", ".", -2)
    suffix = F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1))
    labels = F.size(F.split(suffix, r"\."))
    domain = F.when(labels == 2, F.substring_index("host", ".", -3)).otherwise(last_two)
    return df.withColumns({"domain": domain, "suffix": suffix})


def reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior ``mean`` and ``strength`` (prior and observed pages) for every known name of
    each level. ``outcomes`` has ``host`` and a boolean ``good``."""
    hosts = with_levels(outcomes.where("good is not null").groupBy("host")
                        .agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("k")))
    levels, parent = {}, None
    for level, above in zip(LEVELS, (None, *LEVELS)):
        named = hosts.groupBy(level, *([above] if above else [])).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if above:
            named = named.join(parent.select(above, F.col("mean").alias("prior")), above)
        else:
            total = hosts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("prior"))
            named = named.crossJoin(F.broadcast(total))  # one row
        # Strength by the method of moments: the groups' spread beyond that of pure chance.
        noise = F.col("prior") * (1 - F.col("prior"))
        spread = F.sum(F.col("n") * (F.col("k") / F.col("n") - F.col("prior")) ** 2)
        likeness = F.try_divide(spread - F.sum(noise), F.sum(noise * (F.col("n") - 1)))
        strength = named.agg(F.least(F.greatest(F.coalesce(1 / F.greatest(likeness, F.lit(1e-3)) - 1, F.lit(2.0)),
                                                F.lit(1.0)), F.lit(1000.0)).alias("prior_pages"))
        parent = (named.crossJoin(F.broadcast(strength))  # one row
                  .withColumn("mean", (F.col("k") + F.col("prior_pages") * F.col("prior")) / (F.col("n") + F.col("prior_pages")))
                  .withColumn("strength", F.col("n") + F.col("prior_pages"))
                  .select(level, "mean", "strength"))
        levels[level] = parent
    return levels


def judge(pages: DataFrame, rules: dict[str, str] | None = None, outcomes: DataFrame | None = None,
          url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``good_bound`` to the pages.

    ``outcomes`` (``host``, ``good``) are pages of known quality; by default the pages that a
    rule covers. ``good_bound`` is the upper bound of the share of good pages; where nothing
    is known about a host and its parents it is null and the page is allowed. Null URLs and
    those without ``://`` have an empty host. Columns of these names are replaced.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(url_column)
    own = pages.drop("host", "path", "rule", "verdict", "good_bound").withColumns({"host": host, "path": path})
    own = own.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    if outcomes is None:
        outcomes = own.where("rule is not null").select("host", (_verdict(F.col("rule"), rules) == "allow").alias("good"))
    # One row for each host, so a host of very many pages meets only one row in the join.
    known = with_levels(own.select("host").distinct())
    for level, found in reputation(outcomes).items():
        known = known.join(found.withColumnsRenamed({"mean": f"{level}_mean", "strength": f"{level}_strength"}), level, "left")
    nearest = lambda part: F.coalesce(*(F.col(f"{level}_{part}") for level in reversed(LEVELS)))
    mean, strength = nearest("mean"), nearest("strength")
    bounds = known.select(F.col("host").alias("_host"),
                          F.least(F.lit(1.0), mean + BOUND * F.sqrt(mean * (1 - mean) / (strength + 1))).alias("good_bound"))
    method = F.when(F.col("good_bound") < 0.5, "block").otherwise("allow")
    return (own.join(bounds, F.col("host") == F.col("_host"), "left").drop("_host")
            .withColumn("verdict", F.coalesce(_verdict(F.col("rule"), rules), method)))
