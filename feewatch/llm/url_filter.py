"""Block or allow web addresses: hand-written rules first, then a learned score.

The learned part is a logistic regression on hashed character n-grams of host and path, trained on
a small labelled table of addresses.  Hashing and scoring are built-in column expressions, so every
address is judged inside the JVM; only the few training rows reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Addresses that show what to block and what to keep, from many fields.  The unwanted ones are made up.
# Both kinds get the same paths and share their endings, so that only the words in them teach the model.
POOR_HOSTS = """
    casino-royal.com www.online-casino.net m.casinoslots.com win-jackpot.org jackpotcity-bonus.com
    bets-today.com m.sportbets.net www.betting-tips.info freespins.com free-bets.co.uk poker-room.com
    www.pokerstar-bonus.net slot-machines.org luckyslots.info cheap-meds.com diet-pills.net
    www.pills-shop.com buy-viagra.org cialis-online.com weightloss-pills.info no-prescription-drugs.com
    adult-cams.com m.adult-video.net www.xxx-adult.com freeporn.net porn-tube.org sexchat.com
    www.hotsex-videos.com nude-cams.info escorts-city.com sex-dating.net ads-server.com adclick.net
    click-track.org www.banner-ads.com popunder-ads.net spam-links.com link-farm.org m.spam-offers.info
    free-gifts.com free-iphone-winner.com prize-winner.net claim-prize.org cheap-loans.com
    payday-loans.net www.fast-cash-loans.info easy-credit-now.com get-rich-quick.com earn-money-fast.net
    crypto-doubler.com bitcoin-profit-bonus.info cheap-replica-watches.com fake-watches.net
    replica-handbags.org torrent-movies.net free-movie-downloads.com warez-cracks.org keygen-cracked.com
    serial-keys-crack.info essay-writing-cheap.com buy-followers.net cheap-seo-links.com
""".split()
GOOD_HOSTS = """
    www.nytimes.com www.theguardian.com edition.cnn.com www.reuters.com www.lemonde.fr www.spiegel.de
    elpais.com www.washingtonpost.com apnews.com www.aljazeera.com www.nature.com www.science.org
    pubmed.ncbi.nlm.nih.gov www.nasa.gov www.who.int europa.eu www.un.org www.gov.uk www.census.gov
    www.weather.gov www.mit.edu www.stanford.edu www.ox.ac.uk www.ethz.ch www.tum.de www.sorbonne.fr
    docs.python.org developer.mozilla.org stackoverflow.com github.com kernel.org www.debian.org
    www.postgresql.org spark.apache.org www.w3.org de.wiktionary.org fr.wikisource.org commons.wikimedia.org
    archive.org www.loc.gov www.britannica.com www.merriam-webster.com www.oed.com www.imdb.com
    www.goodreads.com www.allrecipes.com www.seriouseats.com cooking-at-home.com garden-notes.org
    www.nationalgeographic.com www.smithsonianmag.com www.metmuseum.org www.louvre.fr www.tate.org.uk
    www.amazon.com www.ebay.co.uk www.ikea.com www.bosch.de www.toyota.com www.siemens.com www.nokia.com
    www.bahn.de www.sncf.com www.lonelyplanet.com www.booking.com www.airfrance.fr maps.openstreetmap.org
    www.fifa.com www.olympics.com www.uefa.com www.chess.com www.strava.com www.mayoclinic.org www.nhs.uk
    www.webmd.com www.redcross.org www.amnesty.org www.greenpeace.org www.worldbank.org www.imf.org
    www.ft.com www.economist.com www.bloomberg.com medium.com blog.wordpress.com www.reddit.com
    www.linkedin.com vimeo.com www.spotify.com soundcloud.com www.ted.com www.khanacademy.org
    www.coursera.org blog.history-notes.com m.tribune.net theatre.org the-river.com brother-and-sister.net
    www.northern-times.com orchestra.org stone-bridge.net answers.com m.threads.com together.org
    mathematics-blog.com weather-station.net village-library.org another-hand.com the-other-thing.net
""".split()
PATHS = ["/", "/en/1204", "/de/77.html", "/fr/310/", "/index.html", "/2021/05/a-day-in-may", "/wiki/Main_Page"]
LABELLED_URLS = [("http://" + host + PATHS[i % len(PATHS)], label)
                 for label, hosts in ((1, POOR_HOSTS), (0, GOOD_HOSTS))
                 for i, host in enumerate(hosts)]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _part_grams(part: Column, mark: str, size: int, buckets: int) -> Column:
    chars = F.split(F.concat(F.lit("^"), part, F.lit("$")), "")
    grams = F.transform(chars, lambda c, i: F.array_join(F.slice(chars, i + 1, size), ""))
    return F.transform(F.filter(grams, lambda g: F.length(g) == size),
                       lambda g: F.pmod(F.xxhash64(F.lit(mark), g), F.lit(buckets)).cast("int"))


def _grams(host: Column, path: Column, sizes: tuple[int, ...], buckets: int) -> Column:
    """Bucket numbers of all character n-grams; host and path n-grams hash apart."""
    plain = F.regexp_replace(path, "[0-9]+", "0")
    return F.concat(*[_part_grams(part, mark, size, buckets)
                      for part, mark in ((host, "host"), (plain, "path")) for size in sizes])


class UrlModel:
    """Weights of a logistic regression over hashed n-grams."""

    def __init__(self, weights: list[float], bias: float, sizes: tuple[int, ...]):
        self.weights, self.bias, self.sizes = weights, bias, sizes

    @classmethod
    def fit(cls, spark: SparkSession, labelled: list[tuple[str, int]] = LABELLED_URLS,
            sizes: tuple[int, ...] = (3, 4), buckets: int = 4096, steps: int = 600,
            rate: float = 5.0, decay: float = 1e-4) -> "UrlModel":
        """Gradient descent on the mean log loss.  ``labelled`` is small: it is held by the driver."""
        host, path = url_parts(F.col("url"))
        rows = (spark.createDataFrame(labelled, "url string, label int")
                .select(_grams(host, path, sizes, buckets).alias("grams"), "label").collect())
        weights, bias = [0.0] * buckets, 0.0
        for _ in range(steps):
            change, bias_change = {}, 0.0
            for grams, label in rows:
                scale = 1 / math.sqrt(max(1, len(grams)))
                score = bias + scale * sum(weights[g] for g in grams)
                error = (label - 1 / (1 + math.exp(-score))) / len(rows)
                bias_change += error
                for g in grams:
                    change[g] = change.get(g, 0.0) + error * scale
            weights = [w * (1 - rate * decay) for w in weights]
            for g, step in change.items():
                weights[g] += rate * step
            bias += rate * bias_change
        return cls(weights, bias, sizes)

    def score(self, host: Column, path: Column) -> Column:
        """Probability that an address should be blocked."""
        grams = _grams(host, path, self.sizes, len(self.weights))
        table = F.expr("array(" + ",".join(f"{w:.6g}D" for w in self.weights) + ")")
        total = F.aggregate(grams, F.lit(0.0), lambda acc, g: acc + F.get(table, g))
        length = F.greatest(F.size(grams), F.lit(1))
        return 1 / (1 + F.exp(-(F.lit(self.bias) + total / F.sqrt(length))))


def rule_in_force(host: Column, path: Column,
                  rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest fitting rule ``(verdict, host, path)``; nulls without one.

    A rule fits its host and all subdomains of it where the path starts with the rule's path.  The
    rules are a hand-written list and become one ordered conditional.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
        text = F.when(fits, rule_host + rule_path).otherwise(text)
        verdict = F.when(fits, action).otherwise(verdict)
    return text, verdict


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], model: UrlModel,
               threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    The rule in force decides; addresses without one are blocked from ``threshold`` on.  Null and
    malformed addresses have an empty host and path and get the score of those.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_in_force(F.col("host"), F.col("path"), rules)
    return (parts.withColumn("score", model.score(F.col("host"), F.col("path")))
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("score") >= threshold, "block")
                               .otherwise("allow")).alias("verdict"), "score"))
