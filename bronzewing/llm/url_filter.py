"""Which web addresses to crawl or keep: rules first, then a small learnt model.

A rule allows or blocks a host with all its subdomains, from some path on; the
longest rule that fits wins. Where none fits, a logistic regression on the hashed
character n-grams of host and path decides. It is trained, in well under a second,
from a small table of labelled addresses, which callers can replace by their own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzewing.llm.tables import table
from bronzewing.llm.words import buffers, mixed, slices

FEATURES = 1 << 15
GRAMS = (3, 4, 5)


class Rule(NamedTuple):
    """A host with its subdomains, the start of the path, and allow or block."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Labelled addresses to learn from, made up for this purpose: hosts and paths to block, and ones to allow.
BLOCKED_EXAMPLES = """
casino-royal.example/slots big-casino.example/win online-casino.example/bonus casinos.example/jackpot
free-bets.example/odds bet-now.example/live sports-bets.example/tips betting.example/free
cheap-pills.example/order pills-online.example/buy cheap-meds.example/pharmacy pharma-pills.example/sale
adult-chat.example/cams adult-video.example/xxx hot-adult.example/free xxx-tube.example/watch
porn-hub.example/videos sex-cams.example/live adults-only.example/x nude-pics.example/gallery
spam-mail.example/offer link-farm.example/links seo-spam.example/backlinks spam-links.example/farm
ads-server.example/click track-ads.example/pixel ad-tracker.example/banner popup-ads.example/track
win-prizes.example/claim free-money.example/now quick-loans.example/apply payday-loans.example/cash
""".split()
ALLOWED_EXAMPLES = """
news.example/world/2023 weather.example/today library.example/books museum.example/exhibitions
university.example/courses/math school.example/calendar science.example/articles/1204 history.example/rome
gardening.example/roses recipes.example/bread cooking.example/soup travel.example/lisbon
docs.example/guide/install blog.example/posts/12 forum.example/threads/881 wiki.example/Main_Page
music.example/albums theatre.example/plays photography.example/lenses architecture.example/bridges
nature.example/birds animals.example/otters rivers.example/maps mountains.example/trails
housing.example/rent health.example/sleep sports.example/results/43 football.example/fixtures
city-council.example/minutes radio.example/shows/morning electronics.example/circuits trains.example/timetable
thornton.example/en/120 hartington.example/de/88 anderson.example/fr/19.html stationers.example/es/7
a.example/1 go.example/index x.example/about my.example/home uk.example/news q.example/answers up.example/status
weathering.example/en/3412 motherland.example/en/56/ reading.example/en/901#top inthened.example/en/77?page=2
""".split()


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ?, # or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(host: Column, path: Column) -> Column:
    """What the model reads: marked parts, so that a host's n-grams differ from a path's."""
    return F.concat(F.lit("^"), host, F.lit("$"), F.translate(F.lower(path), "0123456789", "0000000000"), F.lit("$"))


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The address number and hashed feature of each n-gram."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    in_path = np.cumsum(data == ord("$")) - np.concatenate([[0], np.cumsum(data == ord("$"))])[offsets[:-1]][owner] > 0
    rows, features = [], []
    for n in GRAMS:
        if len(data) < n:
            continue
        code = in_path[: len(data) - n + 1].astype(np.uint64) + np.uint64(2 * n)
        for k in range(n):
            code = code * np.uint64(257) + data[k : len(data) - n + 1 + k]
        same = owner[: len(code)] == owner[n - 1 :]
        rows.append(owner[: len(code)][same])
        features.append((mixed(code[same]) % np.uint64(FEATURES)).astype(np.int64))
    return np.concatenate([np.zeros(0, dtype=np.int64), *rows]), np.concatenate([np.zeros(0, dtype=np.int64), *features])


class UrlModel:
    """Logistic regression on hashed n-grams, each address's scaled to length 1.

    The intercept isn't learnt: an address without known n-grams is most likely a good one.
    """

    def __init__(self, addresses: Sequence[str], blocked: Sequence[int], steps: int = 400, rate: float = 2.0, ridge: float = 1e-4,
                 intercept: float = -1.0):
        self.weights, self.intercept = np.zeros(FEATURES), intercept
        x, y = buffers(pa.array(addresses)), np.array(blocked, dtype=np.float64)
        rows, features = _grams(*x)
        scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=len(y)), 1))
        for _ in range(steps):
            error = self.scores(*x) - y
            self.weights -= rate * (np.bincount(features, (error * scale)[rows], FEATURES) / len(y) * 10 + ridge * self.weights)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each address that it is one to block."""
        rows, features = _grams(data, offsets)
        n = np.bincount(rows, minlength=len(offsets) - 1)
        total = np.bincount(rows, self.weights[features], minlength=len(n)) / np.sqrt(np.maximum(n, 1))
        return 1 / (1 + np.exp(-(total + self.intercept)))


def on_usual_paths(address: str) -> list[str]:
    """A labelled address and its host as part of longer ones, with subdomains and paths that say nothing.

    Most pages have such addresses, so the model must learn which parts of a host matter.
    """
    host = address.partition("/")[0]
    usual = ("{}.com/en/1200", "www.{}.org/de/88.html", "blog.{}.net/fr/4190/", "m.{}.com/es/7", "{}.org/", "m.{}.net/en/365.html")
    return [address, *[form.format(host) for form in usual]]


def default_labels(spark: SparkSession) -> DataFrame:
    """The small table (url, blocked) that the model learns from by default."""
    rows = [(f"https://{x}", label) for examples, label in ((BLOCKED_EXAMPLES, 1), (ALLOWED_EXAMPLES, 0))
            for address in examples for x in on_usual_paths(address)]
    return spark.createDataFrame(rows, "url string, blocked int")


def fit_urls(labelled: DataFrame, most: int = 50_000) -> UrlModel:
    """Learn from a table (url, blocked), of which at most so many rows, by hash, are used."""
    rows = labelled.where("url is not null and blocked is not null").orderBy(F.xxhash64("url"), "url").limit(most)
    rows = rows.select(_address(host_of(F.col("url")), path_of(F.col("url"))).alias("x"), "blocked").collect()
    return UrlModel([r.x for r in rows], [r.blocked for r in rows])


class RuleBook:
    """Rules by host, the longest paths first."""

    def __init__(self, rules: Sequence[Rule]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: -len(r.path)):
            self.by_host.setdefault(rule.host, []).append(rule)

    def find(self, host: str, path: str) -> Rule | None:
        """The rule for the longest host, and then the longest path, that fits."""
        while host:
            for rule in self.by_host.get(host, ()):
                if path.startswith(rule.path):
                    return rule
            host = host.partition(".")[2]
        return None


def judge_urls(urls: DataFrame, rules: Sequence[Rule], model: UrlModel, id_col: str = "page_id", url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row.

    verdict is allow or block: the rule's, else the model's. rule is the host and path of
    the rule, or null. score is the model's probability of block. An address that is
    null or has no :// gets an empty host and path, which no rule fits, and is allowed.
    Repeated rows are judged each; other columns aren't read. The rules are sent to every
    executor: some millions fit.
    """
    context = urls.sparkSession.sparkContext
    book, shared = context.broadcast(RuleBook(rules)), context.broadcast(model)
    kind = urls.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "address"):
                hosts, paths = part["host"].to_pylist(), part["path"].to_pylist()
                found = [book.value.find(h, p) for h, p in zip(hosts, paths, strict=True)]
                score = shared.value.scores(*buffers(part["address"]))
                own = ["block" if s >= threshold and h else "allow" for s, h in zip(score, hosts, strict=True)]
                yield pa.record_batch(
                    {
                        "page_id": part["page_id"],
                        "host": part["host"],
                        "path": part["path"],
                        "rule": pa.array([r and r.host + r.path for r in found], pa.string()),
                        "verdict": pa.array([r.verdict if r else x for r, x in zip(found, own, strict=True)], pa.string()),
                        "score": pa.array(score),
                    }
                )

    url = F.col(url_col).cast("string")
    source = urls.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    source = source.withColumn("address", _address(F.col("host"), F.col("path")))
    return source.mapInArrow(read, f"page_id {kind}, host string, path string, rule string, verdict string, score double")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its address."""
    return judge_urls(table(spark, data_dir, "pages"), RULES, fit_urls(default_labels(spark)))
