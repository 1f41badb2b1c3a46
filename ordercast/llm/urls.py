"""URL filter: host and path rules, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.llm.words import LOWER, U64, chunks, mix, randoms

SLOTS = 1 << 16
NGRAMS = (3, 4, 5)
PASSES = 1000
PENALTY = 1e-5
BYTE_CODES = randoms(256, 5)


class Rule(NamedTuple):
    """Applies to ``host``, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Usual categories of public blocklists, and words that name them.
BLOCKED_WORDS = ("adult", "adware", "bets", "betting", "bingo", "casino", "cracks", "escort", "gambling", "hentai", "jackpot",
                 "keygen", "lottery", "malware", "nude", "payday", "pharma", "phishing", "pills", "poker", "popup", "porn", "replica",
                 "roulette", "sex", "slots", "spam", "spyware", "steroids", "tracker", "viagra", "warez", "webcams", "xxx")
#: Topics of public web directories.
ALLOWED_WORDS = ("agriculture", "animation", "antiques", "architecture", "arts", "astronomy", "automotive", "baseball", "biology",
                 "books", "business", "camping", "chemistry", "climbing", "clothing", "computers", "construction", "cooking",
                 "cycling", "dictionaries", "education", "energy", "environment", "family", "finance", "fitness", "flowers",
                 "football", "games", "gardening", "genealogy", "hardware", "health", "history", "home", "insurance", "internet",
                 "law", "libraries", "literature", "magazines", "maps", "marketing", "mathematics", "medicine", "movies", "museums",
                 "music", "news", "newspapers", "nursing", "nutrition", "outdoors", "pets", "philosophy", "photography", "physics",
                 "programming", "puzzles", "recreation", "reference", "regional", "religion", "school", "science", "shopping",
                 "society", "software", "sports", "television", "tennis", "theatre", "toys", "transportation", "travel", "weather")
#: Words that stand in names of every kind.
NEUTRAL_WORDS = ("best", "central", "club", "direct", "easy", "first", "global", "info", "my", "now", "online", "page", "shop", "site",
                 "the", "top", "web", "world", "your", "zone")
#: Share of unwanted sites that is assumed before anything is known of a name.
USUAL_SHARE = 0.2


def starting_table(blocked: Sequence[str] = BLOCKED_WORDS, allowed: Sequence[str] = ALLOWED_WORDS) -> list[tuple[str, str]]:
    """``(url, verdict)`` rows made from word lists: each word alone, next to another and next to neutral ones."""
    rows = []
    for verdict, words in (("block", blocked), ("allow", allowed)):
        for k, word in enumerate(words):
            other = words[(k + 7) % len(words)]
            before, after = NEUTRAL_WORDS[k % len(NEUTRAL_WORDS)], NEUTRAL_WORDS[(k + 9) % len(NEUTRAL_WORDS)]
            rows += [(f"https://www.{before}-{word}.example.com/", verdict), (f"http://{word}{after}.example.org/en/{k}", verdict)]
            rows += [(f"https://{word}.example.com/en/{100 + k}", verdict),
                     (f"http://www.{word}-{other}.example.net/{k}.html", verdict),
                     (f"https://m.{other}{word}.example.org/de/{k}/", verdict)]
    return rows


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that applies, as a struct of ``name`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.name)):
        applies = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(applies, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_features(urls: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, sizes, slots)`` for chunks of URLs: the distinct hashed n-grams of bytes of each."""
    for first, data, offsets in chunks(urls):
        data, rows = BYTE_CODES[LOWER[data]], len(offsets) - 1
        owner = np.repeat(np.arange(rows), np.diff(offsets))
        keys = [np.zeros(0, U64)]
        for n in NGRAMS:
            if len(data) >= n:
                last = len(data) - n + 1
                total = sum(data[k:k + last] * factor for k, factor in enumerate(randoms(n, n)))
                inside = owner[:last] == owner[n - 1:]
                keys.append(owner[:last][inside].astype(U64) * U64(SLOTS) + mix(total[inside]) % U64(SLOTS))
        keys = np.unique(np.concatenate(keys))
        yield first, np.bincount((keys // U64(SLOTS)).astype(np.int64), minlength=rows), (keys % U64(SLOTS)).astype(np.int64)


def fit_url_model(table: Sequence[tuple[str, str]]) -> np.ndarray:
    """Logistic regression weights per slot, the bias last, from ``(host and path, verdict)`` rows.

    The table is small and held in memory; plain gradient steps reach the optimum.  A table has far
    more unwanted sites than the web, so the bias is then moved to ``USUAL_SHARE``: a name that
    tells nothing is allowed.
    """
    aim = np.array([verdict == "block" for _, verdict in table], float)
    weights = np.zeros(SLOTS + 1)
    if not len(aim):
        return weights
    slots, owner = [], []
    for first, sizes, found in url_features(pa.array([url for url, _ in table])):
        slots.append(found)
        owner.append(first + np.repeat(np.arange(len(sizes)), sizes))
    slots, owner = np.concatenate(slots), np.concatenate(owner)
    scale = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(aim)), 1))
    for _ in range(PASSES):
        margin = scale * np.bincount(owner, weights[slots], len(aim)) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - aim) / len(aim)
        weights[:-1] -= 4 * (np.bincount(slots, (error * scale)[owner], SLOTS) + PENALTY * weights[:-1])
        weights[-1] -= 4 * error.sum()
    share = np.clip(aim.mean(), USUAL_SHARE, 1 - USUAL_SHARE)
    weights[-1] += np.log(USUAL_SHARE / (1 - USUAL_SHARE)) - np.log(share / (1 - share))
    return weights


def _scorer(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sizes, slots in url_features(batch["address"]):
                owner = np.repeat(np.arange(len(sizes)), sizes)
                margin = np.bincount(owner, weights[slots], len(sizes)) / np.sqrt(np.maximum(sizes, 1)) + weights[-1]
                own = batch.slice(first, len(sizes))
                yield pa.record_batch([*own.columns[:-1], pa.array(1 / (1 + np.exp(-margin)))],
                                      [*batch.schema.names[:-1], "block_score"])

    return score


def judge_urls(pages: DataFrame, rules: Sequence[Rule], table: Sequence[tuple[str, str]] | None = None,
               threshold: float = 0.5) -> DataFrame:
    """Allow or block each URL: by the longest fitting rule, else by a model of its characters.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  ``table`` holds labelled
    ``(url, verdict)`` rows and defaults to ``starting_table()``.  Returns a row per page:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``block_score``.

    Null URLs and those without ``://`` have an empty host and path, fit no rule, and get what
    the bias of the model gives: allow, with the default table.  An empty table allows everything.
    """
    weights = fit_url_model([(strip_address(url), verdict) for url, verdict in (starting_table() if table is None else table)])
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = rule_for(F.col("host"), F.col("path"), rules)
    scored = (split.select("page_id", "host", "path", found["name"].alias("rule"), found["verdict"].alias("ruled"),
                           F.concat("host", "path").alias("address"))
              .mapInArrow(_scorer(weights), "page_id long, host string, path string, rule string, ruled string, "
                                            "block_score double"))
    by_model = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "block_score")


def strip_address(url: str) -> str:
    """Host and path of a URL, as the model sees them."""
    rest = url.split("://", 1)[-1]
    return rest.split("?", 1)[0].split("#", 1)[0]
