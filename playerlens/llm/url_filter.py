"""URL filter: a list of rules, and a classifier for all that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
WIDTHS = (3, 4, 5)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.text, r.verdict))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def ngrams(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and buckets of the n-grams of all hosts and paths, with their ends marked."""
    rows, buckets = [], []
    for field, texts in ((1, hosts), (2, paths)):
        joined = "".join(f"\x02{t}\x03\x00" for t in texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        row = np.cumsum(codes == 0) - (codes == 0)
        for width in WIDTHS:
            n = max(len(codes) - width + 1, 0)
            value, whole = np.full(n, field * 97 + width, dtype=np.uint64), np.ones(n, dtype=bool)
            for k in range(width):
                value = (value ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
                value ^= value >> np.uint64(29)
                whole &= codes[k:k + n] != 0
            rows.append(row[:n][whole])
            buckets.append((value[whole] % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_chance(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        rows, buckets = ngrams(hosts, paths)
        count = np.maximum(np.bincount(rows, minlength=len(hosts)), 1)
        total = np.bincount(rows, weights=self.weights[buckets], minlength=len(hosts))
        return 1 / (1 + np.exp(-np.clip(total / np.sqrt(count) + self.bias, -30, 30)))


def train(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked", max_rows: int = 20_000,
          steps: int = 400, penalty: float = 1e-4) -> UrlModel:
    """Fit the classifier on at most ``max_rows`` labelled URLs, chosen by hash; both classes weigh the same.

    Rows with a null URL or label are left out. With fewer than two classes
    the model gives every URL the class that it has seen, or allows it.
    """
    rows = (labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull())
            .select(url_host(url_col).alias("host"), url_path(url_col).alias("path"), F.col(label_col).cast("boolean").alias("y"))
            .distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "y").limit(max_rows).toArrow())
    y = np.array(rows["y"].to_pylist(), dtype=float)
    weights = np.zeros(BUCKETS)
    if len(set(y)) < 2:
        return UrlModel(weights, 10.0 if len(y) and y[0] else -10.0)
    row, bucket = ngrams(rows["host"].to_pylist(), rows["path"].to_pylist())
    value = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(y)), 1))[row]
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    bias, ahead, ahead_bias, t = 0.0, weights, 0.0, 1.0
    for _ in range(steps):
        margin = np.bincount(row, weights=ahead[bucket] * value, minlength=len(y)) + ahead_bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
        new = ahead - 2.0 * (np.bincount(bucket, weights=error[row] * value, minlength=BUCKETS) + penalty * ahead)
        new_bias, later = ahead_bias - 2.0 * error.sum(), (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / later * (new - weights), new_bias + (t - 1) / later * (new_bias - bias)
        weights, bias, t = new, new_bias, later
    return UrlModel(weights, float(bias))


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel, url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """All columns of ``pages`` and ``judged``: ``struct<host, path, rule, verdict, block_chance>`` per row.

    The longest fitting rule decides; ``rule`` is null where none fits, and the
    classifier's chance of a block against ``threshold`` decides there. A null
    URL has an empty host and path and is judged like any other. A column named
    ``judged`` is replaced.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(shared.value.block_chance(hosts.to_pylist(), paths.to_pylist()))

    host, path = url_host(url_col), url_path(url_col)
    rule, score = matching_rule(rules, host, path), chance(host, path)
    own = F.when(score >= threshold, "block").otherwise("allow")
    return pages.withColumn("judged", F.struct(
        host.alias("host"), path.alias("path"), rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], own).alias("verdict"), score.alias("block_chance")))
