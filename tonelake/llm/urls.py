"""Classify pages by URL using only native DataFrame operations.

A small set of host and path rules takes precedence. Other pages are blocked if their canonical URL
is on a blocklist of any size. A blocked Bloom filter rules out nearly all pages map-side; only
candidate matches are shuffled into an exact hash join, which removes the false positives.
"""

import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelake.storage.scratch import stage

ALLOW = "allow"
BLOCK = "block"
# A block is one cache line of eight words. Each URL sets one bit per word.
BLOCK_WORDS = 8
# Cap the Bloom filter at 32 MB because it is broadcast.
MAX_BLOCKS = 1 << 19

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid)(=|$)|^$"
_UNRESERVED_ESCAPE = "^(?i)(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path prefix, such as `example.org/docs/`."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lowercasing A-Z; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL, returning null if it has no host.

    Strips the scheme, user info, `www.`, default port, fragment and tracking parameters. Resolves
    dot segments, removes redundant slashes and percent-encoding, and sorts the other parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    segments = F.aggregate(
        F.split(_normalize_percent_encoding(url_path(url)), "/"),
        F.array().cast("array<string>"),
        lambda acc, segment: F.when(segment.isin("", "."), acc)
        .when(segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.array_append(acc, segment)),
    )
    query_params = F.filter(
        F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda p: ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    path = F.array_join(segments, "/")
    query = F.array_join(F.sort_array(query_params), "&")
    canonical = F.concat(host, F.lit("/"), path, F.lit("?"), query)
    return F.when(
        _extract_url_part(url, 1) != "", F.regexp_replace(canonical, r"\?\z", "")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[Rule] = (),
    bits_per_url: int = 16,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict` and `is_listed`.

    The longest matching rule applies, with ties going to block rules. If no rule matches, a page is
    blocked when it appears in the `url` column of `blocklist`. A null URL, or one without `://`,
    has an empty host and path, never matches the blocklist and is allowed. Duplicate pages are
    preserved, the blocklist is deduplicated, and other columns are ignored. A blocklist too large
    for `max_blocks` only sends more pages to the exact join, and an empty one blocks nothing. Empty
    input produces empty output. URLs are never truncated.
    """
    blocked_urls = stage(
        blocklist.select(canonical_url(F.col("url")).alias("canonical")).distinct()
    )
    n_bits = max(1, blocked_urls.count() * bits_per_url)
    n_blocks = min(max_blocks, math.ceil(n_bits / (64 * BLOCK_WORDS)))
    word_aggs = [
        F.bit_or(_bloom_bit_mask(word)).alias(f"word_{word}")
        for word in range(BLOCK_WORDS)
    ]
    bloom_filter = (
        _with_bloom_hashes(blocked_urls.dropna(), n_blocks)
        .groupBy("block")
        .agg(*word_aggs)
    )

    page_urls = pages.select(
        "page_id", "url", canonical_url(F.col("url")).alias("canonical")
    )
    probed = _with_bloom_hashes(page_urls, n_blocks).join(
        F.broadcast(bloom_filter), "block", "left"
    )
    bit_checks = (
        F.col(f"word_{word}").bitwiseAND(_bloom_bit_mask(word)) != 0
        for word in range(BLOCK_WORDS)
    )
    is_candidate = F.coalesce(reduce(and_, bit_checks), F.lit(False))
    negatives = probed.filter(~is_candidate).select(
        "page_id", "url", F.lit(False).alias("is_listed")
    )
    lookup = blocked_urls.withColumn("is_listed", F.lit(True)).hint("shuffle_hash")
    verified = (
        probed.filter(is_candidate)
        .join(lookup, "canonical", "left")
        .fillna(False, "is_listed")
    )
    return _apply_rules(negatives.union(verified.select(*negatives.columns)), rules)


def _apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    host, path = F.col("host"), F.col("path")
    blocklist_verdict = F.when(F.col("is_listed"), BLOCK).otherwise(ALLOW)
    rule_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
        )
    ]
    fallback = F.struct(
        F.lit(None).cast("string").alias("rule"), blocklist_verdict.alias("verdict")
    )
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    classified = parsed.withColumn("judged", F.coalesce(*rule_exprs, fallback))
    return classified.select("page_id", "host", "path", "judged.*", "is_listed")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column, index: Column) -> Column:
        hex_code = F.substring(part, 1, 2)
        suffix = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE),
                F.concat(F.unhex(hex_code).cast("string"), suffix),
            )
            .otherwise(
                F.concat(F.lit("%"), F.translate(hex_code, "abcdef", "ABCDEF"), suffix)
            )
        )

    return F.array_join(F.transform(F.split(text, "%"), normalize_escape), "")


def _with_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    """Add each canonical URL's `block` index and `bits` hash, read as a 6-bit index per word."""
    with_bits = df.withColumn("bits", F.xxhash64("canonical"))
    return with_bits.withColumn("block", F.pmod(F.xxhash64("bits"), F.lit(n_blocks)))


def _bloom_bit_mask(word: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))")
