"""Filters on URLs: rules by host suffix and path prefix, and lists of page addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import lower_ascii

#: Largest number of 64-bit blocks in the Bloom filter (16 MB with their numbers).
#: A longer list makes more false positives, which the exact join removes.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 4
#: Parameters that tell where a visitor came from, not which page is shown.
TRACKING = r"^(utm_[^=]*|gclid|fbclid)(=|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(_after_scheme(url, r"^([^/?#]*)"))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    return F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))


def url_address(url: Column) -> Column:
    """One spelling for all URLs of a page: ``host/path?query``; null for a URL without ``://`` or without a host.

    Scheme, user, a leading ``www.``, the usual ports, closing dots and slashes,
    tracking parameters and the part after ``#`` go; other parameters are sorted.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^.*@", ""), r"\.*(:80|:443|:)?$", "")
    query = F.split(_after_scheme(url, r"^[^?#]*\?([^#]*)"), "&")
    told = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(host != "", F.when(F.size(told) > 0, F.concat(page, F.lit("?"), F.array_join(told, "&"))).otherwise(page))


def _bits(key: Column) -> Column:
    """Four of a block's 64 bits, chosen by the key's hash."""
    places = [F.shiftrightunsigned(F.xxhash64(key), 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)]
    one = F.lit(1).cast("long")
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, place) for place in places])


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(F.xxhash64(key), 24), F.lit(blocks)).cast("int")


def through_bloom(rows: DataFrame, key: str, listed: DataFrame, n_listed: int) -> DataFrame:
    """``rows`` with the column ``_possible``: false only where ``key`` is surely not in ``listed``, which has a column of that name.

    The blocked Bloom filter is broadcast at a bounded size, so the rows stay where they are.
    """
    blocks = min(MAX_BLOCKS, n_listed // KEYS_PER_BLOCK + 1)
    bloom = listed.groupBy(_block(F.col(key), blocks).alias("_block")).agg(F.bit_or(_bits(F.col(key))).alias("_held"))
    probed = rows.withColumn("_block", _block(F.col(key), blocks)).join(F.broadcast(bloom), "_block", "left")
    bits = _bits(F.col(key))
    possible = F.col(key).isNotNull() & F.coalesce(F.col("_held").bitwiseAND(bits) == bits, F.lit(False))
    return probed.withColumn("_possible", possible).drop("_block", "_held")


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each (host, path) that fits one: (host, path, rule, verdict).

    ``rules`` has (host, path, verdict) and may be of any length.  A URL's domain
    suffixes pass the Bloom filter of the rules' hosts.  Those that may be listed
    are cut to the path lengths of their host's rules and joined exactly, so a
    URL has no more keys than its own host and path allow.  The longest rule
    wins, then the one with the longer host, then ``block``.
    """
    listed = rules.where("host is not null and path is not null and verdict is not null").select(
        F.col("host").alias("_suffix"), F.col("path").alias("_prefix"), "verdict")
    n, deepest = listed.agg(F.count(F.lit(1)), F.max(F.size(F.split("_suffix", r"\.")))).first()
    labels = F.split("host", r"\.")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest or 1)))
    suffixes = F.transform(depths, lambda k: F.array_join(F.slice(labels, -k, k), "."))
    keys = through_bloom(urls.select("host", "path", F.explode(suffixes).alias("_suffix")), "_suffix", listed, n)
    lengths = listed.groupBy("_suffix").agg(F.collect_set(F.length("_prefix")).alias("_lengths"))
    cuts = keys.where("_possible").join(lengths, "_suffix").select("host", "path", "_suffix", F.explode("_lengths").alias("_length"))
    cuts = cuts.where(F.length("path") >= F.col("_length")).withColumn("_prefix", F.substring("path", F.lit(1), F.col("_length")))
    hits = cuts.join(listed, ["_suffix", "_prefix"]).withColumn("_key", F.concat("_suffix", "_prefix"))
    best = F.struct(F.length("_key"), F.length("_suffix"), F.col("verdict") == "block")
    return hits.groupBy("host", "path").agg(
        F.max_by("_key", best).alias("rule"), F.max_by("verdict", best).alias("verdict"))


def repeated_addresses(pages: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """(address, spared) for every address that several pages have; ``spared`` is the smallest key among them."""
    found = pages.groupBy(url_address(F.col(url)).alias("address")).agg(F.min(key).alias("spared"), F.max(key).alias("_last"))
    return found.where("address is not null and spared != _last").drop("_last")


def mark_listed(pages: DataFrame, listed: DataFrame, url: str = "url", key: str = "page_id") -> DataFrame:
    """``pages`` with the boolean column ``listed``: its address is in ``listed``, and it isn't the page spared there.

    ``listed`` has (address, spared), in the form of :func:`url_address`, each
    address once; ``spared`` may be null.  Only pages that pass the Bloom filter
    are shuffled to the exact join.
    """
    named = listed.select(F.col("address").alias("_address"), F.col("spared").alias("_spared"), F.lit(True).alias("_hit"))
    probed = through_bloom(pages.drop("listed").withColumn("_address", url_address(F.col(url))), "_address", named, named.count())
    joined = probed.where("_possible").join(named, "_address", "left")
    stays = F.coalesce(F.col("_spared") == F.col(key), F.lit(False))
    marked = joined.withColumn("listed", F.coalesce("_hit", F.lit(False)) & ~stays).drop("_spared", "_hit")
    rest = probed.where("not _possible").withColumn("listed", F.lit(False))
    return marked.unionByName(rest).drop("_address", "_possible")


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
                listed: DataFrame | None = None, key: str = "page_id") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict, and ``listed`` if there is a list.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.  A page that fits no rule has a null rule; its verdict is
    ``block`` if its address is in ``listed`` (see :func:`mark_listed`), else
    ``default``.  A URL that is null, empty or without ``://`` fits no rule and
    is on no list.  Columns of ``pages`` with these names are replaced.
    """
    pages = pages if listed is None else mark_listed(pages, listed, url, key)
    placed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    found = match_url_rules(placed.select("host", "path").distinct(), rules)
    other = F.lit(default) if listed is None else F.when(F.col("listed"), "block").otherwise(default)
    return placed.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", other))
