"""URL allow and block rules, matched by an equi-join on hash prefixes. Uses built-in functions only.

Each URL is expanded into the expressions a rule could match: every host suffix combined with every path
prefix. Their short hash prefixes are joined to the rules' hash prefixes, which can be broadcast even when
the full rule table is far too large. Only prefix matches are then verified against the full digest.
When a table is too large to broadcast, the prefixes of hot hosts are salted to avoid skew.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillframe.llm.columns import ascii_lower, pack_passthrough, restore, text_or_empty
from tillframe.operators.joins import lookup_join
from tillframe.runtime import Sized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, the best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    runs from there to ``?`` or ``#``. ``rules`` has the columns verdict, host and path, and may be of any
    size. A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule
    wins; ties go to block rules, then to the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``. ``prefix_bytes`` trades prefix table size against false positives, and
    never changes a verdict.

    A null URL, or one without ``://``, has an empty host and path. URLs of any length are expanded only to the
    host depths and path lengths found in the rules. Duplicate pages and pages with a null ``page_id`` each get
    a verdict. A rule with a null path matches every path; one without a host or a valid verdict is ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    url = text_or_empty("url")
    parsed_pages = pack_passthrough(
        pages,
        page=F.xxhash64("page_id"),
        host=ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    hashed_rules = Sized.of(
        _hash_rules(rules)
        .withColumn("prefix", prefix)
        .withColumnRenamed("digest", "rule_digest")
    )
    prefixes = Sized.of(hashed_rules.rows.select("prefix").distinct())

    candidates = lookup_join(
        _hash_url_expressions(parsed_pages, hashed_rules.rows).withColumn(
            "prefix", prefix
        ),
        prefixes,
        "prefix",
    )
    matches = lookup_join(candidates, hashed_rules, "prefix").where(
        F.col("digest") == F.col("rule_digest")
    )
    # Include the page in the grouping key to avoid skew when many pages share a URL.
    best_matches = matches.groupBy("page", "host", "path").agg(
        F.max("precedence").alias("winner")
    )
    return restore(
        parsed_pages.join(best_matches, ["page", "host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _hash_host_path(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of host and path. ``#`` is a safe delimiter because hosts cannot contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256)).alias("digest")


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = text_or_empty("path")
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return rules.where(
        (F.length("host") > 0) & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _hash_host_path(host, path),
        precedence.alias("precedence"),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    )


def _hash_url_expressions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each URL's (host suffix, path prefix) pairs. The longest rule bounds the size of both collected sets."""
    depths, lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            F.collect_set("depth"), F.collect_set("path_length")
        ).first()
    )
    host_suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    path_prefixes = F.transform(lengths, lambda length: F.left("path", length))
    return (
        pages.withColumn("host_suffix", F.explode(F.array_distinct(host_suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(path_prefixes)))
        .select(
            "page",
            "host",
            "path",
            _hash_host_path(F.col("host_suffix"), F.col("path_prefix")),
        )
    )
