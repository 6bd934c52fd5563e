"""Allow or block URLs using host and path-prefix rules.

Each URL is expanded into the host-suffix and path-prefix expressions that could match a rule. These are joined to the
rules on the first four bytes of their SHA-256, which keeps even a million rules small enough to broadcast. The few
candidate matches are then verified against the full digest. Everything runs in the JVM.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.columns import or_default
from patronlens.operators.grouping import aggregate
from patronlens.operators.joins import KeyFilter, splittable_join
from patronlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARACTERS = 2048

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_KEY = ["host", "path"]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for :func:`classify_urls` from a small list of (verdict, host, path) tuples."""
    literals = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(literals.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased and any userinfo or port retained. The path ends
    before ``?`` or ``#``. Both are empty for a null URL or one without ``://``. URL length is not limited.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule takes precedence,
    with ties broken by the longer host, then by ``block``. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Rules without a host or verdict are ignored, and rules without a path match every path.

    Null ids and duplicate rows are classified normally, empty input returns no rows, and other columns are ignored.
    """
    url = or_default("url", "")
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    rules = materialize(_normalize_and_hash_rules(rules))
    candidates = KeyFilter(rules.select("short_hash")).restrict(
        _generate_lookup_expressions(parsed_urls, rules)
    )
    matches = candidates.join(rules.select("digest", "ranking"), "digest")
    best_matches = aggregate(matches, _URL_KEY, F.max("ranking").alias("winner"))
    return splittable_join(parsed_urls, best_matches, _URL_KEY, "left").select(
        "page_id",
        *_URL_KEY,
        "winner.rule",
        or_default("winner.verdict", default).alias("verdict")
    )


def _normalize_and_hash_rules(rules: DataFrame) -> DataFrame:
    rule = F.concat("host", "path")
    verdict = F.when(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.length(rule) <= MAX_RULE_CHARACTERS),
        F.col("verdict"),
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("this rule is too long, or neither allows nor blocks: "), rule
            )
        )
    )
    ranking = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )
    valid_df = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    normalized_df = valid_df.select(
        _ascii_lower(F.col("host")).alias("host"),
        or_default("path", "").alias("path"),
        "verdict",
    )
    return _with_digest(
        normalized_df.groupBy(*_URL_KEY).agg(F.max(ranking).alias("ranking")),
        "host",
        "path",
    )


def _generate_lookup_expressions(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into hashed (host suffix, path prefix) lookup keys.

    Only host label counts and path lengths found in the rules are generated, which bounds the fan-out even for URLs
    with thousands of dots or slashes.
    """
    is_directory = F.col("path").endswith("/")
    # The collected sets are bounded: no value exceeds MAX_RULE_CHARACTERS + 1.
    rule_sizes = rules.select(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(is_directory, F.length("path"))),
        F.collect_set(F.when(~is_directory, F.length("path"))),
    ).first()
    label_counts, directory_lengths, other_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )

    def get_path_prefixes(lengths: Column) -> Column:
        return F.transform(lengths, lambda length: F.left("path", length))

    suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    prefixes = F.concat(
        F.filter(
            get_path_prefixes(directory_lengths), lambda prefix: prefix.endswith("/")
        ),
        get_path_prefixes(other_lengths),
    )
    exploded_df = parsed_urls.select(
        *_URL_KEY, F.explode(F.array_distinct(prefixes)).alias("prefix")
    )
    return _with_digest(
        exploded_df.withColumn("suffix", F.explode(F.array_distinct(suffixes))),
        "suffix",
        "prefix",
    )


def _with_digest(rows: DataFrame, host: str, path: str) -> DataFrame:
    # "?" is a safe delimiter because it never appears in a URL's host or path.
    hashed_df = rows.withColumn(
        "digest", F.unhex(F.sha2(F.concat_ws("?", host, path), 256))
    )
    return hashed_df.withColumn(
        "short_hash", F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
