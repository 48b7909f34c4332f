"""Allow or block pages by URL, using built-in Spark functions and no join.

Each URL yields a few candidate keys: host suffixes paired with path prefixes, at the lengths that
occur in the rules. A Bloom filter cascade is built with the rules as its member set and all candidate
keys as its universe. It then gives exact rule matches for each page without shuffling the pages.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.addresses import normalize_host, lower_ascii, url_host, url_path
from civicmill.llm.bloom_cascade import CascadeTooLargeError, build_cascade
from civicmill.llm.corpus import unique_column_name
from civicmill.operators.columns import alias_columns
from civicmill.sources.scratch import store

ALLOW, BLOCK, LISTED = "allow", "block", "listed"

# Hostname keywords that indicate gambling, pornography, drug sales, advertising or spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def build_host_blocklist(
    pages: DataFrame, keywords: Iterable[str] = BLOCKED_WORDS
) -> DataFrame:
    """Return each distinct ``host`` in the corpus that contains a keyword delimited by dots, hyphens or digits."""
    hosts = pages.select(normalize_host(url_host(F.col("url"))).alias("host"))
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    ).distinct()


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame, max_bytes: int = 8 << 20
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule``, ``listed`` flag and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches pages on its
    host or any subdomain whose path starts with the rule's path. The longest rule takes precedence; ties
    go to the longer host, then to the block rule. If no rule matches, a page is blocked when ``listed``:
    its host, without userinfo and port, is a blocklist ``host`` or a subdomain of one.

    A cascade uses about two bytes per entry and is serialized with the tasks. If it would exceed
    ``max_bytes``, the keys are hashed into buckets that fit, with one pass per bucket.

    A null URL, or one without ``://``, gets an empty host and path and is allowed. Entries with no
    host or an unknown verdict are ignored, duplicate entries count once, and a null path is treated
    as empty. Duplicate pages get the same verdict and empty input gives empty output. Other columns
    are preserved unless their names collide with an output column.
    """
    entries = store(_build_filter_entries(rules, blocklist), "entries")
    parsed_df = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    keys_col = unique_column_name(parsed_df, "matches")
    matches = F.col(keys_col)
    matched_df = _filter_matching_keys(
        parsed_df.withColumn(keys_col, _candidate_keys(entries)),
        keys_col,
        entries,
        max_bytes,
    )

    def precedence_key(key: Column) -> Column:
        rule = F.concat(key["host"], key["path"])
        return F.struct(
            *alias_columns(
                length=F.length(rule),
                host=F.length(key["host"]),
                verdict=key["kind"],
                rule=rule,
            )
        )

    best_match = F.array_max(
        F.transform(
            F.filter(matches, lambda key: key["kind"] != LISTED), precedence_key
        )
    )
    is_blocklisted = F.exists(matches, lambda key: key["kind"] == LISTED)
    verdict = F.coalesce(
        best_match["verdict"], F.when(is_blocklisted, BLOCK).otherwise(ALLOW)
    )
    return matched_df.withColumns(
        {"rule": best_match["rule"], "listed": is_blocklisted, "verdict": verdict}
    ).drop(keys_col)


def _lookup_key(kind: Column, host: Column, path: Column) -> Column:
    return F.struct(*alias_columns(kind=kind, host=host, path=path))


def _build_filter_entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    host = lower_ascii(F.col("host"))
    empty_path = F.lit("")
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK))
    rule_keys = valid_rules.select(
        _lookup_key(F.col("verdict"), host, F.coalesce("path", empty_path)).alias("key")
    )
    return rule_keys.union(
        blocklist.select(_lookup_key(F.lit(LISTED), host, empty_path))
    ).filter(F.col("key.host") != "")


def _candidate_keys(entries: DataFrame) -> Column:
    """Build one key per entry shape (kind, label count, path length), so key count doesn't grow with URL or list size."""
    n_labels = F.size(F.split("key.host", r"\."))
    shapes = (
        entries.select("key.kind", n_labels, F.length("key.path")).distinct().collect()
    )

    def build_key(kind: str, n_labels: int, path_length: int) -> Column:
        host = normalize_host(F.col("host")) if kind == LISTED else F.col("host")
        return _lookup_key(
            F.lit(kind),
            F.substring_index(host, ".", -n_labels),
            F.substring("path", 1, path_length),
        )

    return F.array(*(build_key(*shape) for shape in sorted(shapes) or [(LISTED, 1, 0)]))


def _filter_matching_keys(
    pages: DataFrame, keys_col: str, entries: DataFrame, max_bytes: int
) -> DataFrame:
    """Filter each page's ``keys_col`` array to the keys present in ``entries``."""

    def filter_bucket(
        df: DataFrame, is_in_bucket: Callable[[Column], Column]
    ) -> DataFrame:
        universe = df.select(F.explode(keys_col).alias("key"))
        cascade = build_cascade(
            *(
                keys_df.filter(is_in_bucket(F.col("key")))
                for keys_df in (entries, universe)
            ),
            max_bytes
        )
        return df.withColumn(
            keys_col,
            F.filter(keys_col, lambda key: ~is_in_bucket(key) | cascade.contains(key)),
        )

    pending = [(0, 1)]
    while pending:
        bucket, n_buckets = pending.pop()
        try:
            pages = filter_bucket(
                pages, lambda key: F.pmod(F.hash(key), n_buckets) == bucket
            )
        except CascadeTooLargeError:
            if n_buckets >= 1 << 20:
                raise
            pending += [(bucket, 2 * n_buckets), (bucket + n_buckets, 2 * n_buckets)]
        else:
            pages = store(pages, "partly-judged") if pending else pages
    return pages
