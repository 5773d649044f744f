"""Feature flag evaluation driven by a rule table instead of hard-coded branches.

A rule enables a feature on a platform from a minimum version, for the listed release channels or
for all of them if the list is null. A client gets a feature if any rule matches. Rules are joined
to the distinct clients rather than to the requests, so the join scales to large rule tables.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    when,
)

from tallylake.functions.versions import (
    is_complete_version,
    parse_version,
    format_version,
)
from tallylake.operators.joins import join_on_keys
from tallylake.sources.files import JSON_LINES, read_files
from tallylake.sources.tables import literal_table, read_table
from tallylake.traffic.load import deduplicate_requests

RULE_SCHEMA = "feature string, platform string, since string, channels array<string>"

CLIENT_COLUMNS = ("platform", "channel", "app_version")
PLATFORMS = ("ios", "android", "web")
CHANNELS = ("production", "beta", "internal")
EARLY_ACCESS_CHANNELS = ["beta", "internal"]

# The minimum app version of each feature.
RULES = (
    ("biometricLogin", "ios", "3.2.0", None),
    ("biometricLogin", "android", "3.5.0", None),
    ("biometricLogin", "android", "3.4.0", EARLY_ACCESS_CHANNELS),
    ("inAppPurchase", "ios", "4.0.0", None),
    ("inAppPurchase", "ios", "3.8.0", EARLY_ACCESS_CHANNELS),
    ("inAppPurchase", "android", "4.0.0", None),
    ("inAppPurchase", "android", "3.8.0", EARLY_ACCESS_CHANNELS),
    ("pushRichMedia", "ios", "3.0.0", None),
    ("pushRichMedia", "android", "4.0.0", None),
    ("darkMode", "ios", "2.9.0", None),
    ("darkMode", "android", "2.9.0", None),
    ("darkMode", "web", "2.9.0", None),
    ("offlineCart", "ios", "5.0.0", None),
    ("offlineCart", "ios", "4.7.0", EARLY_ACCESS_CHANNELS),
    ("offlineCart", "android", "5.0.0", None),
    ("offlineCart", "android", "4.7.0", EARLY_ACCESS_CHANNELS),
)

# The legacy hard-coded logic limited early access to a single channel for these two features.
_LEGACY_EARLY_ACCESS_CHANNELS = {
    "biometricLogin": ["internal"],
    "inAppPurchase": ["beta"],
}
LEGACY_RULES = tuple(
    (
        feature,
        platform,
        min_version,
        channels and _LEGACY_EARLY_ACCESS_CHANNELS.get(feature, channels),
    )
    for feature, platform, min_version, channels in RULES
)


def build_rule_table(spark: SparkSession, rules: Sequence[tuple] = RULES) -> DataFrame:
    return literal_table(spark, rules, RULE_SCHEMA)


def read_rules(spark: SparkSession, location: str) -> DataFrame:
    """Read a rule table from JSON Lines using ``RULE_SCHEMA``. Fail on any malformed record."""
    return read_files(spark, location, RULE_SCHEMA, JSON_LINES, mode="FAILFAST")


def with_parsed_version(rules: DataFrame, column: str) -> DataFrame:
    """Parse the versions in ``column``, raising ``ValueError`` if any is invalid."""
    if invalid_rule := rules.filter(parse_version(column).isNull()).first():
        raise ValueError(
            f"{invalid_rule.feature} has the unreadable version {invalid_rule[column]!r}"
        )
    return rules.withColumn(column, parse_version(column))


def match_clients_to_rules(clients: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each client to every rule that enables a feature for it."""
    in_channel = col("channels").isNull() | array_contains("channels", col("channel"))
    return (
        clients.withColumn("_version", parse_version("app_version"))
        .join(with_parsed_version(rules, "since"), "platform")
        .filter(in_channel & (col("_version") >= col("since")))
        .drop("_version")
    )


def with_feature_flags(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the normalised ``version`` and a flag per feature, all null for an invalid version."""
    matches = match_clients_to_rules(requests.select(*CLIENT_COLUMNS).distinct(), rules)
    client_features = matches.groupBy(*CLIENT_COLUMNS).agg(
        collect_set("feature").alias("_features")
    )
    features = when(col("version").isNotNull(), coalesce("_features", array()))
    flags = {
        _to_snake_case(name): array_contains(features, name)
        for name in _get_feature_names(rules)
    }
    return (
        join_on_keys(requests, client_features, CLIENT_COLUMNS, "left")
        .withColumn("version", format_version(parse_version("app_version")))
        .withColumns(flags)
        .drop("_features")
    )


def evaluate_request_flags(request_log: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate the request log and apply ``with_feature_flags``."""
    return with_feature_flags(
        deduplicate_requests(request_log, *CLIENT_COLUMNS), rules
    ).drop(*CLIENT_COLUMNS)


def compare_rules(
    clients: DataFrame, legacy_rules: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row per distinct client and feature on which the two rule tables disagree."""
    combined_rules = legacy_rules.withColumn("is_legacy", lit(True)).unionByName(
        rules, allowMissingColumns=True
    )
    return (
        match_clients_to_rules(clients, combined_rules)
        .groupBy(*clients.columns, "feature")
        .agg(
            bool_or(col("is_legacy").isNotNull()).alias("legacy_allows"),
            bool_or(col("is_legacy").isNull()).alias("table_allows"),
        )
        .filter(col("legacy_allows") != col("table_allows"))
        .withColumn(
            "feature_differences", count("*").over(Window.partitionBy("feature"))
        )
    )


def get_observed_clients(request_log: DataFrame) -> DataFrame:
    """Count requests for each valid combination of platform, channel and version."""
    is_known_client = col("platform").isin(*PLATFORMS) & col("channel").isin(*CHANNELS)
    requests = deduplicate_requests(
        request_log.filter(is_known_client & is_complete_version("app_version")),
        *CLIENT_COLUMNS,
    )
    return requests.groupBy(*CLIENT_COLUMNS).agg(count("*").alias("requests"))


def compute_version_adoption(request_log: DataFrame) -> DataFrame:
    """Count calls per platform and version, with the share of calls on that version or newer."""
    calls = deduplicate_requests(
        request_log.filter(col("attempt_no") == 1), "platform", "app_version"
    )
    platform_window = Window.partitionBy("platform", col("version").isNull())
    cumulative_calls = F.sum("calls").over(platform_window.orderBy(desc("version")))
    share = when(
        col("version").isNotNull(),
        cumulative_calls / F.sum("calls").over(platform_window),
    )
    return (
        calls.groupBy("platform", parse_version("app_version").alias("version"))
        .agg(count("*").alias("calls"))
        .withColumn("share_at_least", share)
        .withColumn("version", format_version("version"))
    )


def feature_gate(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Evaluate each request's feature flags from its platform, app version and channel."""
    request_log = read_table(spark, data_dir, "request_log")
    return evaluate_request_flags(
        request_log, build_rule_table(spark) if rules is None else rules
    )


def feature_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed clients and features on which the legacy and current rules differ."""
    clients = get_observed_clients(read_table(spark, data_dir, "request_log"))
    return compare_rules(
        clients, build_rule_table(spark, LEGACY_RULES), build_rule_table(spark)
    ).select(
        "feature",
        *CLIENT_COLUMNS,
        "legacy_allows",
        "table_allows",
        "requests",
        "feature_differences",
    )


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each platform's calls made from each app version or newer."""
    return compute_version_adoption(read_table(spark, data_dir, "request_log"))


def _get_feature_names(rules: DataFrame) -> list[str]:
    """Return the feature names in order of first appearance. Each becomes a flag column."""
    indexed_rules = rules.withColumn("row", monotonically_increasing_id())
    first_row_ids = dict(indexed_rules.groupBy("feature").agg(F.min("row")).collect())
    return sorted(first_row_ids, key=first_row_ids.get)


def _to_snake_case(name: str) -> str:
    return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
