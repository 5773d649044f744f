"""Validation of proposed feature rules before rollout.

A proposal specifies a feature's minimum version for general availability on a platform and,
optionally, an early-access minimum version and the channels it applies to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    exists,
    explode,
    greatest,
    least,
    lit,
    sort_array,
)

from tallylake.functions.columns import first_matching_condition, or_false, sum_where
from tallylake.functions.versions import is_complete_version, parse_version
from tallylake.sources.tables import literal_table, read_table
from tallylake.traffic.features import EARLY_ACCESS_CHANNELS, with_parsed_version

PROPOSAL_SCHEMA = "feature string, platform string, general string, early string, channels array<string>"

# The rules proposed for the next rollout.
PROPOSED_RULES = (
    ("biometricLogin", "ios", "3.2.0", "3.2.0", EARLY_ACCESS_CHANNELS),
    ("biometricLogin", "android", "3.5.0", "3.4.0", ["internal"]),
    ("inAppPurchase", "ios", "4.0.0", "3.8.0", ["beta"]),
    ("inAppPurchase", "android", "4.0.0", "3.8.0", ["beta"]),
    ("offlineCart", "ios", "5.0.0", "4.7.0", EARLY_ACCESS_CHANNELS),
    ("offlineCart", "android", "4.7.0", "4.10.0", EARLY_ACCESS_CHANNELS),
    ("darkMode", "web", "2.9.0", None, None),
)


def check_proposals(
    proposals: DataFrame,
    request_log: DataFrame,
    channels: Sequence[str] = EARLY_ACCESS_CHANNELS,
) -> DataFrame:
    """Return early-access rule violations for each of ``channels``, with affected call counts.

    A call on the channel is affected if its version is between the rule's two minimums. Calls are
    pre-aggregated by version set before the join to avoid fanning out the log for every rule.
    """
    early_access_rules = with_parsed_version(
        proposals.filter(col("early").isNotNull()), "early"
    )
    violation_type = first_matching_condition(
        {
            "channel_missing": ~or_false(array_contains("channels", col("channel"))),
            "early_above_general": col("early") > col("general"),
        }
    )
    violations = (
        with_parsed_version(early_access_rules.distinct(), "general")
        .withColumn("channel", explode(lit(list(channels))))
        .withColumn("fault", violation_type)
        .dropna(subset="fault")
    )
    call_counts = (
        request_log.filter(
            col("channel").isin(list(channels)) & is_complete_version("app_version")
        )
        .groupBy("platform", "channel", "call_id")
        .agg(sort_array(collect_set(parse_version("app_version"))).alias("versions"))
        .groupBy("platform", "channel", "versions")
        .count()
    )
    low = least("early", "general")
    high = greatest("early", "general")
    is_affected = exists(
        "versions", lambda version: (version >= low) & (version < high)
    )
    return (
        violations.join(call_counts, ["platform", "channel"], "left")
        .groupBy("feature", "platform", "channel", "fault")
        .agg(sum_where(is_affected, "count").alias("calls"))
    )


def feature_rule_check(
    spark: SparkSession, data_dir: str, proposals: DataFrame | None = None
) -> DataFrame:
    """Report proposed early-access rules that omit a channel or start after general availability."""
    proposals = (
        literal_table(spark, PROPOSED_RULES, PROPOSAL_SCHEMA)
        if proposals is None
        else proposals
    )
    return check_proposals(proposals, read_table(spark, data_dir, "request_log"))
