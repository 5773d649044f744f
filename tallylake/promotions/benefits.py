"""Budget consumption per benefit, computed from payments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, lit, to_date, trunc

from tallylake.functions.clock import in_time_range
from tallylake.functions.columns import or_false, or_zero, sum_where
from tallylake.operators.joins import broadcast_if_small
from tallylake.operators.picks import first_per_key
from tallylake.operators.running import with_window_columns, total
from tallylake.plans.scans import execute_and_count, get_scan_metrics
from tallylake.session import truncate_lineage, run_concurrently, create_work_folder
from tallylake.sources import schemas, store
from tallylake.sources.files import read_files, replace_files
from tallylake.sources.tables import literal_table, read_table, table_path

PERIOD_START = datetime(2026, 6, 1)
PERIOD_END = datetime(2026, 7, 1)

_BENEFIT_DAY_KEY = ["benefit_id", "paid_on"]


def exclude_refunded(payments: DataFrame) -> DataFrame:
    """Filter out refunded payments, which do not count against a budget."""
    return payments.filter(col("refunded") == 0)


def compute_consumption(benefits: DataFrame, payments: DataFrame) -> DataFrame:
    """Return every benefit with its ``consumed`` amount, aggregating payments before the join."""
    totals = (
        exclude_refunded(payments)
        .groupBy("benefit_id")
        .agg(F.sum("discount").alias("consumed"))
    )
    # The totals are already partitioned by the join key. Broadcasting them would add a stage.
    return benefits.join(totals.hint("shuffle_hash"), "benefit_id", "left").select(
        "benefit_id", "name", "budget", or_zero("consumed").alias("consumed")
    )


def compute_period_consumption(
    benefits: DataFrame, payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute consumption over ``[start, end)``. Benefits with no payments are reported as 0."""
    return compute_consumption(
        benefits, payments.filter(in_time_range("paid_at", start, end))
    )


def write_monthly_partitions(payments: DataFrame, location: str) -> DataFrame:
    """Write the payment data the report needs, partitioned by month, and read it back."""
    projected = payments.select("benefit_id", "discount", "refunded", "paid_at")
    payments_with_month = exclude_refunded(projected).withColumn(
        "paid_month", trunc("paid_at", "month")
    )
    replace_files(payments_with_month, location, folders=["paid_month"])
    return read_files(
        payments.sparkSession, location, payments_with_month.schema.toDDL()
    )


def compute_consumption_from_partitions(
    benefits: DataFrame, partitioned_payments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute period consumption from ``write_monthly_partitions`` output, pruning other months."""
    last_day = (end - timedelta.resolution).date()
    pruned_payments = partitioned_payments.filter(
        col("paid_month").between(start.date().replace(day=1), last_day)
    )
    return compute_period_consumption(benefits, pruned_payments, start, end)


def compute_consumption_by_subquery(
    benefits: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute consumption with a correlated subquery, which Spark rewrites as a single join."""
    matches_benefit = col("payment.benefit_id") == col("benefit.benefit_id").outer()
    consumed = (
        exclude_refunded(payments)
        .alias("payment")
        .filter(matches_benefit)
        .select(F.sum("discount"))
        .scalar()
    )
    return benefits.alias("benefit").select(
        "benefit_id", "name", "budget", or_zero(consumed).alias("consumed")
    )


def measure_rows_scanned(
    benefits: DataFrame,
    payments: DataFrame,
    partitioned_payments: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Run each variant of the report query and compare rows scanned with the tables' row counts.

    ``nested_loop_rows`` is the number of rows that one payments scan per benefit would read.
    ``outgrows_data`` is true if a variant reads more rows than the two tables contain.
    """
    spark = benefits.sparkSession
    benefit_count, payment_count = run_concurrently(
        spark, DataFrame.count, [benefits, payments]
    )
    table_rows = benefit_count + payment_count
    nested_loop_rows = benefit_count * (1 + payment_count)
    queries = {
        "per_benefit": compute_consumption_by_subquery(benefits, payments),
        "pre_aggregated": compute_consumption(benefits, payments),
        "period": compute_period_consumption(benefits, payments, start, end),
        "period_by_month": compute_consumption_from_partitions(
            benefits, partitioned_payments, start, end
        ),
    }

    def measure_query(query_name: str) -> tuple:
        rows_returned = execute_and_count(queries[query_name])
        rows_read = sum(scan.rows for scan in get_scan_metrics(queries[query_name]))
        return (
            query_name,
            rows_returned,
            rows_read,
            table_rows,
            nested_loop_rows,
            rows_read > table_rows,
        )

    schema = """
        form string, rows_returned bigint, rows_read bigint, table_rows bigint,
        nested_loop_rows bigint, outgrows_data boolean
    """
    return literal_table(spark, run_concurrently(spark, measure_query, queries), schema)


def find_budget_exhaustion(benefits: DataFrame, payments: DataFrame) -> DataFrame:
    """Find the payment that exhausted each benefit's budget, along with the overspend.

    Daily totals identify the candidate days, so only those days' payments need to be sorted.
    """
    ledger = exclude_refunded(payments).select(
        "benefit_id",
        to_date("paid_at").alias("paid_on"),
        "paid_at",
        "payment_id",
        "discount",
    )
    candidate_days = truncate_lineage(_find_candidate_exhaustion_days(benefits, ledger))
    running_totals = with_window_columns(
        ledger.join(broadcast_if_small(candidate_days), _BENEFIT_DAY_KEY),
        _BENEFIT_DAY_KEY,
        ["paid_at", "payment_id"],
        spent=total("discount"),
        payment_no=total(lit(1)),
    )
    exhausted = running_totals.filter(col("spent") >= col("budget_left")).select(
        "benefit_id",
        "budget",
        "payment_id",
        col("paid_at").alias("exhausted_at"),
        (col("payments_left") - col("payment_no")).alias("later_payments"),
        "overspend",
    )
    return first_per_key(exhausted, ["benefit_id"], ["exhausted_at", "payment_id"])


def benefit_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the budget consumed by each benefit's unrefunded payments."""
    return compute_consumption(*_read_benefits_and_payments(spark, data_dir))


def benefit_consumption_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report budget consumption using a correlated subquery, at no extra cost."""
    return compute_consumption_by_subquery(
        *_read_benefits_and_payments(spark, data_dir)
    )


def benefit_consumption_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Report the budget each benefit consumed within a period.

    Uses partition pruning if the payments table is partitioned by ``paid_month``.
    """
    payments_path = table_path(data_dir, "payments")
    if not store.matches(spark, payments_path, "paid_month=*"):
        return compute_period_consumption(
            *_read_benefits_and_payments(spark, data_dir), start, end
        )
    partitioned_payments = read_files(
        spark, payments_path, f"{schemas.PAYMENTS}, paid_month date"
    )
    return compute_consumption_from_partitions(
        read_table(spark, data_dir, "benefits"), partitioned_payments, start, end
    )


def benefit_rows_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Report the rows scanned by each variant of the benefit query to detect read amplification."""
    benefits, payments = _read_benefits_and_payments(spark, data_dir)
    partitioned_payments = write_monthly_partitions(
        payments, f"{create_work_folder(spark, 'payments')}/by-month"
    )
    return measure_rows_scanned(benefits, payments, partitioned_payments, start, end)


def benefit_budget_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment that exhausted each benefit's budget, along with the overspend."""
    return find_budget_exhaustion(*_read_benefits_and_payments(spark, data_dir))


def _find_candidate_exhaustion_days(
    benefits: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the days on which a budget may have been exhausted, with their opening balances.

    There is one day per exhausted benefit, unless negative discounts reduce the running total.
    """
    benefit_window = Window.partitionBy("benefit_id")
    prior_days_window = benefit_window.orderBy("paid_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    exhausted_at_day_end = col("discount") >= col("budget_left")
    return (
        ledger.groupBy(_BENEFIT_DAY_KEY)
        .agg(
            count("*").alias("payments"),
            F.sum("discount").alias("discount"),
            sum_where(col("discount") > 0, "discount").alias("granted"),
        )
        .join(benefits, "benefit_id")
        .withColumns(
            {
                "budget_left": col("budget")
                - or_zero(F.sum("discount").over(prior_days_window)),
                "payments_left": F.sum("payments").over(
                    benefit_window.orderBy(desc("paid_on"))
                ),
                "overspend": F.sum("discount").over(benefit_window) - col("budget"),
            }
        )
        .withColumn(
            "is_decided",
            or_false(bool_or(exhausted_at_day_end).over(prior_days_window)),
        )
        .filter((col("granted") >= col("budget_left")) & ~col("is_decided"))
        .select(
            *_BENEFIT_DAY_KEY, "budget", "budget_left", "payments_left", "overspend"
        )
    )


def _read_benefits_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "benefits"), read_table(
        spark, data_dir, "payments"
    )
