"""Patient residence history: stays, gaps, point-in-time lookups and home address checks.

Periods include both endpoints, and a null end date means open-ended. Rows are reduced to one per start date
before any plain window runs, so window size is bounded by the number of dates, however many rows an id has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patientfold.functions.dates import OPEN_END_EPOCH_DAY, to_end_epoch_day
from patientfold.functions.rules import all_matching_rules
from patientfold.operators.addresses import (
    LOCATION_COLUMNS,
    newest_first,
    aggregate_by_location,
)
from patientfold.operators.skew import (
    max_following,
    count_preceding,
    with_running_aggregates,
)

# The source system's label for a former address.
FORMER_ADDRESS_LABEL = "ancienne"

_VALID_PERIOD_CONDITION = (
    "start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)"
)
_DAYS_PER_BIN = 256


def merge_periods(resolved_addresses: DataFrame) -> DataFrame:
    """Merge duplicate, overlapping and adjacent periods at the same address into continuous stays."""
    keys = ("master_id", *LOCATION_COLUMNS)
    window = Window.partitionBy(*keys).orderBy("start_date")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        resolved_addresses.filter(_VALID_PERIOD_CONDITION)
        .groupBy(*keys, "start_date")
        .agg(
            F.max(to_end_epoch_day("end_date")).alias("last_day"),
            F.expr("count(*) AS n_rows"),
        )
        .withColumn("follows_break", F.unix_date("start_date") > max_previous_end + 1)
        .withColumn("stay", F.count_if("follows_break").over(window))
        .groupBy(*keys, "stay")
        .agg(
            F.expr("min(start_date) AS start_date"),
            F.expr(
                f"date_from_unix_date(nullif(max(last_day), {OPEN_END_EPOCH_DAY})) AS end_date"
            ),
            F.expr("sum(n_rows) AS n_rows"),
        )
        .drop("stay")
    )


def find_gaps_and_overlaps(addresses: DataFrame) -> DataFrame:
    """Return timeline rows that have a gap or overlap with older rows, along with its length in days.

    Each row is compared with the latest end date among all older rows. Undated and reversed periods keep
    their rank but are not compared. `n_days` is null when two open-ended periods overlap.
    """
    periods = addresses.select(
        "master_id",
        newest_first().alias("address"),
        F.expr(f"{_VALID_PERIOD_CONDITION} AS sound"),
    )
    periods = periods.selectExpr(
        "master_id", "struct(address.start_order, address.end_order) AS period", "sound"
    )
    valid_end = F.expr("if(sound, -period.end_order, NULL)")
    return (
        with_running_aggregates(
            periods,
            "master_id",
            "period",
            n_newer=count_preceding(),
            cover=max_following(valid_end),
        )
        .selectExpr(
            "*", "-period.start_order AS first_day", "-period.end_order AS last_day"
        )
        .filter("sound AND first_day != cover + 1")
        .selectExpr(
            "master_id",
            "int(n_newer + 1) AS address_rank",
            "if(first_day > cover, 'gap', 'overlap') AS issue",
            "if(first_day > cover, first_day - cover - 1,"
            f" nullif(least(cover, last_day), {OPEN_END_EPOCH_DAY}) - first_day + 1) AS n_days",
        )
    )


def get_address_as_of(
    lookups: DataFrame, date_column: str, addresses: DataFrame
) -> DataFrame:
    """Return the top-ranked timeline row in effect for each distinct (master_id, `date_column`) in `lookups`.

    Uses a binned range join. Periods are clipped to the bins in which their patient is looked up, and identical
    clipped ranges are deduplicated by rank, so a lookup is compared with at most two rows per day in its bin.
    """
    binned_lookups = lookups.selectExpr(
        "master_id",
        date_column,
        f"floor(unix_date({date_column}) / {_DAYS_PER_BIN}) AS span",
    )
    bins_by_patient = binned_lookups.groupBy("master_id").agg(
        F.collect_set("span").alias("spans")
    )
    overlaps_period = f"span -> span BETWEEN floor(first_day / {_DAYS_PER_BIN}) AND floor(last_day / {_DAYS_PER_BIN})"
    clipped_periods = (
        _deduplicate_by_start_date(addresses)
        .join(bins_by_patient, "master_id")
        .selectExpr(
            "* EXCEPT (spans)", f"explode(filter(spans, {overlaps_period})) AS span"
        )
        .groupBy(
            "master_id",
            "span",
            F.expr(f"greatest(first_day, span * {_DAYS_PER_BIN}) AS first_day"),
            F.expr(f"least(last_day, (span + 1) * {_DAYS_PER_BIN} - 1) AS last_day"),
        )
        .agg(F.min("entry").alias("entry"))
    )
    return (
        binned_lookups.join(clipped_periods, ["master_id", "span"], "left")
        .groupBy("master_id", "span", date_column)
        .agg(
            F.expr(
                f"min(if(unix_date({date_column}) BETWEEN first_day AND last_day, entry, NULL)) AS entry"
            )
        )
        .select("master_id", date_column, "entry.*")
    )


def find_home_address_issues(
    master_ids: DataFrame, labelled_addresses: DataFrame, run_date: date
) -> DataFrame:
    """Return one (master_id, issue) row per data quality issue with a patient's published home address.

    `labelled_addresses` holds the resolved address rows with the source system's label, `type_adresse`.
    """
    is_former = F.lower(F.trim("type_adresse")) == FORMER_ADDRESS_LABEL
    summaries = (
        aggregate_by_location(
            labelled_addresses, newest_former=F.min(F.when(is_former, newest_first()))
        )
        .groupBy("master_id")
        .agg(
            F.expr("min(newest) AS home"),
            F.expr("min(newest_former) AS newest_former"),
            F.expr("count_if(newest.end_date IS NULL) AS n_open"),
        )
    )
    issues = {
        "no_address": F.isnull("home"),
        "home_ended": F.col("home.end_date") < run_date,
        "home_in_future": F.col("home.start_date") > run_date,
        "home_undated": F.expr("home IS NOT NULL AND home.start_date IS NULL"),
        "home_incomplete": F.expr(
            "home.no_line OR home.no_postal_code OR home.no_city"
        ),
        "other_open": F.expr("n_open > int(home.end_date IS NULL)"),
        "labelled_former": F.expr("home = newest_former"),
    }
    patients = master_ids.join(summaries, "master_id", "left")
    return patients.select(
        "master_id", F.explode(all_matching_rules(issues)).alias("issue")
    )


def find_shared_home_addresses(
    masters: DataFrame, home_addresses: DataFrame
) -> DataFrame:
    """Return complete home addresses shared by multiple patients: households, institutions, defaults or duplicates."""
    return (
        home_addresses.dropna(subset=LOCATION_COLUMNS)
        .join(masters.select("master_id", "birth_name"), "master_id")
        .groupBy("line", "postal_code", "city")
        .agg(
            F.expr("count(*) AS n_patients"),
            F.expr("count(DISTINCT birth_name) AS n_birth_names"),
            F.expr("min(master_id) AS first_master_id"),
        )
        .filter("n_patients > 1")
    )


def _deduplicate_by_start_date(addresses: DataFrame) -> DataFrame:
    """Keep the top-ranked row per patient and start date. It ends last, so its period contains the dropped ones."""
    newer_rows_window = (
        Window.partitionBy("master_id")
        .orderBy(F.desc("start_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        addresses.filter("start_date IS NOT NULL")
        .groupBy("master_id", "start_date")
        .agg(F.min(newest_first()).alias("best"), F.expr("count(*) AS n_rows"))
        .withColumn(
            "address_rank",
            (F.zeroifnull(F.sum("n_rows").over(newer_rows_window)) + 1).cast("int"),
        )
        .selectExpr(
            "master_id",
            "-best.start_order AS first_day",
            "-best.end_order AS last_day",
            "struct(address_rank, best.line, best.postal_code, best.city) AS entry",
        )
    )
