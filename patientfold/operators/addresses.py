"""Patient address history: deduplication, ordering and home address selection."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions.dates import OPEN_END_EPOCH_DAY, to_end_epoch_day
from patientfold.functions.rules import nulls_last_sort_fields
from patientfold.operators.cleaning import ADDRESS_COLUMNS
from patientfold.operators.identity import resolve_master_ids
from patientfold.operators.skew import count_preceding, with_running_aggregates

# The columns that identify a location. Country is excluded because it is too often missing.
LOCATION_COLUMNS = ("line", "city", "postal_code")

_COPIES_PER_CHUNK = 10_000


@cache
def newest_first(
    text_columns: tuple[str, ...] = (*LOCATION_COLUMNS, "country")
) -> Column:
    """Return a cleaned address as a struct that sorts from newest to oldest.

    The order is start date descending (nulls last), then open before closed, then end date descending.
    The text columns break remaining ties, so the result never depends on input row order.
    """
    return F.struct(
        F.coalesce(-F.unix_date("start_date"), F.lit(OPEN_END_EPOCH_DAY)).alias(
            "start_order"
        ),
        (-to_end_epoch_day("end_date")).alias("end_order"),
        *nulls_last_sort_fields(*text_columns),
        "start_date",
        "end_date",
    )


def get_address_field_paths(struct_name: str) -> list[str]:
    """Return the field paths that select the cleaned columns from a `newest_first` struct."""
    return [f"{struct_name}.{name}" for name in ADDRESS_COLUMNS]


def drop_repeated_open_periods(
    addresses: DataFrame, key: str = "master_id"
) -> DataFrame:
    """Keep every closed row, and keep an open row only if it is the newest row for its `key` and location.

    Every row is a candidate for the newest at its location, and closed rows are also counted in separate history
    groups. One aggregation does both, so the input is cleaned once and duplicates are combined before the
    shuffle. History is counted per input partition to spread the re-expansion of duplicates across tasks.
    """
    exploded = addresses.selectExpr(
        "*",
        "spark_partition_id() AS origin",
        "explode(if(end_date IS NULL, array(false), array(false, true))) AS is_history",
    )
    history_columns = ("origin", "country", "start_date", "end_date")
    history_keys = (
        F.expr(f"if(is_history, {name}, NULL) AS history_{name}")
        for name in history_columns
    )
    return (
        exploded.groupBy(key, *LOCATION_COLUMNS, *history_keys)
        .agg(
            F.min(newest_first(("country",))).alias("newest"),
            F.expr("greatest(count_if(is_history), 1) AS copies"),
        )
        .filter("history_end_date IS NOT NULL OR newest.end_date IS NULL")
        .selectExpr(
            "*",
            "newest.*",
            f"explode(sequence(copies, 1, -{_COPIES_PER_CHUNK})) AS copies_left",
        )
        .selectExpr(
            "*",
            f"explode(array_repeat(true, int(least(copies_left, {_COPIES_PER_CHUNK}))))",
        )
        .select(key, *ADDRESS_COLUMNS)
    )


def build_address_timeline(deduplicated_addresses: DataFrame) -> DataFrame:
    """Rank each patient's addresses from newest to oldest, labelling the first `home` and the rest `old`."""
    sortable_addresses = deduplicated_addresses.select(
        "master_id", newest_first().alias("address")
    )
    return with_running_aggregates(
        sortable_addresses, "master_id", "address", n_newer=count_preceding()
    ).selectExpr(
        "master_id",
        "int(n_newer + 1) AS address_rank",
        "if(n_newer = 0, 'home', 'old') AS address_use",
        *get_address_field_paths("address"),
    )


def homes(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Return the row that `build_address_timeline` would label `home` for each master id, without ranking the rest.

    A patient's newest row is also the newest for its source id and location, so each source id is reduced
    to one row first, and repeated open periods do not need to be dropped beforehand.
    """

    def get_latest_address_by(df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.min(newest_first()).alias("newest"))
            .selectExpr(key, *get_address_field_paths("newest"))
        )

    return get_latest_address_by(
        resolve_master_ids(
            get_latest_address_by(addresses, "source_id"), links, reduced=True
        ),
        "master_id",
    )


def aggregate_by_location(
    resolved_addresses: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Return the `newest` row, the deduplicated row count and any `extra_aggregates` per master id and location."""
    return (
        resolved_addresses.groupBy("master_id", *LOCATION_COLUMNS)
        .agg(
            F.min(newest_first()).alias("newest"),
            F.count("end_date").alias("n_closed"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
        .selectExpr(
            "* EXCEPT (n_closed)", "n_closed + int(newest.end_date IS NULL) AS n_kept"
        )
    )


def collect_address_history(
    deduplicated_addresses: DataFrame, master_ids: DataFrame
) -> DataFrame:
    """Collect each patient's rows into an `addresses` array for the resource, in `build_address_timeline` order.

    Only rows that will appear in a resource are collected: repeated open periods are already removed, and
    ids with no patient are filtered out by a semi join that shares its shuffle with the aggregation.
    """
    patient_addresses = deduplicated_addresses.join(master_ids, "master_id", "semi")
    return patient_addresses.groupBy("master_id").agg(
        F.sort_array(F.collect_list(newest_first())).alias("addresses")
    )
