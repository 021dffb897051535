"""Research consent: selecting the latest answer and tracking changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientfold.operators.identity import resolve_master_ids
from patientfold.operators.skew import balanced_join


def latest_answer_agg() -> Column:
    """Return an aggregate for the latest answer. Undated answers rank oldest; ties resolve as true > false > null."""
    return F.expr("max(struct(recorded_on, opted_out))")


def get_latest_answers_by(answers: DataFrame, key: str) -> DataFrame:
    """Return the latest answer per `key`, as (key, opted_out, recorded_on)."""
    latest = answers.groupBy(key).agg(latest_answer_agg().alias("answer"))
    return latest.selectExpr(key, "answer.opted_out", "answer.recorded_on")


def latest_answers(
    answers: DataFrame, links: DataFrame, ignore_nulls: bool = False
) -> DataFrame:
    """Return the latest answer for each master id across all its source ids.

    A blank or unparseable latest answer masks an older objection unless `ignore_nulls` is set.
    Answers are pre-aggregated per source id before the join with `links`, so a skewed id joins as one row.
    """
    eligible_answers = (
        answers.filter("opted_out IS NOT NULL") if ignore_nulls else answers
    )
    return get_latest_answers_by(
        resolve_master_ids(
            get_latest_answers_by(eligible_answers, "source_id"), links, reduced=True
        ),
        "master_id",
    )


def research_cohort(
    masters: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    """Select patients whose latest non-null answer is not an objection, or who have no such answer."""
    return (
        masters.join(
            latest_answers(answers, links, ignore_nulls=True), "master_id", "left"
        )
        .filter("opted_out IS NOT TRUE")
        .selectExpr(
            "master_id",
            "source_ids",
            "if(opted_out IS NULL, 'no_answer', 'no_objection') AS basis",
            "recorded_on",
        )
    )


def find_lost_objections(
    master_ids: DataFrame, answers: DataFrame, links: DataFrame
) -> DataFrame:
    """Find source ids whose active objection appears in no resource, either as an objection or as withdrawn."""
    objections = get_latest_answers_by(
        answers.filter("opted_out IS NOT NULL"), "source_id"
    ).filter("opted_out")
    published = master_ids.join(
        latest_answers(answers, links), "master_id", "left"
    ).selectExpr("master_id", "opted_out IS NOT NULL AS shows_answer")
    return (
        balanced_join(
            resolve_master_ids(objections, links, reduced=True),
            published,
            ["master_id"],
            "left",
        )
        .groupBy("source_id", "recorded_on")
        .agg(F.expr("bool_or(shows_answer) AS accounted_for"))
        .filter("accounted_for IS NOT TRUE")
        .selectExpr(
            "source_id",
            "recorded_on",
            "if(accounted_for IS NULL, 'no_patient', 'hidden_by_blank') AS reason",
        )
    )


def build_answer_periods(resolved_answers: DataFrame) -> DataFrame:
    """Build alternating objection and non-objection periods per master id. The last period is open-ended.

    Answers are first reduced to one per day, with objections taking precedence, which bounds each window's size.
    """
    day_window = Window.partitionBy("master_id").orderBy("recorded_on")
    period_window = Window.partitionBy("master_id").orderBy("start_date")
    return (
        resolved_answers.filter("opted_out IS NOT NULL AND recorded_on IS NOT NULL")
        .groupBy("master_id", "recorded_on")
        .agg(F.expr("bool_or(opted_out) AS opted_out"))
        .withColumn(
            "changed", F.col("opted_out") != F.lag("opted_out").over(day_window)
        )
        .withColumn("period", F.count_if("changed").over(day_window))
        .groupBy("master_id", "period", "opted_out")
        .agg(
            F.expr("min(recorded_on) AS start_date"),
            F.expr("count(*) AS n_days_answered"),
        )
        .withColumn("end_date", F.date_sub(F.lead("start_date").over(period_window), 1))
        .select("master_id", "start_date", "end_date", "opted_out", "n_days_answered")
    )


def compute_monthly_trend(periods: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Count new objections, withdrawals and objections active at month end, for each month with a change.

    The running total is computed after aggregation, so its window has only one row per month.
    """
    events = (
        periods.filter("opted_out")
        .join(master_ids, "master_id", "semi")
        .selectExpr(
            "stack(2, start_date, true, date_add(end_date, 1), false) AS (day, is_new)"
        )
        .filter("day IS NOT NULL")
    )
    monthly_counts = events.groupBy(F.trunc("day", "month").alias("month_start")).agg(
        F.expr("count_if(is_new) AS n_new"),
        F.expr("count_if(NOT is_new) AS n_withdrawn"),
    )
    return monthly_counts.selectExpr(
        "*", "sum(n_new - n_withdrawn) OVER (ORDER BY month_start) AS n_standing"
    )


def compute_objection_rates(
    masters: DataFrame, current_answers: DataFrame
) -> DataFrame:
    """Compute answer coverage and objection rate by gender and birth decade. Rolled-up dimensions are labelled `all`."""
    patients = masters.join(current_answers, "master_id", "left").selectExpr(
        "gender",
        "coalesce(string(year(birth_date) DIV 10 * 10), 'unknown') AS birth_decade",
        "opted_out",
    )
    counts = (
        patients.cube("gender", "birth_decade")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(opted_out) AS answered"),
            F.expr("count_if(opted_out) AS objected"),
        )
        .fillna("all", ["gender", "birth_decade"])
    )
    counts_with_default_total = counts.union(
        counts.sparkSession.sql("VALUES ('all', 'all', 0L, 0L, 0L)")
    )
    return counts_with_default_total.groupBy("gender", "birth_decade").agg(
        F.expr("sum(n) AS n_patients"),
        F.expr("sum(answered) AS n_answered"),
        F.expr("sum(objected) AS n_opted_out"),
        F.expr("try_divide(sum(objected), sum(answered)) AS opt_out_rate"),
    )


def find_cluster_objections(
    cohort: DataFrame, clusters: DataFrame, answers: DataFrame
) -> DataFrame:
    """Find cohort patients for whom the latest non-null answer across all ids in their cluster is an objection.

    `clusters` has columns (id, cluster_id). The result includes the source id and date of the objection.
    """
    latest_non_null_answers = get_latest_answers_by(
        answers.filter("opted_out IS NOT NULL"), "source_id"
    )
    objections = (
        clusters.join(latest_non_null_answers, F.expr("id = source_id"))
        .groupBy("cluster_id")
        .agg(F.expr("max(struct(recorded_on, opted_out, source_id)) AS answer"))
        .filter("answer.opted_out")
    )
    cohort_members = clusters.join(cohort.selectExpr("master_id AS id"), "id", "semi")
    return balanced_join(cohort_members, objections, ["cluster_id"]).selectExpr(
        "id AS master_id", "answer.source_id AS objecting_id", "answer.recorded_on"
    )
