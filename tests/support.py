"""Helpers for building small tables and comparing results. All patient data in the tests is synthetic."""

import json
import unicodedata
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from patientfold import plain_sql
from patientfold.sources.extracts import SCHEMAS
from patientfold.sources.literals import create_small_dataframe

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def patient(ipp, name="Tessel", given=("Ana",), born="1980-05-17", sex="F", **others):
    given_names = (
        given if given is None or isinstance(given, str) else json.dumps(given)
    )
    return {
        "ipp": ipp,
        "nom_naissance": name,
        "prenoms": given_names,
        "date_naissance": born,
        "sexe": sex,
        **others,
    }


def redirect(ipp, target, status="DEPRECIE", **others):
    return {"ipp": ipp, "statut": status, "ipp_principal": target, **others}


def address(ipp, line="1 rue Haute", start=None, end=None, **others):
    return {
        "ipp": ipp,
        "ligne_adresse": line,
        "date_debut": start,
        "date_fin": end,
        **others,
    }


def answer(ipp, text, answer_date=None):
    return {"ipp": ipp, "opposition": text, "date_recueil": answer_date}


def message(message_id, extract_name, row, sent, received=None):
    timestamps = {
        "sent_at": datetime.fromisoformat(sent),
        "received_at": datetime.fromisoformat(received or sent),
    }
    return {"message_id": message_id, "extract_name": extract_name, **timestamps, **row}


def write_table(path, name, rows):
    """Write dict rows to one Parquet file using the schema of table `name`. Missing columns are null."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows,
            pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields]),
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write each job input table as a directory of up to three Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        for part in range(max(1, min(3, len(rows)))):
            write_table(
                Path(data_dir) / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run `sql` in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def run_reference_sql(data_dir, name):
    """Run the reference SQL statement for `name` and return its rows."""
    return run_duckdb_query(data_dir, plain_sql.build_statement(name))[1]


def to_multiset(rows):
    """Convert rows from any engine to a multiset of tuples for order-independent comparison."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        if isinstance(value, dict):
            return tuple(map(normalize, value.values()))
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(normalize, rows.collect() if hasattr(rows, "collect") else rows))


def evaluate(spark, column_fn, texts):
    """Apply a column function to each text and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(texts), "place int, text string"
    ).repartition(1)
    return [
        value
        for _, value in sorted(df.select("place", column_fn(F.col("text"))).collect())
    ]


def run_in_parallel(callables) -> dict[str, Future]:
    """Run named callables in a thread pool. Small Spark jobs mostly wait, so running them concurrently is much faster."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(fn) for name, fn in callables.items()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def spark_activity(spark):
    """Capture the block's Spark executions, exposing `plans` (including writes), `rows_read()` and `per_stage(metric)`."""
    context = spark.sparkContext._jsc.sc()
    activity = SimpleNamespace()
    sql_status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        context.listenerBus().waitUntilEmpty()
        count = sql_status_store.executionsCount()
        return (
            sql_status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    def get_stage_metric(stage_id, metric):
        # Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            return getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
        return 0

    baseline_id = get_latest_execution_id()
    yield activity
    execution_options = [
        sql_status_store.execution(execution_id)
        for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1)
    ]
    assert all(
        option.isDefined() for option in execution_options
    ), "spark.sql.ui.retainedExecutions is too low for this block"
    executions = [option.get() for option in execution_options]
    activity.plans = [execution.physicalPlanDescription() for execution in executions]
    stage_ids = {
        int(stage_id)
        for execution in executions
        for stage_id in execution.stages().mkString(" ").split()
    }
    activity.per_stage = lambda metric: [
        get_stage_metric(stage_id, metric) for stage_id in stage_ids
    ]
    activity.rows_read = lambda: sum(activity.per_stage("inputRecords"))


def python_match_key(text):
    return (
        "".join(filter(str.isalpha, unicodedata.normalize("NFD", text or "").upper()))
        or None
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    previous[j] + 1,
                    row[j - 1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of node IDs."""
    components = {}
    for source, target in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))
