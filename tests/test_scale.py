"""Scalability tests for query plans: shuffles, scans, partition pruning and data skew."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from quotelake.analytics import queries as analytics
from quotelake.functions.clock import in_dates
from quotelake.maintenance import rollback
from quotelake.maintenance.housekeeping import archive_expired, compact_and_archive
from quotelake.maintenance.loads import merge_curated
from quotelake.maintenance.versions import version_history
from quotelake.models import queries as models
from quotelake.models.smile import quadratic_smiles
from quotelake.operators import queries as operators
from quotelake.operators.latest import current_quotes, latest_quotes
from quotelake.operators.layers import curate_quotes
from quotelake.operators.merge import find_new_rows, prune_to_batch_keys
from quotelake.operators.salting import MIN_HOT_ROWS, SaltedFacts
from quotelake.plans.jobs import run_curated_job
from quotelake.quality import queries as quality
from quotelake.quality.history import load_audit, load_previews, with_rule_violations
from quotelake.schemas import (
    CURATED_SCHEMA,
    CURATED_DOCUMENT_SCHEMA,
    QUOTE_COLUMNS,
    QUOTE_HISTORY_SCHEMA,
    QUOTE_KEY,
)
from quotelake.session import materialize, materialize_split, scoped_settings
from quotelake.sinks.files import write_folder
from quotelake.sources.exports import read_export, read_exports
from quotelake.stores.collections import JsonCollection
from quotelake.stores.versioned import VersionedFolder
from tests import builders
from tests.compare import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    collect_rows,
)

HOT_ROWS = 60_000

# Make small tables behave like large ones: disable automatic broadcast joins and target 64 KB partitions.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}

MAX_SHUFFLES = {
    operators.dedupe_rows: 1,
    quality.missing_hours: 2,
    quality.stale_quote_runs: 2,
    quality.volatility_outliers: 2,
    analytics.daily_contract_bars: 2,
    analytics.fill_hourly_grid: 2,
    analytics.rolling_contract_activity: 2,
    analytics.delta_skew: 4,
    analytics.greek_exposure: 4,
    analytics.strike_arbitrage: 4,
    analytics.max_pain: 5,
    analytics.atm_term_structure: 5,
    models.fit_volatility_smile: 6,
}


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        name = node.getClass().getSimpleName()
        if name.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def with_read_counter(df, rows_read):
    """Wrap a DataFrame so that every row read increments the given accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def capture_spark_jobs(spark, action):
    """Run an action and return the Spark jobs that it started."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    return [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]


def count_scanned_rows(spark, action):
    """Run an action and sum its stages' input records from all sources, including scratch files."""
    stages = {
        stage for job in capture_spark_jobs(spark, action) for stage in job.stageIds
    }
    return sum(
        spark.sparkContext._jsc.sc()
        .statusStore()
        .lastStageAttempt(stage)
        .inputRecords()
        for stage in stages
    )


@pytest.fixture(scope="module")
def one_hot_quote(spark, tmp_path_factory):
    """Return a skewed history with one quote duplicated HOT_ROWS times across eight files."""
    path = f"{tmp_path_factory.mktemp('hot')}/history"
    duplicates = builders.make_history(spark, {}).withColumn(
        "row_id", F.explode(F.expr(f"sequence(1L, {HOT_ROWS}L)"))
    )
    duplicates.repartition(8).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("query", MAX_SHUFFLES, ids=lambda query: query.__name__)
def test_reports_run_in_jvm_within_shuffle_limit(spark, small_dir, query):
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert plan.count("Exchange") <= MAX_SHUFFLES[query]


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (lambda history, *_: version_history(history), 2),
        (lambda history, *_: load_audit(history), 2),
        (
            lambda history, listings, ticks, _: quadratic_smiles(
                history, listings, ticks
            ),
            1,
        ),
        (
            lambda history, _, __, make_store: merge_curated(
                history, make_store(CURATED_DOCUMENT_SCHEMA)
            ),
            1,
        ),
    ],
    ids=["versions", "audit", "smiles", "merge"],
)
def test_jobs_avoid_redundant_history_scans(spark, small_dir, tmp_path, job, passes):
    history, *other_tables = read_exports(
        spark, small_dir, "quote_history", "option_listings", "index_ticks"
    )
    rows_read = spark.sparkContext.accumulator(0)
    # Prepend an uncounted row to satisfy any emptiness check, which would otherwise count as a scan.
    instrumented = history.limit(1).union(with_read_counter(history, rows_read))
    job(
        instrumented,
        *other_tables,
        lambda schema: VersionedFolder(spark, str(tmp_path), schema, "date"),
    ).collect()
    assert 0 < rows_read.value <= passes * history.count()


def test_archive_expired_scans_live_table_at_most_twice(
    spark, small_dir, tmp_path, monkeypatch
):
    history, listings = read_exports(
        spark, small_dir, "quote_history", "option_listings"
    )
    live_table = VersionedFolder(
        spark, f"{tmp_path}/live", QUOTE_HISTORY_SCHEMA, "date"
    )
    live_table.publish(history)
    original_read = live_table.read
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        live_table,
        "read",
        lambda *dates: with_read_counter(original_read(*dates), rows_read),
    )
    archive_expired(live_table, listings, f"{tmp_path}/archive")
    assert (
        original_read().count()
        < history.count()
        < rows_read.value
        <= 2 * history.count()
    )


def test_compact_and_archive_rescans_only_rows_for_each_output(
    spark, tmp_path, catalog_table
):
    catalog_table.append(
        builders.make_history(
            spark, *({"symbol": "AB"[n % 2], "hour": n} for n in range(400))
        )
    )
    listings = builders.make_listings(spark, {"expires_at": builders.timestamp_at(0)})
    cutoff = int(builders.timestamp_at(1).timestamp()) * 10**6
    scanned = count_scanned_rows(
        spark,
        lambda: compact_and_archive(catalog_table, listings, cutoff, str(tmp_path)),
    )
    assert (
        catalog_table.read().count() == spark.read.parquet(str(tmp_path)).count() == 200
    )
    assert 0 < scanned <= 3 * 400


def test_table_replace_runs_no_partition_discovery_jobs(spark, catalog_table):
    history = builders.make_history(spark, {}, {"symbol": None})
    catalog_table.put_batch(history.drop("load_id"), "load_id", 1)
    df = catalog_table.read()
    # One job shuffles the rows by partition, one writes them, and one reads the schema of the new files.
    assert 0 < len(capture_spark_jobs(spark, lambda: catalog_table.replace(df))) <= 3
    assert_same_rows(catalog_table.read().drop("load_id"), history.drop("load_id"))
    assert all("/load_id=1/" in path for path in catalog_table.read().inputFiles())


def test_merge_counts_stored_keys_once_and_rescans_batch_once(spark, tmp_path):
    collection = JsonCollection(spark, str(tmp_path))
    collection.append(spark.range(400))
    scanned = count_scanned_rows(
        spark, lambda: collection.merge(spark.range(350, 450), ["id"])
    )
    assert_same_rows(collection.read(), spark.range(450))
    # Three scans of the stored documents (parse, count, rewrite) and two of the batch (initial read, re-read).
    assert 0 < scanned <= 3 * 400 + 2 * 100


@pytest.mark.parametrize("first_id", [0, 1], ids=["in the batch", "not in the batch"])
def test_merge_distributes_hot_key_across_partitions(spark, tmp_path, first_id):
    collection = JsonCollection(spark, str(tmp_path))
    collection.append(spark.range(2 * MIN_HOT_ROWS).selectExpr("0L AS id"))
    with scoped_settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        collection.merge(
            spark.range(first_id, 2).selectExpr("id", "true AS merged"), ["id"]
        )
    expected = [(0, None if first_id else True, 2 * MIN_HOT_ROWS), (1, True, 1)]
    assert collect_rows(collection.read().groupBy("id", "merged").count()) == expected
    assert all(
        count < MIN_HOT_ROWS
        for _, count in collect_rows(
            collection.bodies().groupBy(F.input_file_name()).count()
        )
    )


def test_salting_distributes_all_hot_keys_regardless_of_key_count(spark):
    facts = spark.range(300 * MIN_HOT_ROWS).selectExpr("id", "id % 300 AS key")
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        salted = SaltedFacts(facts, ["key"], "id")
    with scoped_settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = (
            salted.join(spark.range(300).toDF("key"))
            .select("key", F.spark_partition_id())
            .distinct()
        )
        assert joined.count() == 300 * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


def test_curate_quotes_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        curate_quotes(read_export(spark, small_dir, "quote_history"))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(quality.volatility_outliers(spark, small_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,date:date,hour:int,symbol:string,mark_iv:float>"
        in plan
    )
    assert "LessThanOrEqual(hour,23)" in plan


def test_date_filter_prunes_versioned_folder_partitions(spark, tmp_path):
    table = VersionedFolder(
        spark, str(tmp_path), QUOTE_HISTORY_SCHEMA, partition_by="date"
    )
    table.publish(builders.make_history(spark, {}))
    assert re.search(
        r"PartitionFilters: \[\S*date",
        get_physical_plan(table.read().where(in_dates(["2025-03-03", None]))),
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda history: current_quotes(history, "mark_iv"),
        lambda history: latest_quotes(history, "row_id"),
        lambda history: find_new_rows(history.select(*QUOTE_COLUMNS), history),
        load_audit,
        load_previews,
    ],
    ids=["current", "latest", "unseen", "audit", "previews"],
)
def test_hot_key_is_reduced_before_shuffle(one_hot_quote, operation):
    assert 0 < count_shuffled_rows(operation(one_hot_quote)) < 100


def test_single_row_batch_does_not_shuffle_entire_date(spark, small_dir):
    stored = read_export(spark, small_dir, "quote_history").select(*QUOTE_COLUMNS)
    batch = materialize(stored.dropna().limit(1), "batch")
    assert (
        0
        < count_shuffled_rows(
            find_new_rows(batch, prune_to_batch_keys(stored, batch, QUOTE_KEY))
        )
        < 10
    )


def test_listing_join_distributes_hot_symbol_across_tasks(spark, one_hot_quote):
    with scoped_settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        checked = with_rule_violations(one_hot_quote, builders.make_listings(spark, {}))
        task_counts = (
            checked.withColumn("task", F.spark_partition_id())
            .groupBy("task", "rules")
            .count()
            .collect()
        )
    assert all(
        row.rules == ["listing_mismatch"] and row["count"] < HOT_ROWS / 3
        for row in task_counts
    )
    assert sum(row["count"] for row in task_counts) == HOT_ROWS


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, tmp_path, one_hot_quote
):
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        write_folder(
            one_hot_quote,
            str(tmp_path),
            partition_by=["date"],
            sort_by=["hour", "symbol"],
        )
    assert len(list_data_files(tmp_path)) > 1


@pytest.mark.parametrize(
    ("filter_words", "most_shuffled"),
    [(None, 1500), (1, 12_000)],
    ids=["roomy", "full"],
)
def test_rollback_shuffles_only_potentially_affected_documents(
    spark, tmp_path, catalog_table, monkeypatch, filter_words, most_shuffled
):
    good_rows = [
        {"symbol": None},
        {"date": None},
        {"hour": None},
        *({"symbol": f"S{n}"} for n in range(4000)),
    ]
    bad_rows = [
        {**row, "load_id": 2}
        for row in [*good_rows[:150], {"symbol": "S7", "open": 1.0}, {"symbol": "NEW"}]
    ]
    catalog_table.append(builders.make_history(spark, *good_rows, *bad_rows))
    collection = JsonCollection(spark, f"{tmp_path}/documents")
    folder = f"{tmp_path}/curated"
    run_curated_job(catalog_table, folder, collection)
    shuffled_row_counts = []
    replace_bodies = collection.replace_bodies

    def replace_bodies_spy(bodies):
        shuffled_row_counts.append(count_shuffled_rows(bodies))
        replace_bodies(bodies)

    monkeypatch.setattr(collection, "replace_bodies", replace_bodies_spy)
    if filter_words:
        monkeypatch.setattr(rollback, "_FILTER_WORDS", filter_words)
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        rollback.take_back_loads(catalog_table, folder, collection, [2])
    assert 0 < sum(shuffled_row_counts) < most_shuffled
    for stored in (spark.read.parquet(folder), collection.read(CURATED_SCHEMA)):
        assert_same_rows(
            stored, curate_quotes(builders.make_history(spark, *good_rows))
        )


def test_materialize_split_prunes_partitions_for_each_output(spark):
    df = spark.range(9).selectExpr("id", "nullif(id % 3, 2) = 0 AS chosen")
    matched, unmatched = materialize_split(df, "chosen", "split")
    assert collect_rows(matched) == [(0,), (3,), (6,)]
    assert collect_rows(unmatched) == [(1,), (2,), (4,), (5,), (7,), (8,)]
    assert all(
        re.search(r"PartitionFilters: \[[^]]*chosen", get_physical_plan(part))
        for part in (matched, unmatched)
    )
    assert [
        part.count() for part in materialize_split(df.limit(0), "chosen", "split")
    ] == [0, 0]


def test_rollback_scans_folder_and_collection_once(
    spark, tmp_path, catalog_table, monkeypatch
):
    quotes = [
        {"symbol": f"S{n % 15}", "open": float(n % 2), "load_id": n % 4}
        for n in range(40)
    ]
    catalog_table.append(builders.make_history(spark, *quotes))
    collection = JsonCollection(spark, f"{tmp_path}/documents")
    folder = f"{tmp_path}/curated"
    run_curated_job(catalog_table, folder, collection)
    rows_read = spark.sparkContext.accumulator(0)
    documents_read = spark.sparkContext.accumulator(0)
    plans = []
    read_folder = rollback.read_folder
    read_bodies = collection.bodies
    replace_bodies = collection.replace_bodies

    def replace_bodies_spy(remaining):
        remaining.collect()
        plans.append(get_physical_plan(remaining))
        replace_bodies(remaining)

    monkeypatch.setattr(
        rollback,
        "read_folder",
        lambda *args: with_read_counter(read_folder(*args), rows_read),
    )
    monkeypatch.setattr(
        collection,
        "bodies",
        lambda **kwargs: with_read_counter(read_bodies(**kwargs), documents_read),
    )
    monkeypatch.setattr(collection, "replace_bodies", replace_bodies_spy)
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        rollback.take_back_loads(catalog_table, folder, collection, [0])
    assert (rows_read.value, documents_read.value) == (40, 40)
    assert plans[0].count("ReusedExchange") == 2
    assert (
        spark.read.parquet(folder).count()
        == collection.read(CURATED_SCHEMA).count()
        == 30
    )
