"""Test approximate results against exact values, samples against their strata, and models on holdout data."""

import math
import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.models import churn, volume
from everwas.operators import audit, sketches
from everwas.operators.rewrites import roll_back_history
from everwas.servicedesk import landing, merging, monitoring, tables_sql, upkeep
from everwas.servicedesk.monitoring_sql import FINAL_ATTEMPTS
from everwas.servicedesk.schemas import SCHEMAS
from everwas.servicedesk.tables import TICKET, ServiceDesk
from tests.building import ITEM, day, create_df
from tests.comparing import assert_matches_sql, to_multiset, run_sql
from tests.odd_tables import write_edge_case_tables

CUTOFF_TIME = datetime(2024, 3, 24)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, medium_tables, tmp_path_factory) -> str:
    return (
        medium_tables
        if request.param == "sample"
        else write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=3)
    )


def test_approx_changed_keys_are_within_five_percent(spark, folder):
    _, exact = run_sql(
        folder,
        """SELECT sys_environment_name, grain, start::DATE, count(*), count(DISTINCT ticket_key)
           FROM ticket_hist, (VALUES ('day', sys_effective_from_dt), ('all', NULL),
                                     ('month', date_trunc('month', sys_effective_from_dt))) periods(grain, start)
           GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row.approx_keys
        for row in monitoring.approx_changed_keys(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )


def test_lifetime_percentiles_are_within_one_percent_rank_error(spark, folder):
    _, exact = run_sql(
        folder,
        """SELECT sys_environment_name, status,
                  list_sort(list((epoch_us(sys_effective_to_dt) - epoch_us(sys_effective_from_dt))))
           FROM ticket_hist WHERE sys_current_ind = 0 GROUP BY ALL""",
    )
    lifetimes = {row[:2]: [micros / 10**6 for micros in row[2]] for row in exact}
    estimates = monitoring.approx_version_lifetimes(spark, folder).collect()
    assert {row[:2]: row.versions for row in estimates} == {
        group: len(values) for group, values in lifetimes.items()
    }
    for row in estimates:
        values, n = lifetimes[row[:2]], row.versions
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_hot_keys_finds_all_hot_keys_with_bounded_count_error(spark, folder):
    _, rows = run_sql(
        folder, "SELECT ticket_key, sys_environment_name FROM ticket_incr"
    )
    counts = Counter(rows)
    hot_keys = landing.approx_hot_keys(spark, folder).collect()
    assert (
        {row[:2] for row in hot_keys}
        >= {key for key, n in counts.items() if n >= 0.01 * len(rows)}
        != set()
    )
    for row in hot_keys:
        assert row.total_rows == len(rows)
        assert (
            counts[row[:2]]
            >= 0.005 * len(rows)
            >= abs(row.approx_rows - counts[row[:2]])
        )


def test_finds_hot_keys_when_cardinality_far_exceeds_sketch_size(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS id"
    )
    df = spark.range(500_000, numPartitions=20).selectExpr(
        key_expr, "'east' AS sys_environment_name"
    )
    (hot_key,) = sketches.approx_hot_keys(df, ITEM).collect()
    assert (hot_key.id, hot_key.approx_rows) == (-1, pytest.approx(5000, abs=625))
    assert sketches.approx_hot_keys(df.filter("id < -9"), ITEM).isEmpty()


def test_audit_sample_draws_expected_row_count_from_each_stratum(spark, folder):
    columns = "sys_file_name, count_desc, ticket_key, sys_environment_name, ts"
    _, labelled_rows = run_sql(
        folder, f"WITH {tables_sql.load('m', 'ticket')} SELECT {columns} FROM m_labels"
    )
    sample = merging.audit_sample(spark, folder).collect()
    stratum_sizes = Counter(row[:2] for row in labelled_rows)
    assert sorted(row[:4] for row in sample) == sorted(
        (*stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 20))
    )
    assert Counter(row[:2] + row[4:] for row in sample) <= Counter(labelled_rows)


def test_duplicate_rows_have_equal_sampling_probability(spark):
    # In each of 200 files, half of the 100 rows are duplicates of record 0.
    df = spark.range(20_000).selectExpr(
        "string(id DIV 100) AS sys_file_name",
        "'label' AS count_desc",
        "IF(id % 2 = 0, id, 1) AS key_sequence_num",
        "id * (id % 2) AS id",
        "'east' AS sys_environment_name",
        "1 AS ts",
    )
    sample_df = audit.audit_sample(df, ITEM)
    assert sample_df.filter("id = 0").count() == pytest.approx(2000, abs=120)
    assert to_multiset(audit.audit_sample(df.repartition(3), ITEM)) == to_multiset(
        sample_df
    )


def test_fingerprints_are_unique_and_group_counts_match_sql(spark, folder):
    fingerprints_df = upkeep.history_fingerprints(spark, folder)
    counts_sql = """SELECT sys_environment_name, sys_effective_from_dt::DATE AS load_date, count(*) AS versions,
                       count(*) FILTER (sys_current_ind = 1) AS current_versions FROM ticket_hist GROUP BY ALL"""
    assert_matches_sql(fingerprints_df.drop("fingerprint"), folder, counts_sql)
    assert set(to_multiset(fingerprints_df.select("fingerprint")).values()) == {1}


def test_forecast_actuals_and_baseline_match_sql(spark, folder):
    forecast_df = monitoring.forecast_load_volume(spark, folder)
    expected_sql = f"""
        WITH volumes AS (
            SELECT table_name, environment_name, sys_inserted_dt::DATE AS forecast_date, sum(total_rows)::BIGINT AS n
            FROM {FINAL_ATTEMPTS.replace("QUALIFY", "WHERE table_name || environment_name IS NOT NULL QUALIFY")}
            GROUP BY ALL)
        SELECT table_name, environment_name, forecast_date, n AS actual_rows, baseline_rows
        FROM (SELECT table_name, environment_name, avg(n) AS baseline_rows,
                     DATE '2024-03-25' + unnest(range(7))::INT AS forecast_date
              FROM volumes v WHERE v.forecast_date BETWEEN '2024-01-02' AND '2024-03-24' GROUP BY 1, 2)
        LEFT JOIN volumes USING (table_name, environment_name, forecast_date)"""
    assert_matches_sql(forecast_df.drop("predicted_rows"), folder, expected_sql)
    assert all(0 <= row.predicted_rows < math.inf for row in forecast_df.collect())


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_tables):
    log_df = ServiceDesk(spark, medium_tables).log()
    forecast_df, train_only_forecast_df = (
        volume.forecast_load_volume(df, date(2024, 1, 2), CUTOFF_TIME.date())
        for df in (
            log_df,
            log_df.filter(F.to_date(c.INSERTED_AT) <= CUTOFF_TIME.date()),
        )
    )
    errors = volume.compute_forecast_errors(forecast_df).first()
    assert errors.rows >= 100
    assert errors.model_error < 0.7 * errors.baseline_error
    actual, expected = (
        {row[:3]: row.predicted_rows for row in df.collect()}
        for df in (forecast_df, train_only_forecast_df)
    )
    assert actual == pytest.approx(expected)


def test_change_prediction_outcomes_and_baseline_match_sql(spark, folder):
    predictions_df = monitoring.predict_record_changes(spark, folder)
    expected_sql = f"""
        SELECT ticket_key, sys_environment_name, sys_effective_to_dt < TIMESTAMP '2024-03-31' AS changed,
               (SELECT coalesce(avg((e.sys_effective_to_dt < TIMESTAMP '2024-03-24')::INT), 0)
                FROM ({tables_sql.select_as_of("ticket", "2024-03-17")}) e WHERE e.status IS NOT DISTINCT FROM v.status
               ) AS baseline_probability
        FROM ({tables_sql.select_as_of("ticket", "2024-03-24")}) v"""
    assert_matches_sql(predictions_df.drop("change_probability"), folder, expected_sql)
    assert all(0 <= row.change_probability <= 1 for row in predictions_df.collect())


def test_change_predictions_beat_per_state_baseline_without_data_leakage(
    spark, medium_tables
):
    history_df = ServiceDesk(spark, medium_tables).history(TICKET)
    predictions_df = churn.predict_record_changes(
        history_df, TICKET, "status", CUTOFF_TIME
    )
    errors = churn.compute_prediction_errors(predictions_df).first()
    assert errors.model_error < errors.baseline_error
    as_of_predictions_df = churn.predict_record_changes(
        roll_back_history(history_df, CUTOFF_TIME), TICKET, "status", CUTOFF_TIME
    )
    assert to_multiset(as_of_predictions_df.drop("changed")) == to_multiset(
        predictions_df.drop("changed")
    )


def test_flags_injected_anomalies_but_not_weekends_or_initial_loads(spark):
    rng, rows = random.Random(5), []
    for table, base_volume in (("big", 5000), ("small", 60)):
        for day_num in range(1, 71):
            volume_factor = {1: 30, 20: 5, 33: 0.05}.get(day_num, 1) * (
                0.4 if day(day_num).weekday() > 4 else 1
            )
            landed_count = (
                base_volume
                * (1 + day_num / 100)
                * volume_factor
                * rng.uniform(0.9, 1.1)
            )
            duplicate_rate = 0.6 if day_num == 45 else rng.uniform(0.08, 0.12)
            for label, fraction in (
                (c.NEW_ROW, 1 - duplicate_rate),
                (c.DUPLICATE, duplicate_rate),
            ):
                count = int(landed_count * fraction)
                rows.append(
                    (
                        f"b{day_num}",
                        "file",
                        "east",
                        table,
                        "shop",
                        label,
                        count,
                        day(day_num),
                        "",
                        "",
                    )
                )
    flagged_df = volume.flag_unusual_loads(
        create_df(spark, rows, SCHEMAS[c.LOAD_LOG_TABLE])
    )
    anomalies = {
        "b20": "volume_spike",
        "b33": "volume_drop",
        "b45": "many_duplicate_rows",
    }
    assert flagged_df.count() == 140
    assert to_multiset(
        flagged_df.filter("is_unusual").select("batch_id", "reasons")
    ) == dict.fromkeys(anomalies.items(), 2)
