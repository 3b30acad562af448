"""DuckDB reference queries for the exact (non-approximate) results of `everwas.servicedesk.monitoring`."""

from everwas.servicedesk.reading_sql import TICKET_VERSIONS_WITH_LAG
from everwas.servicedesk.tables_sql import NOW


def _rows(label: str) -> str:
    return f"sum(if(count_desc = '{label}', l.total_rows, 0))::BIGINT"


def _landed(table: str) -> str:
    return f"(SELECT count(*) FROM {table}), (SELECT count(DISTINCT sys_file_name) FROM {table})"


def _history_stats_sql(table: str) -> str:
    return f"count(*), count(*) FILTER (coalesce(sys_current_ind, -1) NOT IN (0, 1)), max(sys_updated_dt) FROM {table}"


# Log rows from the last load attempt per table and day.
FINAL_ATTEMPTS = """(
    FROM load_counts_log
    QUALIFY sys_inserted_dt = max(sys_inserted_dt) OVER (PARTITION BY table_name, sys_inserted_dt::DATE))"""

LOAD_PREFLIGHT = f"""
    SELECT *, CASE WHEN history_rows IS NULL THEN 'missing_history' WHEN bad_flag_rows > 0 THEN 'bad_flags'
                   WHEN last_update_dt >= {NOW} THEN 'old_run_time' WHEN landed_rows = 0 THEN 'empty'
                   ELSE 'ready' END AS verdict
    FROM (SELECT 'ticket', {_landed("ticket_incr")}, {_history_stats_sql("ticket_hist")}
          UNION ALL SELECT 'account', {_landed("account_incr")}, {_history_stats_sql("account_hist")}
          UNION ALL SELECT 'charge', {_landed("charge_incr")}, NULL, NULL, NULL
          UNION ALL SELECT 'asset', 0, 0, {_history_stats_sql("asset_hist")}
         ) sizes(table_name, landed_rows, landed_files, history_rows, bad_flag_rows, last_update_dt)"""

LOAD_RUN_SUMMARY = f"""
    SELECT *, new_rows / nullif(total_rows, 0) AS new_share
    FROM (SELECT batch_id, table_name, min(sys_inserted_dt) AS run_dt, count(DISTINCT dest_file_name) AS files,
                 {_rows("CTAS New Row")} AS new_rows, {_rows("CTAS No Change")} AS unchanged_rows,
                 {_rows("Duplicate In External Files")} AS duplicate_rows,
                 {_rows("Deleted From Source")} AS deleted_rows, sum(l.total_rows)::BIGINT AS total_rows
          FROM load_counts_log l GROUP BY ALL)"""

RETRIED_RUNS = """
    WITH runs AS (
        SELECT batch_id, table_name, min(sys_inserted_dt) AS run_dt, list(DISTINCT dest_file_name) AS names
        FROM load_counts_log WHERE table_name IS NOT NULL AND dest_file_name IS NOT NULL GROUP BY ALL)
    SELECT r.batch_id, r.table_name, r.run_dt, len(r.names) AS files, s.batch_id AS retry_batch_id, s.run_dt AS retry_dt
    FROM runs r JOIN runs s ON s.table_name = r.table_name AND s.run_dt > r.run_dt AND list_has_all(s.names, r.names)
    QUALIFY row_number() OVER (PARTITION BY r.batch_id, r.table_name ORDER BY s.run_dt, s.batch_id) = 1"""

LOAD_COUNTS_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(table_name, environment_name, load_month)))::INT AS detail_level,
           table_name, environment_name, load_month, count(DISTINCT batch_id) AS runs,
           sum(l.total_rows)::BIGINT AS total_rows, {_rows("CTAS New Row")} AS new_rows
    FROM (SELECT *, date_trunc('month', sys_inserted_dt)::DATE AS load_month FROM {FINAL_ATTEMPTS}) l
    GROUP BY ROLLUP (table_name, environment_name, load_month) HAVING count(*) > 0"""

RECONCILE_LOG_HISTORY = """
    SELECT coalesce(l.dt, h.dt) AS run_dt, coalesce(l.file, h.file) AS file_name,
           coalesce(l.n, 0)::BIGINT AS logged_rows, coalesce(h.n, 0) AS stored_rows
    FROM (SELECT sys_inserted_dt AS dt, dest_file_name AS file, sum(total_rows) AS n FROM load_counts_log
          WHERE table_name = 'ticket' AND count_desc = 'CTAS New Row' GROUP BY ALL) l
    FULL JOIN (SELECT sys_effective_from_dt AS dt, sys_file_name AS file, count(*) AS n FROM ticket_hist GROUP BY ALL) h
      ON l.dt = h.dt AND l.file IS NOT DISTINCT FROM h.file
    WHERE logged_rows <> stored_rows"""

MISSING_LOAD_DAYS = """
    WITH present AS (
        SELECT DISTINCT table_name, environment_name, sys_inserted_dt::DATE AS day FROM load_counts_log
        WHERE table_name IS NOT NULL AND environment_name IS NOT NULL),
    calendar AS (
        SELECT table_name, environment_name,
               unnest(generate_series(min(day), (SELECT max(day) FROM present), INTERVAL 1 DAY))::DATE AS day
        FROM present GROUP BY table_name, environment_name),
    absent AS (
        SELECT *, day - (row_number() OVER (PARTITION BY table_name, environment_name ORDER BY day))::INT AS stretch
        FROM (FROM calendar EXCEPT FROM present))
    SELECT table_name, environment_name, min(day) AS first_missing_date, max(day) AS last_missing_date,
           count(*)::INT AS missing_days, max(day) = (SELECT max(day) FROM present) AS still_missing
    FROM absent GROUP BY table_name, environment_name, stretch"""

LOAD_LATENCY = """
    SELECT sys_environment_name, sys_effective_from_dt::DATE AS load_date, count(*) AS versions,
           avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds,
           count(*) FILTER (micros > 86400000000) AS late_versions
    FROM (SELECT *, epoch_us(sys_effective_from_dt) - epoch_us(sys_file_dt) AS micros FROM ticket_hist) GROUP BY ALL"""

HISTORY_CHURN = f"""
    WITH happenings AS (
        SELECT sys_environment_name, sys_effective_from_dt::DATE AS load_date,
               CASE WHEN n = 1 THEN 'inserted' WHEN after_delete THEN 'returned' ELSE 'updated' END AS kind
        FROM {TICKET_VERSIONS_WITH_LAG}
        UNION ALL
        SELECT sys_environment_name, sys_updated_dt::DATE, 'deleted' FROM ticket_hist WHERE sys_source_deleted_ind = 1)
    SELECT *, (sum(inserted + returned - deleted) OVER w)::BIGINT AS live_keys,
           (sum(inserted + returned + updated) OVER w)::BIGINT AS stored_versions
    FROM (SELECT sys_environment_name, load_date, count(*) FILTER (kind = 'inserted') AS inserted,
                 count(*) FILTER (kind = 'returned') AS returned, count(*) FILTER (kind = 'updated') AS updated,
                 count(*) FILTER (kind = 'deleted') AS deleted
          FROM happenings GROUP BY ALL)
    WINDOW w AS (PARTITION BY sys_environment_name ORDER BY load_date)"""
