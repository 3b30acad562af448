"""DuckDB SQL equivalents of the jobs in `everwas.servicedesk.loading`."""

from everwas.servicedesk.landing_sql import (
    LAND_EXTRACT_FILES,
    MISSING_FROM_FULL_EXTRACT,
)
from everwas.servicedesk.tables_sql import (
    KEYS,
    NOW,
    select_history_after_series,
    load,
    published,
    same,
    select_formatted_history,
    winners,
)

_COMPLETE_ACCOUNTS = """(
    FROM account_incr
    WHERE account_key IS NOT NULL AND sys_environment_name IS NOT NULL
      AND ts IS NOT NULL AND sys_file_dt IS NOT NULL)"""


def _load_report_sql(prefix: str, label_expr: str) -> str:
    return f"""
        SELECT {label_expr}, outcome, (SELECT count(*) FROM {prefix}_batch) AS landed_rows,
               (SELECT count(*) FROM {prefix}_labels) AS logged_rows, (SELECT count(*) FROM {prefix}_after) AS history_rows,
               (SELECT count(*) FROM {prefix}_after WHERE sys_current_ind = 1) AS current_rows,
               (SELECT count(*) FROM {prefix}_batch WHERE NOT {published(prefix)}) AS landing_rows_left
        FROM {prefix}_verdict"""


def _audit_log_sql(prefix: str, table: str) -> str:
    return f"""
        SELECT 'batch-{table}', sys_file_name, sys_environment_name, sys_table_name, sys_source_system_name, count_desc,
               count(*), {NOW}, 'run-{table}', 'parent-1', outcome
        FROM {prefix}_labels, {prefix}_verdict GROUP BY ALL"""


MATERIALIZE = winners("ticket")

RUN_LOAD = f"WITH {load('m', 'ticket')} {select_formatted_history('m_after')}"

PUBLISH_HISTORY = RUN_LOAD

LOAD_BUCKETED_HISTORY = RUN_LOAD

LOAD_AFTER_ARCHIVE = RUN_LOAD

LOAD_KEEPING_LAYOUT = f"""
    SELECT *, 'sys_current_ind' AS partitioned_by, 'ticket_key' AS distributed_by,
           'sys_effective_from_dt,ticket_key' AS ordered_by
    FROM ({RUN_LOAD})"""

LOAD_FROM_FILES = f"WITH {load('m', 'ticket', batch=f'({LAND_EXTRACT_FILES})')} {select_formatted_history('m_after')}"

INITIAL_LOAD = f"WITH {load('m', 'charge')} {select_formatted_history('m_after')}"

LOAD_FULL_EXTRACT = f"""
    WITH {load("one", "charge")},
         {load("two", "charge", "one_after", "charge_full", hour=1, deleted=MISSING_FROM_FULL_EXTRACT)}
    {select_formatted_history("two_after")}"""

CONSUME_BATCH = f"""
    WITH {load("m", "charge")}
    SELECT 'charge_hist' AS table_name, count(*) AS "rows" FROM m_after
    UNION ALL SELECT 'charge_incr', count(*) FROM m_batch WHERE NOT {published("m")}
    UNION ALL SELECT 'load_counts_log', count(*) + (SELECT count(*) FROM load_counts_log)
    FROM (SELECT DISTINCT sys_file_name, sys_environment_name, sys_table_name, sys_source_system_name, count_desc
          FROM m_labels)"""

LOAD_TABLES = f"""
    WITH {load("t", "ticket")}, {load("a", "account")}, {load("c", "charge")}
    {_load_report_sql("t", "'ticket' AS table_name")}
    UNION ALL {_load_report_sql("a", "'account'")} UNION ALL {_load_report_sql("c", "'charge'")}"""

LOAD_FROM_SEPARATE_CALLERS = f"""
    WITH {load("t", "ticket")}, {load("a", "account")}, {load("c", "charge")}
    SELECT *, NULL::VARCHAR AS outcome FROM load_counts_log
    UNION ALL {_audit_log_sql("t", "ticket")} UNION ALL {_audit_log_sql("a", "account")} UNION ALL {_audit_log_sql("c", "charge")}"""

LOAD_BACKLOG = select_history_after_series("charge")

_ACCOUNT_JOIN_CONDITION = same(KEYS["account"], "h", "i")
_UNBLOCKED_ACCOUNTS = f"""(
    FROM trial_batch i
    WHERE CASE (SELECT count(*) FROM trial_candidate h WHERE {_ACCOUNT_JOIN_CONDITION} AND sys_current_ind = 1)
          WHEN 1 THEN true WHEN 0 THEN EXISTS (FROM trial_deletes h WHERE {_ACCOUNT_JOIN_CONDITION}) ELSE false END)"""

LOAD_WITH_QUARANTINE = f"""
    WITH {load("trial", "account", batch=_COMPLETE_ACCOUNTS)}, {load("m", "account", batch=_UNBLOCKED_ACCOUNTS)}
    {select_formatted_history("m_after")}"""

LOAD_ABORT_AND_RETRY = f"""
    WITH {load("one", "account")},
         {load("two", "account", "one_after", f"(FROM {_COMPLETE_ACCOUNTS} WHERE NOT {published('one')})", hour=1)}
    {_load_report_sql("one", "1 AS attempt")} UNION ALL {_load_report_sql("two", "2")}"""

LOAD_RESUME_AFTER_STOP = (
    f"WITH {load('m', 'ticket', hour=1)} {select_formatted_history('m_after')}"
)

LOAD_REPLAY = f"""
    WITH {load("one", "ticket")}, {load("two", "ticket", "one_after", hour=1)}
    SELECT run_no, sys_file_name AS dest_file_name, count_desc, count(*) AS total_rows
    FROM (SELECT 1 AS run_no, * FROM one_labels UNION ALL SELECT 2, * FROM two_labels) GROUP BY ALL"""
