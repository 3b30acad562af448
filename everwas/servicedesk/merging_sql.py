"""DuckDB SQL equivalents of the jobs in `everwas.servicedesk.merging`."""

from everwas.servicedesk.tables_sql import (
    KEYS,
    NOW,
    deletes,
    load,
    rank_by_key,
    same,
    select_formatted_history,
    winners,
)

_TICKET_LOAD_CTES = f"WITH {load('m', 'ticket')}"
_ACCOUNT_LOAD_CTES = f"WITH {load('m', 'account')}"
_TICKET_JOIN_CONDITION = same(KEYS["ticket"], "h", "i")
_ACCOUNT_JOIN_CONDITION = same(KEYS["account"], "h", "i")
_IS_SEEN = f"EXISTS (FROM ticket_hist h WHERE {_TICKET_JOIN_CONDITION} AND h.ts = i.ts)"
_IS_STALE = f"EXISTS (FROM ticket_hist h WHERE {_TICKET_JOIN_CONDITION} AND h.sys_file_dt >= i.sys_file_dt)"
_IS_DELETED = f"EXISTS (FROM ({deletes('ticket')}) h WHERE {_TICKET_JOIN_CONDITION})"
_CHANGED_VERSIONS = "(FROM m_candidate EXCEPT ALL FROM ticket_hist)"
_AUDIT_COUNTS = f"""
    SELECT 'batch-1' AS batch_id, sys_file_name AS dest_file_name, sys_environment_name AS environment_name,
           sys_table_name AS table_name, sys_source_system_name AS source_system_name, count_desc,
           count(*) AS total_rows, {NOW} AS sys_inserted_dt, 'run-1' AS sys_inserted_by,
           'parent-1' AS parent_pipeline_run_id
    FROM m_labels GROUP BY ALL"""


def _normalize_text_sql(expr: str) -> str:
    return f"translate(rtrim({expr}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _with_normalized_environment_sql(table: str) -> str:
    return f"(SELECT *, {_normalize_text_sql('sys_environment_name')} AS place FROM {table})"


RANK_ARRIVALS = rank_by_key("ticket")

LATEST_PER_KEY = winners("account")

SUPERSEDED_ROWS = f"""
    WITH numbered AS ({rank_by_key("ticket")})
    SELECT i.ticket_key, i.sys_environment_name, i.key_sequence_num, i.ts, i.sys_file_name, i.sys_file_dt,
           w.ts AS winner_ts,
           CASE WHEN i.ts = w.ts THEN 'same_as_winner' WHEN {_IS_SEEN} THEN 'already_stored' ELSE 'lost' END AS fate
    FROM numbered i JOIN numbered w ON {same(KEYS["ticket"], "w", "i")}
    WHERE w.key_sequence_num = 1 AND i.key_sequence_num > 1"""

DELETES_FROM_ID_LOG = (
    f"SELECT * EXCLUDE (feed) FROM ({deletes('ticket')}) WHERE feed = 'id_log'"
)

DELETES_FROM_SYNC_LOG = (
    f"SELECT * EXCLUDE (feed) FROM ({deletes('ticket')}) WHERE feed = 'sync_log'"
)

COLLECT_DELETES = f"SELECT * EXCLUDE (sys_file_dt) FROM ({deletes('ticket')})"

DETECT_CHANGES = f"""
    SELECT h.ticket_key, h.sys_environment_name, sys_effective_from_dt, h.ts, h.sys_file_name, h.sys_file_dt
    FROM ticket_hist h SEMI JOIN ticket_incr i ON {_TICKET_JOIN_CONDITION} AND i.ts <> h.ts AND i.sys_file_dt > h.sys_file_dt
    WHERE sys_current_ind = 1"""

DROP_SEEN_VERSIONS = f"FROM ticket_incr i WHERE NOT {_IS_SEEN}"

DROP_STALE_ARRIVALS = f"FROM ticket_incr i WHERE NOT {_IS_STALE}"

DROP_DELETED_KEYS = f"FROM ticket_incr i WHERE NOT {_IS_DELETED}"

SCREEN_ARRIVALS = f"""
    SELECT *, NOT (is_seen OR is_stale OR is_deleted) AS passes
    FROM (SELECT ticket_key, sys_environment_name, ts, sys_file_name, sys_file_dt, sys_extract_run_id,
                 {_IS_SEEN} AS is_seen, {_IS_STALE} AS is_stale, {_IS_DELETED} AS is_deleted
          FROM ticket_incr i)"""

CARRY_CURRENT = f"{_TICKET_LOAD_CTES} {select_formatted_history('(FROM m_candidate INTERSECT ALL FROM ticket_hist)')} WHERE sys_current_ind = 1"

CARRY_CLOSED = f"{select_formatted_history('ticket_hist')} WHERE sys_current_ind = 0"

MERGE_CHANGE_SET = f"{_TICKET_LOAD_CTES} {select_formatted_history(_CHANGED_VERSIONS)}"

OPEN_VERSIONS = f"{MERGE_CHANGE_SET} WHERE sys_updated_by = 'CTAS Insert'"

CLOSE_UPDATED = f"{MERGE_CHANGE_SET} WHERE sys_updated_by = 'CTAS Update'"

CLOSE_DELETED = f"{MERGE_CHANGE_SET} WHERE sys_updated_by = 'CTAS Delete'"

MERGE_HISTORY = f"{_ACCOUNT_LOAD_CTES} {select_formatted_history('m_candidate')}"

_COLLATED_DELETES = f"""
    SELECT cachedel_table_key AS account_key, place
    FROM {_with_normalized_environment_sql("id_log")} JOIN {_with_normalized_environment_sql("table_ids")} USING (place)
    WHERE cachedel_tblid_key = tblid_key AND {_normalize_text_sql("tblid_name")} = 'account'
    UNION ALL
    SELECT fpsynch_record_key, place FROM {_with_normalized_environment_sql("sync_log")}
    WHERE fpsynch_type = 0 AND {_normalize_text_sql("fpsynch_table_name")} = 'account'"""

_COLLATED_LOAD = load(
    "m",
    "account",
    _with_normalized_environment_sql("account_hist"),
    _with_normalized_environment_sql("account_incr"),
    deleted=_COLLATED_DELETES,
    key="account_key, place",
)

MERGE_COLLATED_KEYS = f"WITH {_COLLATED_LOAD} {select_formatted_history('(SELECT * EXCLUDE (place) FROM m_candidate)')}"

_EFFECTIVE_DELETES = f"""
    FROM ({deletes("ticket")}) i ANTI JOIN (FROM ticket_hist UNION ALL BY NAME FROM ticket_incr) h
      ON {_TICKET_JOIN_CONDITION} AND h.sys_file_dt > i.sys_file_dt"""

MERGE_TIMED_DELETES = f"WITH {load('m', 'ticket', deleted=_EFFECTIVE_DELETES)} {select_formatted_history('m_candidate')}"

CLASSIFY_ARRIVALS = f"""{_ACCOUNT_LOAD_CTES}
    SELECT account_key, sys_file_name, sys_environment_name, sys_table_name, sys_source_system_name, count_desc
    FROM m_labels"""

COUNT_LOAD = f"{_ACCOUNT_LOAD_CTES} {_AUDIT_COUNTS}"

APPEND_LOAD_LOG = f"{_TICKET_LOAD_CTES} FROM load_counts_log UNION ALL {_AUDIT_COUNTS}"

DUPLICATE_CURRENT_KEYS = f"{_ACCOUNT_LOAD_CTES} FROM m_duplicated"

RECONCILE_COUNTS = f"{_ACCOUNT_LOAD_CTES} FROM m_miscounted"

DIAGNOSE_BLOCKED_KEYS = f"""{_ACCOUNT_LOAD_CTES},
    landed AS (
        SELECT *, count(*) OVER (PARTITION BY {KEYS["account"]}) AS landed_rows FROM m_ranked
        QUALIFY key_sequence_num = 1),
    counted AS (
        SELECT *, (SELECT count(*) FROM m_candidate h WHERE {_ACCOUNT_JOIN_CONDITION} AND sys_current_ind = 1) AS open_after,
               (SELECT count(*) FROM account_hist h WHERE {_ACCOUNT_JOIN_CONDITION} AND sys_current_ind = 1) AS open_before,
               EXISTS (FROM account_hist h WHERE {_ACCOUNT_JOIN_CONDITION} AND sys_current_ind = 1 AND h.ts = i.ts) AS was_open,
               EXISTS (FROM m_deletes h WHERE {_ACCOUNT_JOIN_CONDITION}) AS deleted
        FROM landed i)
    SELECT account_key, sys_environment_name,
           CASE WHEN account_key IS NULL OR sys_environment_name IS NULL THEN 'null_key'
                WHEN open_after > 1 THEN 'several_current'
                WHEN deleted OR open_after = 1 THEN NULL
                WHEN open_before = 0 THEN 'only_closed_versions'
                WHEN was_open THEN 'closed_by_loser'
                ELSE 'old_version_returned' END AS cause,
           landed_rows, ts AS winner_ts, sys_file_name AS winner_file_name
    FROM counted WHERE cause IS NOT NULL"""
