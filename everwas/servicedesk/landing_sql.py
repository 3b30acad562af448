"""DuckDB SQL equivalents of the jobs in `everwas.servicedesk.landing`."""

from everwas.servicedesk.tables_sql import ATTRIBUTES, KEYS, deletes, same


def _parse_integer_sql(field_index: int, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match(f[{field_index}], '-?[0-9]+'), try_cast(f[{field_index}] AS {sql_type}), NULL)"


def _time(expr: str, pattern: str) -> str:
    parsed = f"try_strptime({expr}, '{pattern}')"
    return f"if(strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0, {parsed}, NULL)"


_FILE_TIMESTAMP = (
    r"regexp_extract(file_path, '^ticket/[^/]+/([0-9]{8}T[0-9]{6})_[0-9]+\.txt$', 1)"
)

VALIDATED_LINES = f"""(
    SELECT *, CASE WHEN sys_file_dt IS NULL THEN 'bad_path'
                   WHEN len(f) <> 9 THEN 'field_count'
                   WHEN f[1] = '' OR f[2] = '' THEN 'missing_value'
                   WHEN ticket_key IS NULL OR ts IS NULL OR f[3] <> '' AND account_key IS NULL
                     OR f[5] <> '' AND priority IS NULL OR f[7] <> '' AND estimate_cents IS NULL
                     OR f[8] <> '' AND opened_dt IS NULL THEN 'bad_value' END AS reason
    FROM (SELECT {_parse_integer_sql(1)} AS ticket_key, {_parse_integer_sql(2)} AS ts, {_parse_integer_sql(3)} AS account_key,
                 nullif(f[4], '') AS status, {_parse_integer_sql(5, "INT")} AS priority, nullif(f[6], '') AS technician,
                 {_parse_integer_sql(7)} AS estimate_cents, {_time("f[8]", "%Y-%m-%d %H:%M:%S")} AS opened_dt,
                 nullif(f[9], '') AS notes, {_time(_FILE_TIMESTAMP, "%Y%m%dT%H%M%S")} AS sys_file_dt, *
          FROM (SELECT *, string_split(line_text, '|') AS f FROM ticket_files
                WHERE NOT starts_with(line_text, 'ticket_key|'))))"""

READ_LANDING = "FROM ticket_incr"

LAND_EXTRACT_FILES = f"""
    SELECT ticket_key, ts, {ATTRIBUTES["ticket"]}, file_path AS sys_file_name, sys_file_dt,
           split_part(file_path, '/', 2) AS sys_environment_name, 'servicedesk' AS sys_source_system_name,
           'ticket' AS sys_table_name, 'extract_ticket' AS sys_extract_job_name,
           'extract-20240406' AS sys_extract_run_id
    FROM {VALIDATED_LINES} WHERE reason IS NULL"""

QUARANTINE_EXTRACT_LINES = f"SELECT file_path, line_text, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"

ROUTE_DELETES = """
    SELECT table_name, record_key, sys_environment_name, count(*) FILTER (by_id) AS id_entries,
           count(*) FILTER (NOT by_id) AS sync_entries, max(sys_file_dt) AS last_entry_dt
    FROM (SELECT tblid_name AS table_name, cachedel_table_key AS record_key, sys_environment_name, sys_file_dt,
                 true AS by_id
          FROM id_log JOIN (SELECT DISTINCT * FROM table_ids) USING (sys_environment_name)
          WHERE cachedel_tblid_key = tblid_key
          UNION ALL
          SELECT fpsynch_table_name, fpsynch_record_key, sys_environment_name, sys_file_dt, false
          FROM sync_log WHERE fpsynch_type = 0)
    WHERE table_name IS NOT NULL AND record_key IS NOT NULL AND sys_environment_name IS NOT NULL
    GROUP BY ALL"""

_TICKET_JOIN_CONDITION = same(KEYS["ticket"], "r", "d")

DELETE_FEED_AUDIT = f"""
    SELECT *, CASE WHEN EXISTS (FROM ticket_hist r WHERE {_TICKET_JOIN_CONDITION} AND sys_current_ind = 1) THEN 'pending'
                   WHEN EXISTS (FROM ticket_hist r WHERE {_TICKET_JOIN_CONDITION}) THEN 'applied'
                   ELSE 'never_loaded' END AS delete_state,
           (SELECT count(*) FROM ticket_incr r WHERE {_TICKET_JOIN_CONDITION}) AS blocked_rows,
           (SELECT count(*) FROM ticket_incr r WHERE {_TICKET_JOIN_CONDITION} AND r.sys_file_dt > d.last_delete_dt) AS later_rows
    FROM (SELECT {KEYS["ticket"]}, bool_or(feed = 'id_log') AS in_id_log, bool_or(feed = 'sync_log') AS in_sync_log,
                 max(sys_file_dt) AS last_delete_dt
          FROM ({deletes("ticket")}) WHERE ticket_key IS NOT NULL AND sys_environment_name IS NOT NULL
          GROUP BY ALL) d"""

PROFILE_LANDING = """
    SELECT sys_file_name, count(*) AS landed_rows,
           count(*) FILTER (account_key IS NULL OR sys_environment_name IS NULL) AS null_key_rows,
           count(*) FILTER (ts IS NULL) AS null_token_rows, count(*) FILTER (sys_file_dt IS NULL) AS null_time_rows,
           count(DISTINCT account_key || '/' || sys_environment_name) AS distinct_keys,
           count(DISTINCT sys_extract_run_id) AS extract_runs,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (sys_extract_run_id) FROM account_incr) u
                       WHERE u.sys_file_name IS NOT DISTINCT FROM i.sys_file_name) AS repeated_rows
    FROM account_incr i GROUP BY sys_file_name"""

TIED_WINNERS = f"""
    SELECT {KEYS["ticket"]}, sys_file_dt, count(*) AS tied_rows, count(DISTINCT ts) AS tied_tokens,
           count(DISTINCT sys_file_name) AS tied_files, max(ts) AS chosen_ts
    FROM (FROM ticket_incr QUALIFY sys_file_dt = max(sys_file_dt) OVER (PARTITION BY {KEYS["ticket"]}))
    GROUP BY ALL HAVING tied_tokens > 1"""

_CHANGED_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in ATTRIBUTES["ticket"].split(", ")
)

SILENT_PAYLOAD_CHANGES = f"""
    SELECT {KEYS["ticket"]}, ts, count(*) AS payloads, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns
    FROM (SELECT DISTINCT {KEYS["ticket"]}, ts, {ATTRIBUTES["ticket"]}
          FROM (FROM ticket_incr UNION ALL BY NAME FROM ticket_hist))
    GROUP BY ALL HAVING payloads > 1"""

REPROCESSED_FILES = """
    SELECT sys_file_name, landed_rows, count(DISTINCT batch_id) AS earlier_runs,
           min(sys_inserted_dt) AS first_logged_dt, max(sys_inserted_dt) AS last_logged_dt
    FROM (SELECT sys_file_name, count(*) AS landed_rows FROM ticket_incr GROUP BY ALL)
    JOIN load_counts_log ON dest_file_name = sys_file_name AND table_name = 'ticket'
    GROUP BY ALL"""

DISTRIBUTION_SKEW = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, sum(n)::BIGINT AS total_rows,
               count(*) AS distinct_values, sum(if(v IS NULL, n, 0))::BIGINT AS null_rows, max(n) AS top_value_rows,
               max(n) / sum(n) AS top_share
        FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY ALL) HAVING count(*) > 0"""
    for table in ("ticket_incr", "ticket_hist")
    for column in (
        "ticket_key",
        "account_key",
        "ts",
        "sys_environment_name",
        "sys_file_name",
    )
)

UNRESOLVED_DELETES = """
    SELECT *, CASE WHEN record_key IS NULL THEN 'null_key' WHEN sys_environment_name IS NULL THEN 'null_environment'
                   WHEN table_name IS NULL THEN 'unknown_table' END AS reason
    FROM (SELECT tblid_name AS table_name, cachedel_table_key AS record_key, l.sys_environment_name, sys_file_dt,
                 'id_log' AS feed
          FROM id_log l LEFT JOIN (SELECT DISTINCT * FROM table_ids WHERE tblid_name IS NOT NULL) t
            ON cachedel_tblid_key = tblid_key AND l.sys_environment_name = t.sys_environment_name
          UNION ALL
          SELECT fpsynch_table_name, fpsynch_record_key, sys_environment_name, sys_file_dt, 'sync_log'
          FROM sync_log WHERE fpsynch_type = 0)
    WHERE reason IS NOT NULL"""

RETURNING_TOKENS = f"""
    WITH tokens AS (
        SELECT {KEYS["account"]}, sys_file_dt, max(ts) AS ts
        FROM (SELECT {KEYS["account"]}, sys_file_dt, ts FROM (FROM account_hist UNION ALL BY NAME FROM account_incr))
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
    SELECT {KEYS["account"]}, ts, count(*) AS appearances, min(sys_file_dt) AS first_from_dt,
           max(sys_file_dt) AS last_from_dt
    FROM (FROM tokens QUALIFY ts IS DISTINCT FROM lag(ts) OVER (PARTITION BY {KEYS["account"]} ORDER BY sys_file_dt))
    GROUP BY ALL HAVING appearances > 1"""

MISSING_FROM_FULL_EXTRACT = """
    SELECT ticket_key, line_no, sys_environment_name, max(sys_file_dt) AS last_seen_dt, extract_dt
    FROM charge_incr ANTI JOIN charge_full USING (ticket_key, line_no, sys_environment_name)
    JOIN (SELECT sys_environment_name, min(sys_file_dt) AS extract_dt FROM charge_full GROUP BY ALL)
        USING (sys_environment_name)
    GROUP BY ALL HAVING last_seen_dt < extract_dt"""
