"""DuckDB SQL fragments shared by the `<topic>_sql` modules.

The SQL favors simplicity over scalability so that it can serve as an independent reference
for validating the Spark results.
"""

NOW = "TIMESTAMP '2024-04-07'"
OPEN_END = "TIMESTAMP '9999-12-31'"

KEYS = {
    "ticket": "ticket_key, sys_environment_name",
    "account": "account_key, sys_environment_name",
    "charge": "ticket_key, line_no, sys_environment_name",
}
ATTRIBUTES = {
    "ticket": "account_key, status, priority, technician, estimate_cents, opened_dt, notes",
    "account": "parent_account_key, account_name, segment, territory, credit_limit_cents, contact_email",
    "charge": "account_key, charge_type, amount_cents, booked_dt",
}
EMPTY_CHARGE_DELETES = f"SELECT {KEYS['charge']} FROM charge_incr WHERE false"


def format_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f')"


def select_formatted_history(history: str) -> str:
    """Build a query for all history columns, with the effective-to timestamp formatted as a string."""
    return f"SELECT * REPLACE ({format_timestamp('sys_effective_to_dt')} AS sys_effective_to_dt) FROM {history}"


def order_by_desc(columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def same(key: str, left_alias: str, right_alias: str) -> str:
    return " AND ".join(
        f"{left_alias}.{name} = {right_alias}.{name}" for name in key.split(", ")
    )


def rank_by_key(table: str, batch: str | None = None, key: str | None = None) -> str:
    order_by = order_by_desc(
        f"sys_file_dt, ts, sys_file_name, sys_extract_run_id, {ATTRIBUTES[table]},"
        " sys_environment_name, sys_source_system_name, sys_table_name, sys_extract_job_name"
    )
    return f"""SELECT *, row_number() OVER (PARTITION BY {key or KEYS[table]} ORDER BY {order_by})::INT AS key_sequence_num
               FROM {batch or table + "_incr"}"""


def winners(table: str) -> str:
    return f"SELECT * EXCLUDE (key_sequence_num) FROM ({rank_by_key(table)}) WHERE key_sequence_num = 1"


def deletes(table: str) -> str:
    return f"""
        SELECT record AS {table}_key, sys_environment_name, sys_file_dt, feed FROM (
            SELECT tblid_name AS name, cachedel_table_key AS record, l.sys_environment_name, sys_file_dt,
                   'id_log' AS feed
            FROM id_log l JOIN table_ids t
              ON cachedel_tblid_key = tblid_key AND l.sys_environment_name = t.sys_environment_name
            UNION ALL
            SELECT fpsynch_table_name, fpsynch_record_key, sys_environment_name, sys_file_dt, 'sync_log'
            FROM sync_log WHERE fpsynch_type = 0)
        WHERE name = '{table}'"""


def select_as_of(table: str, timestamp: str) -> str:
    return f"""
        SELECT * FROM {table}_hist WHERE TIMESTAMP '{timestamp}' BETWEEN sys_effective_from_dt AND sys_effective_to_dt
        QUALIFY row_number() OVER (PARTITION BY {KEYS[table]} ORDER BY sys_effective_from_dt DESC) = 1"""


def opened(query: str, run_time: str) -> str:
    """Build a query that converts landed rows into new current versions."""
    return f"""
        SELECT * EXCLUDE (sys_extract_run_id), {run_time} AS sys_effective_from_dt, {OPEN_END} AS sys_effective_to_dt,
               1 AS sys_current_ind, 0 AS sys_source_deleted_ind, {run_time} AS sys_inserted_dt,
               sys_extract_run_id AS sys_inserted_by, {run_time} AS sys_updated_dt, 'CTAS Insert' AS sys_updated_by
        FROM ({query})"""


def closed(query: str, run_time: str) -> str:
    """Build a query that closes versions with a non-null `action` and leaves the rest unchanged."""
    return f"""
        SELECT * EXCLUDE (action) REPLACE (
            if(action IS NULL, sys_effective_to_dt, {run_time} - INTERVAL 4320 MICROSECONDS) AS sys_effective_to_dt,
            if(action IS NULL, sys_current_ind, 0) AS sys_current_ind,
            if(action IS NULL, sys_source_deleted_ind, (action = 'CTAS Delete')::INT) AS sys_source_deleted_ind,
            if(action IS NULL, sys_updated_dt, {run_time}) AS sys_updated_dt,
            coalesce(action, sys_updated_by) AS sys_updated_by)
        FROM ({query})"""


def with_deletes_applied(table: str) -> str:
    delete_condition = (
        f"EXISTS (FROM ({deletes(table)}) d WHERE {same(KEYS[table], 'd', 'h')})"
    )
    versions_with_action = f"SELECT *, if(sys_current_ind = 1 AND {delete_condition}, 'CTAS Delete', NULL) AS action FROM {table}_hist h"
    return select_formatted_history(f"({closed(versions_with_action, NOW)})")


EMPTY_CHARGE_HISTORY = f"({opened('FROM charge_incr WHERE false', NOW)})"


def load(
    name: str,
    table: str,
    history: str | None = None,
    batch: str | None = None,
    hour: int = 0,
    deleted: str | None = None,
    key: str | None = None,
) -> str:
    """Build the `<name>_...` CTEs for one load, including batch, deletes, ranked, candidate, labels, verdict, after."""
    key = key or KEYS[table]
    run_time = f"({NOW} + INTERVAL {hour} HOURS)"
    history = history or (
        EMPTY_CHARGE_HISTORY if table == "charge" else f"{table}_hist"
    )
    deleted = deleted or (EMPTY_CHARGE_DELETES if table == "charge" else deletes(table))

    def key_exists_in(source: str, condition: str = "true") -> str:
        return f"EXISTS (FROM {source} o WHERE {same(key, 'o', 'r')} AND ({condition}))"

    versions_with_action = f"""
        SELECT *, CASE WHEN sys_current_ind = 0 THEN NULL
                       WHEN {key_exists_in(f"{name}_deletes")} THEN 'CTAS Delete'
                       WHEN {key_exists_in(f"{name}_batch", "o.ts <> r.ts AND o.sys_file_dt > r.sys_file_dt")} THEN 'CTAS Update'
                  END AS action
        FROM {history} r WHERE sys_current_ind IN (0, 1)"""
    rows_to_insert = f"""
        SELECT * EXCLUDE (key_sequence_num) FROM {name}_ranked r
        WHERE key_sequence_num = 1
          AND NOT ({key_exists_in(f"{name}_deletes")} OR {key_exists_in(history, "o.ts = r.ts OR o.sys_file_dt >= r.sys_file_dt")})"""
    current_versions = f"(FROM {name}_candidate WHERE sys_current_ind = 1)"
    return f"""
        {name}_batch AS MATERIALIZED (FROM {batch or table + "_incr"}),
        {name}_deletes AS MATERIALIZED ({deleted}),
        {name}_ranked AS MATERIALIZED ({rank_by_key(table, f"{name}_batch", key)}),
        {name}_candidate AS MATERIALIZED ({closed(versions_with_action, run_time)} UNION ALL BY NAME {opened(rows_to_insert, run_time)}),
        {name}_labels AS MATERIALIZED (
            FROM (SELECT *, unnest(if(key_sequence_num > 1, ['Duplicate In External Files'], [
                      if({key_exists_in(current_versions, f"o.sys_updated_dt = {run_time}")}, 'CTAS New Row', NULL),
                      if({key_exists_in(current_versions, f"o.sys_updated_dt <> {run_time}")}, 'CTAS No Change', NULL),
                      if({key_exists_in(f"{name}_deletes")}, 'Deleted From Source', NULL)])) AS count_desc
                  FROM {name}_ranked r)
            WHERE count_desc IS NOT NULL),
        {name}_miscounted AS (
            SELECT sys_file_name, sum(landed)::BIGINT AS landed_rows, sum(1 - landed)::BIGINT AS logged_rows
            FROM (SELECT sys_file_name, 1 AS landed FROM {name}_batch
                  UNION ALL SELECT sys_file_name, 0 FROM {name}_labels)
            GROUP BY ALL HAVING landed_rows <> logged_rows),
        {name}_duplicated AS (
            SELECT {key}, count(*) AS current_rows FROM {current_versions} GROUP BY ALL HAVING current_rows > 1),
        {name}_verdict AS MATERIALIZED (
            SELECT CASE WHEN NOT EXISTS (FROM {name}_batch) THEN 'empty'
                        WHEN EXISTS (FROM {name}_duplicated) THEN 'duplicate_keys'
                        WHEN EXISTS (FROM {name}_miscounted) THEN 'count_mismatch'
                        ELSE 'published' END AS outcome),
        {name}_after AS MATERIALIZED (
            FROM {name}_candidate WHERE {published(name)}
            UNION ALL BY NAME FROM {history} WHERE NOT {published(name)})"""


def published(name: str) -> str:
    return f"(SELECT outcome = 'published' FROM {name}_verdict)"


# SQL has no loops, so a series of loads is unrolled for this many extract runs.
NUM_SERIES_LOADS = 8


def build_load_series_ctes(table: str) -> str:
    """Build `load` CTEs per extract run, named `run0`, `run1` and so on. Loads after a failure get an empty batch."""
    numbered_rows = f"SELECT *, dense_rank() OVER (ORDER BY sys_extract_run_id) - 1 AS n FROM {table}_incr"
    ctes = [
        load(
            "run0",
            table,
            batch=f"(SELECT * EXCLUDE (n) FROM ({numbered_rows}) WHERE n = 0)",
        )
    ]
    for n in range(1, NUM_SERIES_LOADS):
        batch = f"(SELECT * EXCLUDE (n) FROM ({numbered_rows}) WHERE n = {n} AND {published(f'run{n - 1}')})"
        ctes.append(load(f"run{n}", table, f"run{n - 1}_after", batch, hour=n))
    return ",".join(ctes)


def select_history_after_series(table: str) -> str:
    return f"WITH {build_load_series_ctes(table)} {select_formatted_history(f'run{NUM_SERIES_LOADS - 1}_after')}"
