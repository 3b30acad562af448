"""DuckDB SQL equivalents of the queries in `everwas.servicedesk.upkeep`."""

from everwas.servicedesk.tables_sql import (
    ATTRIBUTES,
    KEYS,
    OPEN_END,
    deletes,
    order_by_desc,
    same,
    select_formatted_history,
    with_deletes_applied,
)

_ASSET_KEY_COLUMNS = "asset_code, sys_environment_name"
_ASSET_JOIN_CONDITION = same(_ASSET_KEY_COLUMNS, "o", "r")
_TICKET_KEY_COLUMNS = KEYS["ticket"]

MATERIALIZE_HISTORY = select_formatted_history("ticket_hist")

APPLY_PENDING_DELETES = with_deletes_applied("account")

_VALIDATION_RULES = {
    "bad_flag": "coalesce(sys_current_ind, -1) NOT IN (0, 1)",
    "several_current": f"""sys_current_ind = 1
        AND EXISTS (FROM once o WHERE {_ASSET_JOIN_CONDITION} AND o.id <> r.id AND o.sys_current_ind = 1)""",
    "flag_end_mismatch": f"sys_current_ind = 1 AND e <> {OPEN_END} OR sys_current_ind = 0 AND e = {OPEN_END}",
    "repeated_token": f"EXISTS (FROM once o WHERE {_ASSET_JOIN_CONDITION} AND o.id <> r.id AND o.ts = r.ts)",
    "bad_interval": "s IS NULL OR e IS NULL OR e < s",
    "overlap": f"""s <= e AND EXISTS (
        FROM once o WHERE {_ASSET_JOIN_CONDITION} AND o.id <> r.id AND o.s <= o.e AND o.s <= r.e AND r.s <= o.e)""",
    "gap": f"""s <= e AND sys_source_deleted_ind IS DISTINCT FROM 1
        AND (SELECT min(o.s) FROM once o WHERE {_ASSET_JOIN_CONDITION} AND o.s <= o.e AND o.s > r.s)
            > e + INTERVAL 4320 MICROSECONDS""",
}

VALIDATE_HISTORY = f"""
    WITH once AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id, sys_effective_from_dt AS s, sys_effective_to_dt AS e
        FROM (SELECT *, count(*) AS copies FROM asset_hist GROUP BY ALL))
    SELECT {_ASSET_KEY_COLUMNS}, 'repeated_row' AS rule, sum(copies - 1)::BIGINT AS bad_rows FROM once WHERE copies > 1 GROUP BY ALL
""" + "".join(
    f" UNION ALL SELECT {_ASSET_KEY_COLUMNS}, '{rule}', count(*) FROM once r WHERE {violation_condition} GROUP BY ALL"
    for rule, violation_condition in _VALIDATION_RULES.items()
)

_LATEST_ASSET_ORDER = order_by_desc(
    "sys_file_dt, ts, account_key, model_name, grade, sys_file_name, sys_source_system_name, sys_table_name,"
    " sys_extract_job_name, sys_effective_to_dt, sys_current_ind, sys_source_deleted_ind, sys_inserted_dt,"
    " sys_inserted_by, sys_updated_dt, sys_updated_by"
)

REPAIR_HISTORY = f"""
    WITH kept AS (
        FROM asset_hist WHERE sys_effective_from_dt IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {_ASSET_KEY_COLUMNS}, sys_effective_from_dt ORDER BY {_LATEST_ASSET_ORDER}) = 1),
    judged AS (
        SELECT *, lead(sys_effective_from_dt) OVER (PARTITION BY {_ASSET_KEY_COLUMNS} ORDER BY sys_effective_from_dt) AS next,
               if(next IS NULL, {OPEN_END},
                  greatest(next - INTERVAL 4320 MICROSECONDS, sys_effective_from_dt)) AS bound,
               coalesce(sys_source_deleted_ind = 1 AND sys_effective_to_dt >= sys_effective_from_dt
                        AND sys_effective_to_dt < {OPEN_END}, false) AS gone
        FROM kept),
    repaired AS (
        SELECT * EXCLUDE (next, bound, gone) REPLACE (
            if(gone, least(bound, sys_effective_to_dt), bound) AS sys_effective_to_dt,
            (next IS NULL AND NOT gone)::INT AS sys_current_ind, gone::INT AS sys_source_deleted_ind)
        FROM judged)
    {select_formatted_history("repaired")}"""

PREVIEW_REPAIR = f"""
    SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
    FROM (SELECT *, true AS is_old FROM ({select_formatted_history("asset_hist")}) UNION ALL SELECT *, false FROM ({REPAIR_HISTORY}))
    GROUP BY ALL HAVING old_copies <> new_copies"""

ROLLBACK_HISTORY = f"""
    WITH remaining AS (FROM ticket_hist WHERE sys_effective_from_dt <= TIMESTAMP '2024-03-15 12:00:00'),
    restored AS (
        FROM remaining WHERE sys_updated_dt <= TIMESTAMP '2024-03-15 12:00:00'
        UNION ALL
        SELECT * REPLACE ({OPEN_END} AS sys_effective_to_dt, 1 AS sys_current_ind, 0 AS sys_source_deleted_ind,
                          sys_effective_from_dt AS sys_updated_dt, 'CTAS Insert' AS sys_updated_by)
        FROM remaining r WHERE r.sys_updated_dt > TIMESTAMP '2024-03-15 12:00:00')
    {select_formatted_history("restored")}"""

_ANY_ATTRIBUTE_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER w"
    for name in ATTRIBUTES["ticket"].split(", ")
)

COMPACT_HISTORY = f"""
    WITH marked AS (
        SELECT *, row_number() OVER w = 1 OR lag(sys_source_deleted_ind) OVER w = 1 OR {_ANY_ATTRIBUTE_CHANGED} AS opens
        FROM ticket_hist WINDOW w AS (PARTITION BY {_TICKET_KEY_COLUMNS} ORDER BY sys_effective_from_dt)),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY {_TICKET_KEY_COLUMNS} ORDER BY sys_effective_from_dt) AS run FROM marked),
    folded AS (
        SELECT * EXCLUDE (opens, run) REPLACE (min(n.sys_effective_from_dt) OVER w AS sys_effective_from_dt),
               count(*) OVER w AS merged_versions
        FROM numbered n WINDOW w AS (PARTITION BY {_TICKET_KEY_COLUMNS}, run)
        QUALIFY n.sys_effective_from_dt = max(n.sys_effective_from_dt) OVER w)
    {select_formatted_history("folded")}"""

ARCHIVE_CLOSED_VERSIONS = select_formatted_history(f"""(
    SELECT *, if(sys_current_ind = 0 AND sys_effective_to_dt < TIMESTAMP '2024-03-01'
                 AND sys_effective_from_dt < max(sys_effective_from_dt) OVER (PARTITION BY {_TICKET_KEY_COLUMNS}),
                 'archive', 'live') AS store,
           if(store = 'archive', date_trunc('month', sys_effective_to_dt)::DATE, NULL) AS archive_month
    FROM ticket_hist)""")

ERASE_DELETED_ACCOUNTS = select_formatted_history(f"""(
    SELECT * EXCLUDE (gone) REPLACE (if(gone, NULL, account_name) AS account_name,
                                     if(gone, NULL, contact_email) AS contact_email)
    FROM (SELECT *, arg_max(sys_source_deleted_ind, sys_effective_from_dt) OVER (PARTITION BY {KEYS["account"]}) = 1
                    OR EXISTS (FROM ({deletes("account")}) d WHERE {same(KEYS["account"], "d", "h")}) AS gone
          FROM account_hist h))""")
