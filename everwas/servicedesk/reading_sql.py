"""DuckDB reference queries for `everwas.servicedesk.reading`."""

from everwas.servicedesk.tables_sql import (
    ATTRIBUTES,
    KEYS,
    format_timestamp,
    same,
    select_as_of,
    winners,
)

_TICKET_KEY_COLUMNS = KEYS["ticket"]

# Ticket versions with the previous version's token, status and delete flag.
TICKET_VERSIONS_WITH_LAG = f"""(
    SELECT *, row_number() OVER w AS n, lag(ts) OVER w AS last_ts, lag(status) OVER w AS last_status,
           lag(sys_source_deleted_ind) OVER w = 1 AS after_delete
    FROM ticket_hist WINDOW w AS (PARTITION BY {_TICKET_KEY_COLUMNS} ORDER BY sys_effective_from_dt))"""

CURRENT_SNAPSHOT = f"""
    SELECT ticket_key, ts, {ATTRIBUTES["ticket"]}, sys_environment_name, sys_effective_from_dt,
           min(sys_effective_from_dt) OVER w AS first_loaded_dt, count(*) OVER w AS version_count
    FROM ticket_hist WINDOW w AS (PARTITION BY {_TICKET_KEY_COLUMNS})
    QUALIFY sys_effective_from_dt = max(if(sys_current_ind = 1, sys_effective_from_dt, NULL)) OVER w"""

SNAPSHOT_AS_OF = f"""
    SELECT ticket_key, ts, {ATTRIBUTES["ticket"]}, sys_environment_name, sys_file_dt, sys_effective_from_dt
    FROM ({select_as_of("ticket", "2024-02-15 12:00:00")})"""

SNAPSHOT_DIFF = f"""
    SELECT {_TICKET_KEY_COLUMNS}, CASE WHEN o.ts IS NULL THEN 'added' WHEN n.ts IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind, o.ts AS old_ts, n.ts AS new_ts, o.status AS old_status, n.status AS new_status
    FROM ({select_as_of("ticket", "2024-02-01")}) o FULL JOIN ({select_as_of("ticket", "2024-03-01")}) n USING ({_TICKET_KEY_COLUMNS})
    WHERE change_kind <> 'changed'
       OR {" OR ".join(f"o.{column} IS DISTINCT FROM n.{column}" for column in ATTRIBUTES["ticket"].split(", "))}"""

_VERSION_COLUMNS = f"ticket_key, ts, {ATTRIBUTES['ticket']}, sys_environment_name, sys_effective_from_dt"

CHANGE_FEED = f"""
    FROM (SELECT {_VERSION_COLUMNS}, if(n = 1 OR after_delete, 'insert', 'update') AS operation,
                 sys_effective_from_dt AS change_dt, if(operation = 'update', last_ts, NULL) AS previous_ts
          FROM {TICKET_VERSIONS_WITH_LAG}
          UNION ALL SELECT {_VERSION_COLUMNS}, 'delete', sys_updated_dt, NULL FROM ticket_hist WHERE sys_source_deleted_ind = 1)
    WHERE change_dt > TIMESTAMP '2024-03-01'"""

COLUMN_CHANGES = " UNION ALL ".join(
    f"""(SELECT {KEYS["account"]}, sys_effective_from_dt, '{column}' AS column_name,
                (lag({column}) OVER w)::VARCHAR AS old_value, {column}::VARCHAR AS new_value, sys_file_name
         FROM account_hist WINDOW w AS (PARTITION BY {KEYS["account"]} ORDER BY sys_effective_from_dt)
         QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value)"""
    for column in ATTRIBUTES["account"].split(", ")
)

TIME_IN_STATUS = f"""
    SELECT {_TICKET_KEY_COLUMNS}, status,
           sum(greatest(0, epoch_us(least(sys_effective_to_dt, TIMESTAMP '2024-04-01'))
                           - epoch_us(sys_effective_from_dt)))::BIGINT AS held_micros,
           count(*) FILTER (n = 1 OR after_delete OR last_status IS DISTINCT FROM status) AS times_entered,
           min(sys_effective_from_dt) AS first_entered_dt
    FROM {TICKET_VERSIONS_WITH_LAG} GROUP BY ALL"""

SOURCE_TIME_HISTORY = f"""
    WITH tokens AS (
        SELECT {_TICKET_KEY_COLUMNS}, sys_file_dt, max(ts) AS ts FROM (FROM ticket_hist UNION ALL BY NAME FROM ticket_incr)
        GROUP BY ALL),
    marked AS (
        SELECT *, ts IS DISTINCT FROM lag(ts) OVER (PARTITION BY {_TICKET_KEY_COLUMNS} ORDER BY sys_file_dt) AS opens FROM tokens),
    numbered AS (
        SELECT *, (sum(opens::INT) OVER (PARTITION BY {_TICKET_KEY_COLUMNS} ORDER BY sys_file_dt))::INT AS version_no FROM marked)
    SELECT *, lead(source_from_dt) OVER (PARTITION BY {_TICKET_KEY_COLUMNS} ORDER BY version_no) AS source_to_dt
    FROM (SELECT {_TICKET_KEY_COLUMNS}, version_no, ts, min(sys_file_dt) AS source_from_dt, max(sys_file_dt) AS last_seen_dt
          FROM numbered GROUP BY ALL)"""

POINT_IN_TIME_JOIN = f"""
    SELECT c.ticket_key, line_no, c.sys_environment_name, c.account_key, amount_cents, booked_dt,
           sys_effective_from_dt AS account_from_dt, segment, territory
    FROM ({winners("charge")}) c LEFT JOIN account_hist a
      ON {same(KEYS["account"], "a", "c")} AND booked_dt BETWEEN sys_effective_from_dt AND sys_effective_to_dt
    QUALIFY row_number() OVER (
        PARTITION BY c.ticket_key, line_no, c.sys_environment_name ORDER BY sys_effective_from_dt DESC) = 1"""

_ACCOUNT_JOIN_CONDITION = same(KEYS["account"], "a", "t")

TEMPORAL_JOIN = f"""
    SELECT ticket_key, t.sys_environment_name, t.sys_effective_from_dt AS ticket_from_dt,
           a.sys_effective_from_dt AS account_from_dt, t.account_key,
           greatest(t.sys_effective_from_dt, a.sys_effective_from_dt) AS valid_from_dt,
           {format_timestamp("least(t.sys_effective_to_dt, a.sys_effective_to_dt)")} AS valid_to_dt, status, segment, territory
    FROM ticket_hist t JOIN account_hist a ON {_ACCOUNT_JOIN_CONDITION}
    WHERE valid_from_dt <= least(t.sys_effective_to_dt, a.sys_effective_to_dt)"""

ORPHAN_REFERENCES = f"""
    SELECT {KEYS["account"]}, reason, count(*) AS orphan_versions, count(DISTINCT ticket_key) AS tickets,
           min(sys_effective_from_dt) AS first_dt, max(sys_effective_from_dt) AS last_dt
    FROM (SELECT *, CASE (SELECT min(a.sys_effective_from_dt) FROM account_hist a WHERE {_ACCOUNT_JOIN_CONDITION})
                         > t.sys_effective_from_dt WHEN true THEN 'early' WHEN false THEN 'lapsed' ELSE 'unknown'
                    END AS reason
          FROM ticket_hist t
          WHERE account_key IS NOT NULL AND NOT EXISTS (
              FROM account_hist a
              WHERE {_ACCOUNT_JOIN_CONDITION}
                AND t.sys_effective_from_dt BETWEEN a.sys_effective_from_dt AND a.sys_effective_to_dt))
    GROUP BY ALL"""

ACCOUNT_HIERARCHY = f"""
    WITH RECURSIVE accounts AS MATERIALIZED ({select_as_of("account", "2024-03-15 12:00:00")}),
    walks AS (
        SELECT {KEYS["account"]}, [account_key] AS path, parent_account_key AS next FROM accounts
        UNION ALL
        SELECT w.account_key, w.sys_environment_name, list_append(path, a.account_key), a.parent_account_key
        FROM walks w JOIN accounts a ON a.account_key = next AND a.sys_environment_name = w.sys_environment_name
        WHERE NOT list_contains(path, next))
    SELECT {KEYS["account"]},
           CASE WHEN next IS NULL THEN 'rooted' WHEN list_contains(path, next) THEN 'cycle' ELSE 'broken' END
           AS chain_state,
           if(chain_state = 'cycle', NULL, path[-1]) AS top_account_key,
           if(chain_state = 'cycle', NULL, len(path) - 1)::INT AS depth
    FROM walks QUALIFY row_number() OVER (PARTITION BY {KEYS["account"]} ORDER BY len(path) DESC) = 1"""
