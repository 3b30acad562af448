"""DuckDB SQL equivalents of the jobs in `everwas.servicedesk.marts`."""

from everwas.servicedesk.tables_sql import KEYS, format_timestamp, same, winners

_ACCOUNT_KEY = KEYS["account"]
_ACCOUNT_VERSION_WINDOW = (
    f"(PARTITION BY {_ACCOUNT_KEY} ORDER BY sys_effective_from_dt)"
)

# Surrogate keys are omitted from the account dimension because their values are arbitrary.
ACCOUNT_DIMENSION_ROWS = f"""
    WITH marked AS (
        SELECT *, arg_max_null(account_name, sys_effective_from_dt) OVER (PARTITION BY {_ACCOUNT_KEY}) AS latest_name,
               [segment, territory] IS DISTINCT FROM lag([segment, territory]) OVER {_ACCOUNT_VERSION_WINDOW}
               OR lag(sys_source_deleted_ind) OVER {_ACCOUNT_VERSION_WINDOW} = 1 AS opens
        FROM account_hist),
    runs AS (
        SELECT {_ACCOUNT_KEY}, version_no, segment, territory, min(sys_effective_from_dt) AS valid_from_dt,
               {format_timestamp("arg_max(sys_effective_to_dt, sys_effective_from_dt)")} AS valid_to_dt,
               arg_max(sys_current_ind, sys_effective_from_dt) = 1 AS is_current, latest_name
        FROM (SELECT *, (sum(opens::INT) OVER {_ACCOUNT_VERSION_WINDOW})::INT AS version_no FROM marked) GROUP BY ALL)
    SELECT *, lag(segment) OVER (PARTITION BY {_ACCOUNT_KEY} ORDER BY version_no) AS previous_segment FROM runs"""


def _nearest_version_sql(table: str) -> str:
    versions = f"FROM {table}_hist h WHERE {same(KEYS[table], 'h', 'c')} AND c.booked_dt IS NOT NULL"
    as_of = f"(SELECT max(sys_effective_from_dt) {versions} AND sys_effective_from_dt <= c.booked_dt)"
    earliest = f"(SELECT min(sys_effective_from_dt) {versions})"
    return f"""coalesce({as_of}, {earliest}) AS {table}_from_dt,
               CASE WHEN {as_of} IS NOT NULL THEN 'as_of' WHEN {earliest} IS NOT NULL THEN 'early' ELSE 'unknown' END
               AS {table}_match"""


BUILD_CHARGE_FACT = f"""
    SELECT {KEYS["charge"]}, account_key, charge_type, amount_cents, booked_dt::DATE AS booked_date,
           {_nearest_version_sql("ticket")}, {_nearest_version_sql("account")}
    FROM ({winners("charge")}) c"""

DAILY_SNAPSHOT_FACT = f"""
    SELECT midnight::DATE AS snapshot_date, sys_environment_name, status, count(*) AS tickets,
           coalesce(sum(estimate_cents), 0)::BIGINT AS estimate_cents
    FROM (FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) days(midnight)
          JOIN ticket_hist ON midnight BETWEEN sys_effective_from_dt AND sys_effective_to_dt
          QUALIFY row_number() OVER (PARTITION BY midnight, {KEYS["ticket"]} ORDER BY sys_effective_from_dt DESC) = 1)
    GROUP BY ALL"""

TICKET_MILESTONE_FACT = f"""
    SELECT {KEYS["ticket"]}, min(sys_effective_from_dt) OVER w AS first_loaded_dt,
           min(if(status = 'assigned', sys_effective_from_dt, NULL)) OVER w AS assigned_dt,
           min(if(status = 'resolved', sys_effective_from_dt, NULL)) OVER w AS resolved_dt,
           min(if(status = 'closed', sys_effective_from_dt, NULL)) OVER w AS closed_dt,
           if(sys_source_deleted_ind = 1, sys_updated_dt, NULL) AS deleted_dt, status AS latest_status, account_key
    FROM ticket_hist WINDOW w AS (PARTITION BY {KEYS["ticket"]})
    QUALIFY sys_effective_from_dt = max(sys_effective_from_dt) OVER w"""

REFRESH_ACCOUNT_SUMMARY = f"""
    SELECT {_ACCOUNT_KEY}, count(*) AS tickets, coalesce(sum(estimate_cents), 0)::BIGINT AS estimate_cents
    FROM ticket_hist WHERE TIMESTAMP '2024-04-01' BETWEEN sys_effective_from_dt AND sys_effective_to_dt GROUP BY ALL"""

HIERARCHY_BRIDGE = f"""
    WITH RECURSIVE chains AS (
        SELECT sys_environment_name AS place, [account_key] AS path, parent_account_key AS next,
               sys_effective_from_dt AS since, sys_effective_to_dt AS through
        FROM account_hist WHERE sys_effective_from_dt <= sys_effective_to_dt
        UNION ALL
        SELECT place, list_append(path, account_key), parent_account_key, greatest(since, sys_effective_from_dt),
               least(through, sys_effective_to_dt)
        FROM chains JOIN account_hist ON account_key = next AND sys_environment_name = place
        WHERE NOT list_contains(path, next)
          AND greatest(since, sys_effective_from_dt) <= least(through, sys_effective_to_dt))
    SELECT path[1] AS account_key, place AS sys_environment_name, path[-1] AS ancestor_key,
           (len(path) - 1)::INT AS depth, since AS valid_from_dt, {format_timestamp("through")} AS valid_to_dt
    FROM chains"""

CHARGES_BY_OWNER = f"""
    SELECT ancestor_key, sys_environment_name, date_trunc('month', booked_dt)::DATE AS booked_month,
           count(*) AS charges, count(*) FILTER (depth = 0) AS own_charges,
           coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
    FROM ({winners("charge")}) JOIN ({HIERARCHY_BRIDGE}) USING ({_ACCOUNT_KEY})
    WHERE booked_dt BETWEEN valid_from_dt AND valid_to_dt::TIMESTAMP GROUP BY ALL"""
