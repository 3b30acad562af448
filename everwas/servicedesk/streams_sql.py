"""DuckDB reference queries for `everwas.servicedesk.streams`."""

from everwas.servicedesk.landing_sql import VALIDATED_LINES
from everwas.servicedesk.tables_sql import (
    KEYS,
    NOW,
    NUM_SERIES_LOADS,
    select_history_after_series,
    build_load_series_ctes,
    same,
    winners,
    with_deletes_applied,
)

_TICKET_KEY_COLUMNS = KEYS["ticket"]

STREAM_HISTORY = select_history_after_series("ticket")

STREAM_HISTORY_RESTART = f"WITH {build_load_series_ctes('ticket')} " + " UNION ALL ".join(
    f"""SELECT {NOW} + INTERVAL {n} HOURS AS run_dt, sys_file_name AS dest_file_name, count_desc, count(*) AS total_rows
        FROM run{n}_labels GROUP BY sys_file_name, count_desc"""
    for n in range(NUM_SERIES_LOADS)
)

STREAM_DELETES = with_deletes_applied("ticket")

STREAM_EXTRACT_FILES = f"""
    SELECT file_path, count(*) - count(reason) AS landed_rows, count(reason) AS rejected_rows
    FROM {VALIDATED_LINES} GROUP BY ALL"""

STREAM_LATEST_PER_KEY = winners("ticket")

STREAM_UNSEEN_VERSIONS = f"SELECT {_TICKET_KEY_COLUMNS}, ts FROM ticket_incr EXCEPT SELECT {_TICKET_KEY_COLUMNS}, ts FROM ticket_hist"

STREAM_STALE_ARRIVALS = f"""
    FROM (SELECT {_TICKET_KEY_COLUMNS}, ts, sys_file_name, sys_file_dt, sys_extract_run_id,
                 (SELECT max(k.sys_file_dt) FROM (FROM ticket_hist UNION ALL BY NAME FROM ticket_incr) k
                  WHERE {same(_TICKET_KEY_COLUMNS, "k", "i")} AND coalesce(k.sys_extract_run_id < i.sys_extract_run_id, true)
                 ) AS newest_known_dt
          FROM ticket_incr i)
    WHERE sys_file_dt <= newest_known_dt"""

STREAM_LANDING_COUNTS = """
    SELECT time_bucket(INTERVAL 12 HOURS, sys_file_dt) AS window_start, sys_environment_name, count(*) AS landed_rows,
           max(sys_file_dt) AS newest_file_dt, max(sys_extract_run_id) AS last_extract_run_id
    FROM ticket_incr GROUP BY ALL"""

STREAM_POINT_IN_TIME = f"""
    SELECT c.ticket_key, line_no, c.sys_environment_name, c.ts, amount_cents, booked_dt,
           sys_effective_from_dt AS ticket_from_dt, status, technician
    FROM (SELECT *, row_number() OVER () AS id FROM charge_incr) c LEFT JOIN ticket_hist t
      ON {same(_TICKET_KEY_COLUMNS, "t", "c")} AND booked_dt BETWEEN sys_effective_from_dt AND sys_effective_to_dt
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sys_effective_from_dt DESC) = 1"""
