"""DDL schemas for the service desk tables."""

from everwas import columns as c

PAYLOAD_SCHEMAS = {
    "ticket": "ticket_key bigint, ts bigint, account_key bigint, status string, priority int, technician string,"
    " estimate_cents bigint, opened_dt timestamp_ntz, notes string",
    "account": "account_key bigint, ts bigint, parent_account_key bigint, account_name string, segment string,"
    " territory string, credit_limit_cents bigint, contact_email string",
    "charge": "ticket_key bigint, line_no bigint, ts bigint, account_key bigint, charge_type string,"
    " amount_cents bigint, booked_dt timestamp_ntz",
    "asset": "asset_code string, ts bigint, account_key bigint, model_name string, grade string",
}

_LINEAGE_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in c.LINEAGE_COLUMNS.items()
)
_CONTROL_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in c.CONTROL_COLUMNS.items()
)
_LOG_ENTRY_DDL = "sys_environment_name string, sys_file_dt timestamp_ntz"

SCHEMAS = {
    **{
        f"{table}_incr": f"{payload}, {_LINEAGE_DDL}, {c.EXTRACT_RUN} string"
        for table, payload in PAYLOAD_SCHEMAS.items()
    },
    **{
        f"{table}_hist": f"{payload}, {_LINEAGE_DDL}, {_CONTROL_DDL}"
        for table, payload in PAYLOAD_SCHEMAS.items()
    },
    "charge_full": f"{PAYLOAD_SCHEMAS['charge']}, {_LINEAGE_DDL}, {c.EXTRACT_RUN} string",
    "ticket_files": "file_path string, line_no bigint, line_text string",
    "id_log": f"cachedel_table_key bigint, cachedel_tblid_key bigint, {_LOG_ENTRY_DDL}",
    "table_ids": "tblid_key bigint, tblid_name string, sys_environment_name string",
    "sync_log": f"fpsynch_record_key bigint, fpsynch_table_name string, fpsynch_type int, {_LOG_ENTRY_DDL}",
    c.LOAD_LOG_TABLE: "batch_id string, dest_file_name string, environment_name string, table_name string,"
    " source_system_name string, count_desc string, total_rows bigint, sys_inserted_dt timestamp_ntz,"
    " sys_inserted_by string, parent_pipeline_run_id string",
}
