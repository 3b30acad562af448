"""System column names and values shared by all landing, history and log tables."""

from datetime import datetime, timedelta

# Lineage columns identify a row's source. They follow the payload columns in landing and history tables.
FILE_NAME = "sys_file_name"
FILE_TIME = "sys_file_dt"
ENVIRONMENT = "sys_environment_name"
SOURCE_SYSTEM = "sys_source_system_name"
SOURCE_TABLE = "sys_table_name"
EXTRACT_JOB = "sys_extract_job_name"
LINEAGE_COLUMNS = {
    FILE_NAME: "string",
    FILE_TIME: "timestamp_ntz",
    ENVIRONMENT: "string",
    SOURCE_SYSTEM: "string",
    SOURCE_TABLE: "string",
    EXTRACT_JOB: "string",
}

# ID of the extract run that ingested the row. This is the last column of a landing table.
EXTRACT_RUN = "sys_extract_run_id"

# SCD Type 2 control columns that loads maintain on every version, and their types.
VALID_FROM = "sys_effective_from_dt"
VALID_TO = "sys_effective_to_dt"
IS_CURRENT = "sys_current_ind"
IS_DELETED = "sys_source_deleted_ind"
INSERTED_AT = "sys_inserted_dt"
INSERTED_BY = "sys_inserted_by"
UPDATED_AT = "sys_updated_dt"
UPDATED_BY = "sys_updated_by"
CONTROL_COLUMNS = {
    VALID_FROM: "timestamp_ntz",
    VALID_TO: "timestamp_ntz",
    IS_CURRENT: "int",
    IS_DELETED: "int",
    INSERTED_AT: "timestamp_ntz",
    INSERTED_BY: "string",
    UPDATED_AT: "timestamp_ntz",
    UPDATED_BY: "string",
}

# Sentinel end date for current versions, and the offset subtracted from the run time when closing a version.
OPEN_END = datetime(9999, 12, 31)
CLOSE_GAP = timedelta(microseconds=4320)

# Values of sys_updated_by: the last operation applied to a version.
INSERT_OPERATION = "CTAS Insert"
UPDATE_OPERATION = "CTAS Update"
DELETE_OPERATION = "CTAS Delete"

# Values of count_desc in the audit log: the merge outcome of a landed row.
COUNT_LABEL = "count_desc"
NEW_ROW = "CTAS New Row"
NO_CHANGE = "CTAS No Change"
DUPLICATE = "Duplicate In External Files"
DELETED_ROW = "Deleted From Source"

# The audit log, shared by all tables: one row per load, file and label.
LOAD_LOG_TABLE = "load_counts_log"
