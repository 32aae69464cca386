"""Schemas and storage layouts for the loader's control tables and the stores it reads from and writes to."""

from loadwright.storage.layout import Layout

TASK_NAME_WIDTH = 255
DESCRIPTION_WIDTH = 500
USER_NAME_WIDTH = 25

DEFINITIONS_SCHEMA = """
    process_id bigint, process_name string, xml_body string, doc_type int,
    created_by string, created_date timestamp_ntz, updated_by string, updated_date timestamp_ntz
"""

RUN_REQUESTS_SCHEMA = """
    queue_id bigint, calendar_month int, calendar_year int, process_id bigint, start_step_id int,
    process_option string, request_status int, lineage_id string, requested_by string,
    requested_date timestamp_ntz, scheduled_date timestamp_ntz
"""

RUN_LOG_SCHEMA = """
    log_id bigint, queue_id bigint, process_step string, process_date timestamp_ntz, status_id int,
    rows_affected bigint, description string
"""

CONTROL_CALLS_SCHEMA = """
    call_id bigint, call_kind string, called_at timestamp_ntz, called_by string, queue_id bigint,
    process_step string, status_id int, rows_affected bigint, description string, given_date timestamp_ntz,
    process_id bigint, calendar_year int, calendar_month int, start_step_id int, process_option string,
    lineage_id string
"""

REJECT_SCHEMA = """
    queue_id bigint, task string, source string, line_no bigint, raw_text string,
    reason string, error_column string, error_count int
"""

FEED_LINES_SCHEMA = "file_name string, line_no bigint, sender string, arrived_at timestamp_ntz, raw_line string"

DROP_FILES_SCHEMA = (
    "file_path string, folder string, modified_at timestamp_ntz, file_bytes binary"
)

ENTITY_PAYLOADS_SCHEMA = (
    "store_table string, partition_key string, row_key string, payload string"
)

# An entity is stored as either its exported XML payload or its decoded properties.
ENTITY_STORE_SCHEMA = f"""
    {ENTITY_PAYLOADS_SCHEMA}, properties array<struct<name: string, type_name: string, text_value: string>>,
    inserted_by bigint
"""

LIST_FIELDS_SCHEMA = """
    list_name string, field_name string, field_no int, display_name string, field_type string,
    is_read_only boolean, is_hidden boolean, max_length int, view_no int, choices array<string>, culture string
"""

LIST_ITEMS_SCHEMA = "list_name string, item_id bigint, field_values array<struct<name: string, value: string>>"

LIST_CHANGES_SCHEMA = """
    change_id bigint, list_name string, change_kind string, item_id bigint, item_path string,
    field_values array<struct<name: string, value: string>>, changed_at timestamp_ntz
"""

DOCUMENTS_SCHEMA = "library_path string, file_path string, modified_at timestamp_ntz, file_bytes binary"

COLUMN_CATALOG_SCHEMA = """
    table_name string, column_no int, column_name string, data_type string, max_length int, default_value string
"""

# Partition layouts: rows that are updated or queried together are co-located in one partition of bounded size.
REQUEST_LAYOUT = Layout(["calendar_year"])
ARCHIVE_LAYOUT = Layout(computed={"log_year": "year(process_date)"})
LIST_LAYOUT = Layout(
    computed={
        "_list_group": "pmod(xxhash64(list_name), {groups})",
        "_id_group": "pmod(item_id DIV 10000, {groups})",
    },
    sort_by=["list_name", "item_id"],
)
ENTITY_LAYOUT = Layout(
    computed={
        "_table_group": "pmod(xxhash64(store_table), 64)",
        "_key_group": "pmod(xxhash64(partition_key), {groups})",
    },
    bucket_by=["store_table", "partition_key", "row_key"],
    groups=4,
)
DOCUMENT_LAYOUT = Layout(
    computed={"_path_group": "pmod(xxhash64(library_path), {groups})"}
)
