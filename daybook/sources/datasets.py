"""Input datasets for the standard jobs, stored as a directory of `NAME.parquet` files."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "bookings": (
        "id string, id_passenger string, date_created string, date_close string, file_date date"
    ),
    "passengers": "id string, date_registered string, country_code string, file_date date",
    "booking_lines": "file_name string, line_no bigint, raw_line string",
    "huge_table": (
        "id bigint, country string, created_at date, arrived_at timestamp_ntz, amount int,"
        " payload string"
    ),
    "huge_table_parallel": (
        "id bigint, created_at date, payload string, country string, amount bigint"
    ),
    "huge_table_changes": (
        "change_id bigint, id bigint, change_type string, changed_at timestamp_ntz,"
        " country string, created_at date, amount bigint, payload string"
    ),
    "load_runs": "run_id bigint, slice_date date, country string, run_state string",
    "load_overrides": (
        "entry_id bigint, job_name string, execution_time date, aod_start date, aod_end date,"
        " aod date, cc_list array<string>"
    ),
    "session_src": "id bigint, data string, expiry timestamp_ntz, session_id string",
    "session_tgt": (
        "id bigint, data string, expiry timestamp_ntz, session_id string, inserted_dt date"
    ),
    "example_table": "id bigint, name string, created_at timestamp_ntz",
    "check_specs": (
        "check_id bigint, metric_name string, table_name string,"
        " key_by_val array<struct<column_name: string, op: string, operand: string>>,"
        " key_cols array<string>, threshold struct<lower_bound: double, upper_bound: double>,"
        " criticality boolean"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from `data_dir`, using an explicit schema to avoid inference reads."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
