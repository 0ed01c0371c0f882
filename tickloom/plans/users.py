"""Jobs that register, look up and list users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.operators import users
from tickloom.sources import warehouse
from tickloom.sources.files import resolve_output_dir
from tickloom.sources.inputs import read_input
from tickloom.sources.json_records import write_json_records
from tickloom.sources.reuse import materialize


def user_insert_absent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a user for each unregistered username, using the first valid request for it."""
    output_path = resolve_output_dir(spark, output_dir)
    table = warehouse.user_table(spark, output_path)
    table.seed(
        read_input(spark, data_dir, "app_users").withColumn("is_new", lit(False))
    )

    requests_df = read_input(spark, data_dir, "signup_requests")
    existing_users_df = table.read()
    accepted_df = materialize(
        users.accept_registrations(requests_df, existing_users_df)
    )
    rejected_table = warehouse.rejected_signups_table(spark, output_path)
    new_requests_df, new_files = rejected_table.unloaded(requests_df)
    rejected_table.append(
        users.reject_registrations(new_requests_df, accepted_df), sources=new_files
    )
    table.append(users.build_user_rows(accepted_df, existing_users_df))
    return table.read()


def user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each signup request to the existing user with that username, if any."""
    requests_df = read_input(spark, data_dir, "signup_requests")
    return users.look_up_users(requests_df, read_input(spark, data_dir, "app_users"))


def user_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all users, without their password hashes, as JSON records."""
    users_df = users.drop_password_hashes(read_input(spark, data_dir, "app_users"))
    write_json_records(users_df, f"{resolve_output_dir(spark, output_dir)}/user_list")
    return users_df
