"""Bulk operations on the user table. Usernames match exactly; password hashes are opaque strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from tickloom.sources.reuse import broadcast_if_small

# Maximum lengths of the user table's text columns, in code points.
MAX_USERNAME_LENGTH = 80
MAX_HASH_LENGTH = 120


def _rejection_reason() -> Column:
    is_incomplete = col("username").isNull() | col("password_hash").isNull()
    is_too_long = (length("username") > MAX_USERNAME_LENGTH) | (
        length("password_hash") > MAX_HASH_LENGTH
    )
    return when(is_incomplete, "missing_value").when(is_too_long, "too_long")


def accept_registrations(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return the first valid request for each username that is not already taken."""
    first_request = F.min(struct("request_id", "password_hash")).alias("first")
    candidates = (
        requests.filter(_rejection_reason().isNull())
        .groupBy("username")
        .agg(first_request)
    )
    return candidates.join(users, "username", "left_anti").select("username", "first.*")


def build_user_rows(accepted: DataFrame, users: DataFrame) -> DataFrame:
    """Build user rows for accepted requests.

    Each id is the request id offset by the maximum user id, which avoids numbering the rows.
    """
    max_user_id = users.agg(coalesce(F.max("user_id"), lit(0))).scalar()
    user_id = (col("request_id") + max_user_id).alias("user_id")
    return accepted.select(
        user_id, "username", "password_hash", lit(True).alias("is_new")
    )


def reject_registrations(requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the requests not in ``accepted``, with a rejection reason and no password hash."""
    reason = coalesce(_rejection_reason(), lit("name_taken")).alias("reason")
    with_reason = requests.select("request_id", "username", reason)
    return with_reason.join(accepted.select("request_id"), "request_id", "left_anti")


def drop_password_hashes(users: DataFrame) -> DataFrame:
    """Return the users without their password hashes."""
    return users.select("user_id", "username")


def look_up_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Look up each request's user, if any. Duplicate usernames resolve to the lowest (oldest) id."""
    user_ids = users.groupBy("username").agg(F.min("user_id").alias("user_id"))
    return requests.join(broadcast_if_small(user_ids), "username", "left").select(
        "request_id", "username", "user_id", col("user_id").isNotNull().alias("found")
    )
