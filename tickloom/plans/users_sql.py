"""DuckDB reference queries for the user jobs."""

USER_INSERT_ABSENT_SQL = """
SELECT *, false AS is_new FROM app_users
UNION ALL
SELECT request_id + (SELECT coalesce(max(user_id), 0) FROM app_users), username, password_hash, true
FROM signup_requests ANTI JOIN app_users USING (username)
WHERE length(username) <= 80 AND length(password_hash) <= 120
QUALIFY row_number() OVER (PARTITION BY username ORDER BY request_id) = 1"""

USER_LOOKUP_SQL = """
SELECT request_id, username, user_id, user_id IS NOT NULL AS found
FROM signup_requests LEFT JOIN app_users USING (username)"""

USER_LIST_SQL = "SELECT user_id, username FROM app_users"
