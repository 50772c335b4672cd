"""The customer change feed: validation rules, current state (CDC), history reads,
profile completion, restricted views and consistency checks.

The raw feed has every column as text.  ``bronze_clean`` applies the five rules; the
current table keeps the highest-sequence change per customer with tombstones for deletes
(``lakeforge.operators.cdc``).  History reads (as of a moment, as of a version, restore,
recover, retention) are all the same per-key reduction restricted to a sequence range, so
none of them needs a stored copy of each version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions import text, times
from lakeforge.operators import cdc, masking
from lakeforge.operators.profile import null_profile
from lakeforge.operators.quality import Rule, dependency_violations, enforce, rule_metrics
from lakeforge.sources.tables import read_table

PAYLOAD = ("name", "email", "address", "city", "state", "zip_code")
FEED_COLUMNS = ("customer_id", "operation", "timestamp") + PAYLOAD

# The five rules on each change row: name, SQL condition, action.
CUSTOMER_RULES = (
    Rule("valid_id", "customer_id IS NOT NULL", "fail"),
    Rule("valid_operation", "operation IS NOT NULL", "drop"),
    Rule("valid_name", "name IS NOT NULL OR operation = 'DELETE'", "warn"),
    Rule(
        "valid_address",
        "(address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL) "
        "OR operation = 'DELETE'",
        "warn",
    ),
    Rule(
        "valid_email",
        f"regexp_extract(email, '{text.EMAIL_PATTERN.replace(chr(92), chr(92) * 2)}', 0) = email OR operation = 'DELETE'",
        "drop",
    ),
)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_feed")


def clean_changes(changes: DataFrame) -> DataFrame:
    """Rows passing the drop rules, unchanged; raises before returning if any id is missing."""
    return enforce(changes, CUSTOMER_RULES)


def customers_bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed after the five rules: fail on a missing id, drop rows without an
    operation or with a malformed e-mail, count the rest."""
    return clean_changes(feed(spark, data_dir))


BRONZE_CLEAN_SQL = r"""
SELECT * FROM customer_feed
WHERE operation IS NOT NULL
  AND coalesce(regexp_full_match(email, '^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$')
               OR operation = 'DELETE', false)
"""


def customer_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per rule, every rule evaluated on every raw row."""
    return rule_metrics(feed(spark, data_dir), CUSTOMER_RULES)


CUSTOMER_RULE_METRICS_SQL = r"""
WITH f AS (SELECT
  customer_id IS NOT NULL AS valid_id,
  operation IS NOT NULL AS valid_operation,
  coalesce(name IS NOT NULL OR operation = 'DELETE', false) AS valid_name,
  coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL)
           OR operation = 'DELETE', false) AS valid_address,
  coalesce(regexp_full_match(email, '^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$')
           OR operation = 'DELETE', false) AS valid_email
  FROM customer_feed)
SELECT 'valid_id' AS rule, 'fail' AS action, count(*) FILTER (WHERE valid_id) AS passed, count(*) FILTER (WHERE NOT valid_id) AS failed FROM f
UNION ALL SELECT 'valid_operation', 'drop', count(*) FILTER (WHERE valid_operation), count(*) FILTER (WHERE NOT valid_operation) FROM f
UNION ALL SELECT 'valid_name', 'warn', count(*) FILTER (WHERE valid_name), count(*) FILTER (WHERE NOT valid_name) FROM f
UNION ALL SELECT 'valid_address', 'warn', count(*) FILTER (WHERE valid_address), count(*) FILTER (WHERE NOT valid_address) FROM f
UNION ALL SELECT 'valid_email', 'drop', count(*) FILTER (WHERE valid_email), count(*) FILTER (WHERE NOT valid_email) FROM f
"""

# ---------------------------------------------------------------- current state


def typed_changes(changes: DataFrame) -> DataFrame:
    """Key and sequence as integers (NULL when the text does not parse); other columns as stored."""
    return changes.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        "operation",
        F.col("timestamp").try_cast("bigint").alias("timestamp"),
        *PAYLOAD,
    )


def change_state(clean: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Apply cleaned changes to a customer state table (tombstones kept)."""
    t = typed_changes(clean)
    return cdc.apply_changes(
        state, t, ["customer_id"], F.col("timestamp"), F.col("operation") == "DELETE", list(PAYLOAD)
    )


def current_from_state(state: DataFrame) -> DataFrame:
    return cdc.live_rows(state, "timestamp").select("customer_id", "timestamp", *PAYLOAD)


def current_customers(clean: DataFrame) -> DataFrame:
    """One row per live customer: the winning change's values."""
    return current_from_state(change_state(clean))


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_customers(customers_bronze_clean(spark, data_dir))


CURRENT_CORE_SQL = f"""
b AS ({BRONZE_CLEAN_SQL}),
c AS (SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id, TRY_CAST(timestamp AS BIGINT) AS ts,
             coalesce(operation = 'DELETE', false) AS del, name, email, address, city, state, zip_code FROM b)"""

CUSTOMERS_CURRENT_SQL = f"""
WITH {CURRENT_CORE_SQL},
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY ts DESC, del DESC, name DESC, email DESC, address DESC, city DESC, state DESC, zip_code DESC) = 1)
SELECT customer_id, ts AS timestamp, name, email, address, city, state, zip_code FROM w WHERE NOT del
"""


def customer_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live customers per state (NULL its own group), stamped with the refresh time."""
    return (
        customers_current(spark, data_dir)
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .withColumn("updated_at", F.current_timestamp())
    )


# ---------------------------------------------------------------- history reads


def _seq_bounds(clean: DataFrame) -> tuple[int, int]:
    """The first and last sequence of the feed; 0 for an empty one."""
    row = typed_changes(clean).agg(F.min("timestamp"), F.max("timestamp")).first()
    return row[0] or 0, row[1] or 0


def default_moment(clean: DataFrame) -> int:
    """Middle of the feed's sequence range, used when no moment is given."""
    lo, hi = _seq_bounds(clean)
    return (lo + hi) // 2


def as_of_time(clean: DataFrame, at: int, horizon: int | None = None) -> DataFrame:
    """Customers as they stood at sequence ``at``: only changes with sequence <= at count.

    ``horizon`` is the retention horizon of a purged history; reads before it are refused.
    """
    if horizon is not None and at < horizon:
        raise ValueError(f"history before {horizon} has been purged; cannot read as of {at}")
    t = typed_changes(clean).filter(F.col("timestamp") <= F.lit(at))
    return current_from_state(
        cdc.apply_changes(None, t, ["customer_id"], F.col("timestamp"), F.col("operation") == "DELETE", list(PAYLOAD))
    )


def customers_as_of_time(spark: SparkSession, data_dir: str, at: int | None = None) -> DataFrame:
    clean = customers_bronze_clean(spark, data_dir)
    return as_of_time(clean, default_moment(clean) if at is None else at)


MOMENT_SQL = "(SELECT (min(ts) + max(ts)) // 2 FROM c)"

AS_OF_TIME_SQL = f"""
WITH {CURRENT_CORE_SQL},
w AS (SELECT * FROM c WHERE ts <= {MOMENT_SQL} QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY ts DESC, del DESC, name DESC, email DESC, address DESC, city DESC, state DESC, zip_code DESC) = 1)
SELECT customer_id, ts AS timestamp, name, email, address, city, state, zip_code FROM w WHERE NOT del
"""


def versions(clean: DataFrame) -> DataFrame:
    """Version numbers of the history: one per distinct UTC day of sequence, 1 for the earliest.

    The window runs over the distinct days only (one row per day).
    """
    days = typed_changes(clean).select(times.utc_date_of_seconds(F.col("timestamp")).alias("version_date")).distinct()
    return days.filter(F.col("version_date").isNotNull()).withColumn(
        "version", F.row_number().over(Window.orderBy("version_date")).cast("int")
    )


def as_of_version(clean: DataFrame, version: int) -> DataFrame:
    """Customers at the end of the day of ``version``; a version above the highest is an error."""
    v = versions(clean)
    row = v.filter(F.col("version") == version).select("version_date").first()
    if row is None:
        raise ValueError(f"version {version} does not exist")
    end_of_day = ((row[0] - dt.date(1970, 1, 1)).days + 1) * 86400 - 1
    return as_of_time(clean, end_of_day)


def _middle_version(clean: DataFrame) -> int:
    n = versions(clean).count()
    return max(1, (n + 1) // 2)


def customers_as_of_version(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    clean = customers_bronze_clean(spark, data_dir)
    return as_of_version(clean, _middle_version(clean) if version is None else version)


VERSIONS_SQL = f"""
{CURRENT_CORE_SQL},
d AS (SELECT DISTINCT CAST(to_timestamp(ts) AS DATE) AS version_date FROM c WHERE ts IS NOT NULL),
v AS (SELECT version_date, CAST(row_number() OVER (ORDER BY version_date) AS INTEGER) AS version FROM d)"""

AS_OF_VERSION_SQL = f"""
WITH {VERSIONS_SQL},
n AS (SELECT version_date FROM v WHERE version = (SELECT (count(*) + 1) // 2 FROM v)),
w AS (SELECT * FROM c WHERE CAST(to_timestamp(ts) AS DATE) <= (SELECT version_date FROM n)
      QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY ts DESC, del DESC, name DESC, email DESC, address DESC, city DESC, state DESC, zip_code DESC) = 1)
SELECT customer_id, ts AS timestamp, name, email, address, city, state, zip_code FROM w WHERE NOT del
"""


def history_summary(clean: DataFrame) -> DataFrame:
    """Per version: inserts, updates and deletes, and the customers present afterwards.

    Presence changes only at versions that touch a key, so each key contributes a +1/-1
    at those versions; a running sum over the (few) versions gives the count after each.
    """
    t = typed_changes(clean).withColumn("version_date", times.utc_date_of_seconds(F.col("timestamp")))
    v = versions(clean)
    tv = t.join(F.broadcast(v), "version_date")
    ops = tv.groupBy("version", "version_date").agg(
        F.count_if(F.col("operation") == "NEW").alias("inserts"),
        F.count_if(F.col("operation") == "UPDATE").alias("updates"),
        F.count_if(F.col("operation") == "DELETE").alias("deletes"),
    )
    per_key = tv.groupBy("customer_id", "version").agg(
        F.max(F.struct(F.col("timestamp"), (F.col("operation") == "DELETE").alias("d"))).alias("w")
    ).select("customer_id", "version", (~F.coalesce(F.col("w.d"), F.lit(False))).cast("int").alias("present"))
    prev = F.lag("present", 1, 0).over(Window.partitionBy("customer_id").orderBy("version"))
    deltas = per_key.select("version", (F.col("present") - prev).alias("delta")).groupBy("version").agg(
        F.sum("delta").alias("delta")
    )
    running = F.sum("delta").over(Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0))
    return ops.join(deltas, "version", "left").select(
        "version", "version_date", "inserts", "updates", "deletes",
        F.coalesce(running, F.lit(0)).cast("bigint").alias("rows_after"),
    )


def customer_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_summary(customers_bronze_clean(spark, data_dir))


CUSTOMER_HISTORY_SUMMARY_SQL = f"""
WITH {VERSIONS_SQL},
ops AS (SELECT v.version, v.version_date,
               count(*) FILTER (WHERE b.operation = 'NEW') AS inserts,
               count(*) FILTER (WHERE b.operation = 'UPDATE') AS updates,
               count(*) FILTER (WHERE b.operation = 'DELETE') AS deletes
        FROM ({BRONZE_CLEAN_SQL}) b JOIN v ON CAST(to_timestamp(TRY_CAST(b.timestamp AS BIGINT)) AS DATE) = v.version_date
        GROUP BY v.version, v.version_date),
st AS (SELECT v.version, c.customer_id, arg_max(c.del, (c.ts, c.del)) AS del
       FROM v JOIN c ON CAST(to_timestamp(c.ts) AS DATE) <= v.version_date GROUP BY v.version, c.customer_id)
SELECT ops.version, ops.version_date, ops.inserts, ops.updates, ops.deletes,
       (SELECT count(*) FROM st WHERE st.version = ops.version AND NOT st.del) AS rows_after
FROM ops
"""


def restore_changes(old: DataFrame, now: DataFrame) -> DataFrame:
    """Changes that turn ``now`` back into ``old``: insert, delete or update per customer.

    A null-safe full outer join on the key; payload values come from ``old``.
    """
    o = old.select("customer_id", *[F.col(c).alias(f"o_{c}") for c in PAYLOAD], F.lit(True).alias("in_old"))
    n = now.select("customer_id", *[F.col(c).alias(f"n_{c}") for c in PAYLOAD], F.lit(True).alias("in_now"))
    j = o.join(n, "customer_id", "full")
    differs = F.lit(False)
    for c in PAYLOAD:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("in_old").isNotNull() & F.col("in_now").isNull(), "insert")
        .when(F.col("in_old").isNull() & F.col("in_now").isNotNull(), "delete")
        .when(differs, "update")
    )
    return j.select("customer_id", change.alias("change"), *[F.col(f"o_{c}").alias(c) for c in PAYLOAD]).filter(
        F.col("change").isNotNull()
    )


def restore_customers(spark: SparkSession, data_dir: str, at: int | None = None) -> DataFrame:
    """The changes that bring the current customers back to their state at ``at``."""
    clean = customers_bronze_clean(spark, data_dir)
    at = default_moment(clean) if at is None else at
    return restore_changes(as_of_time(clean, at), current_customers(clean))


def apply_restore(now: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply restore changes to ``now`` (used to check that the result equals the old state)."""
    keep = now.join(changes.select("customer_id"), "customer_id", "left_anti").select("customer_id", *PAYLOAD)
    put = changes.filter(F.col("change") != "delete").select("customer_id", *PAYLOAD)
    return keep.unionByName(put)


RESTORE_CUSTOMERS_SQL = f"""
WITH {CURRENT_CORE_SQL},
old AS (SELECT * FROM c WHERE ts <= {MOMENT_SQL} QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY ts DESC, del DESC, name DESC, email DESC, address DESC, city DESC, state DESC, zip_code DESC) = 1),
now AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_id
        ORDER BY ts DESC, del DESC, name DESC, email DESC, address DESC, city DESC, state DESC, zip_code DESC) = 1),
o AS (SELECT * FROM old WHERE NOT del), n AS (SELECT * FROM now WHERE NOT del)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN n.customer_id IS NULL THEN 'insert' WHEN o.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.name, o.email, o.address, o.city, o.state, o.zip_code
FROM o FULL JOIN n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.email IS DISTINCT FROM n.email OR o.address IS DISTINCT FROM n.address
   OR o.city IS DISTINCT FROM n.city OR o.state IS DISTINCT FROM n.state OR o.zip_code IS DISTINCT FROM n.zip_code
"""


def recover_deleted_customers(spark: SparkSession, data_dir: str, at: int | None = None) -> DataFrame:
    """Customers present at ``at`` but absent now, with their values then."""
    clean = customers_bronze_clean(spark, data_dir)
    at = default_moment(clean) if at is None else at
    return as_of_time(clean, at).join(current_customers(clean).select("customer_id"), "customer_id", "left_anti")


RECOVER_DELETED_CUSTOMERS_SQL = f"""
WITH cur AS ({CUSTOMERS_CURRENT_SQL}), old AS ({AS_OF_TIME_SQL})
SELECT * FROM old WHERE customer_id NOT IN (SELECT customer_id FROM cur)
"""


def purged_changes(clean: DataFrame, horizon: int) -> DataFrame:
    """History rows (exact repeats once) superseded by a later change at or before ``horizon``.

    Per key, the newest sequence at or before the horizon is found by an aggregation and
    joined back, so a customer with many changes is never gathered into one window.
    """
    history = clean.distinct()
    seq = F.col("timestamp").try_cast("bigint")
    newest = (
        history.select("customer_id", seq.alias("s"))
        .filter(F.col("s") <= horizon)
        .groupBy("customer_id")
        .agg(F.max("s").alias("newest_kept"))
    )
    return history.join(newest, "customer_id").filter(seq < F.col("newest_kept")).select(*FEED_COLUMNS)


def default_horizon(clean: DataFrame, days: int = 7) -> int:
    """Retention horizon: ``days`` before the newest sequence of the history."""
    return _seq_bounds(clean)[1] - days * 86400


def customer_history_retention(spark: SparkSession, data_dir: str, horizon: int | None = None) -> DataFrame:
    """Dry run of the retention purge: the rows that would go."""
    clean = customers_bronze_clean(spark, data_dir)
    return purged_changes(clean, default_horizon(clean) if horizon is None else horizon)


CUSTOMER_HISTORY_RETENTION_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM ({BRONZE_CLEAN_SQL})),
hz AS (SELECT max(TRY_CAST(timestamp AS BIGINT)) - 7 * 86400 AS horizon FROM h),
k AS (SELECT customer_id, max(TRY_CAST(timestamp AS BIGINT)) AS newest FROM h
      WHERE TRY_CAST(timestamp AS BIGINT) <= (SELECT horizon FROM hz) GROUP BY customer_id)
SELECT h.* FROM h JOIN k ON h.customer_id = k.customer_id WHERE TRY_CAST(h.timestamp AS BIGINT) < k.newest
"""

# ---------------------------------------------------------------- profile completion


def fill_first_known(changes: DataFrame, keys: Sequence[str], order: Column, fields: Sequence[str]) -> DataFrame:
    """Per key, each field's first non-NULL value in ``order``; later values never replace it.

    Equal orders take the lower value first.  One aggregation of per-field minima.
    """
    return changes.groupBy(*keys).agg(
        *[
            F.min(F.when(F.col(f).isNotNull(), F.struct(order.alias("o"), F.col(f).alias("v"))))["v"].alias(f)
            for f in fields
        ]
    )


def customer_profile_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    t = typed_changes(feed(spark, data_dir)).filter(F.col("operation").isin("NEW", "UPDATE"))
    return fill_first_known(t, ["customer_id"], F.col("timestamp"), PAYLOAD)


CUSTOMER_PROFILE_FILL_SQL = "WITH t AS (SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id, TRY_CAST(timestamp AS BIGINT) AS ts, * EXCLUDE (customer_id, timestamp) FROM customer_feed WHERE operation IN ('NEW', 'UPDATE')) SELECT customer_id, " + ", ".join(
    f"arg_min({f}, (ts, {f})) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in PAYLOAD
) + " FROM t GROUP BY customer_id"

# ---------------------------------------------------------------- restricted views

PERSONAL = ("name", "email", "address", "zip_code")


def redact_customer_view(spark: SparkSession, data_dir: str, restricted: bool = True) -> DataFrame:
    """Current customers with personal columns REDACTED for a restricted audience."""
    cur = customers_current(spark, data_dir).select("customer_id", "name", "email", "address", "state", "zip_code")
    return masking.redact(cur, PERSONAL, restricted)


def mask_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mails with all but the last two characters starred, same-length and fixed-width."""
    cur = customers_current(spark, data_dir)
    return cur.select(
        "customer_id",
        text.mask_keep_tail(F.col("email")).alias("email_masked"),
        text.mask_fixed_tail(F.col("email")).alias("email_fixed"),
    )


MASK_CUSTOMER_EMAILS_SQL = f"""
WITH cur AS ({CUSTOMERS_CURRENT_SQL})
SELECT customer_id,
       CASE WHEN length(email) <= 2 THEN email ELSE repeat('*', length(email) - 2) || right(email, 2) END AS email_masked,
       CASE WHEN length(email) <= 2 THEN email ELSE '******' || right(email, 2) END AS email_fixed
FROM cur
"""

# Default audience filter of the state-restricted view.
DEFAULT_ALLOWED_STATES = ("CA", "NY", "TX")


def state_row_filter(
    spark: SparkSession, data_dir: str, restricted: bool = True, allowed_states: Sequence[str] = DEFAULT_ALLOWED_STATES
) -> DataFrame:
    """Restricted audiences see only allowed states (tested on real values), e-mails masked after."""
    cur = customers_current(spark, data_dir).select("customer_id", "state", "email", "city")
    visible = masking.filter_rows(cur, F.col("state").isin(*allowed_states), restricted)
    return masking.mask_columns(visible, ["email"], restricted)


STATE_ROW_FILTER_SQL = f"""
WITH cur AS ({CUSTOMERS_CURRENT_SQL})
SELECT customer_id, state,
       CASE WHEN length(email) <= 2 THEN email ELSE repeat('*', length(email) - 2) || right(email, 2) END AS email, city
FROM cur WHERE state IN ('CA', 'NY', 'TX')
"""


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        customers_current(spark, data_dir)
        .groupBy(text.email_domain(F.col("email")).alias("email_domain"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH cur AS ({CUSTOMERS_CURRENT_SQL})
SELECT CASE WHEN strpos(email, '@') > 0 THEN lower(trim(substr(email, strpos(email, '@') + 1))) END AS email_domain,
       count(*) AS customers
FROM cur GROUP BY 1
"""

# ---------------------------------------------------------------- cleaning and checks


def customer_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(feed(spark, data_dir))


CUSTOMER_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE trim({c}) = '') AS empty_count FROM customer_feed"
    for c in FEED_COLUMNS
)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer id: max e-mail, first and latest change time, first date and time, domain."""
    t = typed_changes(feed(spark, data_dir)).filter(F.col("customer_id").isNotNull())
    agg = t.groupBy("customer_id").agg(
        F.max("email").alias("email"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
    )
    return agg.select(
        "customer_id", "email",
        times.seconds_to_ts(F.col("first")).alias("first_seen"),
        times.seconds_to_ts(F.col("last")).alias("updated"),
        times.utc_date_of_seconds(F.col("first")).alias("first_date"),
        times.utc_time_of_day(F.col("first")).alias("first_time"),
        text.email_domain(F.col("email")).alias("email_domain"),
    )


CLEAN_CUSTOMERS_SQL = """
WITH a AS (SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id, max(email) AS email,
                  to_timestamp(min(TRY_CAST(timestamp AS BIGINT))) AS first_seen,
                  to_timestamp(max(TRY_CAST(timestamp AS BIGINT))) AS updated
           FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, email, CAST(first_seen AS TIMESTAMP) AS first_seen, CAST(updated AS TIMESTAMP) AS updated,
       CAST(first_seen AS DATE) AS first_date, strftime(first_seen, '%H:%M:%S') AS first_time,
       CASE WHEN strpos(email, '@') > 0 THEN lower(trim(substr(email, strpos(email, '@') + 1))) END AS email_domain
FROM a
"""


def email_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized e-mails held by more than one customer id (empty when the check passes)."""
    f = feed(spark, data_dir).filter(F.col("email").isNotNull()).select("customer_id", "email").distinct()
    return dependency_violations(f, text.normalize_email(F.col("email")), F.col("customer_id"), "email", "ids")


EMAIL_ID_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, email FROM customer_feed WHERE email IS NOT NULL)
SELECT lower(trim(email)) AS email, count(DISTINCT customer_id) AS ids FROM p GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
"""


def customer_feed_typed(changes: DataFrame) -> DataFrame:
    """Column hints applied: id and sequence as BIGINT (NULL when unparseable), the rest text."""
    return changes.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"), "operation",
        F.col("timestamp").try_cast("bigint").alias("timestamp"), *PAYLOAD,
    )


CUSTOMER_FEED_TYPED_SQL = """
SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id, operation, TRY_CAST(timestamp AS BIGINT) AS timestamp,
       name, email, address, city, state, zip_code FROM customer_feed
"""

REDACT_CUSTOMER_VIEW_SQL = f"""
WITH cur AS ({CUSTOMERS_CURRENT_SQL})
SELECT customer_id, 'REDACTED' AS name, 'REDACTED' AS email, 'REDACTED' AS address, state, 'REDACTED' AS zip_code FROM cur
"""

# ---------------------------------------------------------------- user-defined functions


def first_letter(email: str | None) -> str | None:
    """First character of an e-mail as stored; NULL for NULL or empty text."""
    return email[0] if email else None


def first_letter_udf():
    """Row-at-a-time Python UDF of ``first_letter`` (the slow path, kept for SQL callers)."""
    return F.udf(first_letter, "string")


def first_letter_vectorized():
    """The same rule as an Arrow-batched pandas UDF: one call per batch of rows."""

    @F.pandas_udf("string")
    def first_letters(emails: pd.Series) -> pd.Series:
        out = emails.str.slice(0, 1)
        return out.where(out.str.len() > 0, None)

    return first_letters


def register_first_letter(spark: SparkSession, name: str = "email_initial") -> None:
    """Make the Python rule callable from SQL as ``name(email)``."""
    spark.udf.register(name, first_letter, "string")


def email_initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per first letter of their e-mail, through the vectorized UDF."""
    cur = customers_current(spark, data_dir)
    return cur.groupBy(first_letter_vectorized()(F.col("email")).alias("initial")).agg(
        F.count(F.lit(1)).alias("customers")
    )


EMAIL_INITIAL_COUNTS_SQL = f"""
WITH cur AS ({CUSTOMERS_CURRENT_SQL})
SELECT CASE WHEN email = '' THEN NULL ELSE substr(email, 1, 1) END AS initial, count(*) AS customers FROM cur GROUP BY 1
"""
