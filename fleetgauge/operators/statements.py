"""Link SQL statements to the queries that executed them.

Statements carry the SQL text and queue records carry the cost, but they have no common join key. A statement is queued
shortly after it starts and both appear in the same polls, so they are matched by timestamp, and by user when both have
one. A false match would attribute cost to the wrong statement, so only mutual, unambiguous matches are accepted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import zero_if_null
from fleetgauge.functions.text import strip_padding
from fleetgauge.operators.polls import drop_failed_polls
from fleetgauge.operators.profiles import UNKNOWN_USER
from fleetgauge.primitives.joins import LIGHT_SALT_WAYS, salted_join
from fleetgauge.primitives.nearest import find_nearest_matches
from fleetgauge.schemas import CLUSTER, POLL_KEY, QUERY_KEY, SCANS
from fleetgauge.session import checkpoint

STATEMENT_KEY = [CLUSTER, "pid", "starttime"]

# Maximum difference, in either direction, between a statement's start time and the time its query was queued.
MATCH_TOLERANCE_SECONDS = 5

LINKED = "linked"
AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"

_COST_COLUMNS = ["queue", "exec_time", "queue_time", "num_diskhits", "bcast_rows"]


def latest_statements(recent_queries: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each statement seen by a successful poll, with its latest non-null `user_name` and full `query_text`."""
    observed = drop_failed_polls(recent_queries, polls).withColumn(
        "user_name", strip_padding("user_name")
    )
    timestamps = {
        name: F.when(F.col(name).isNotNull(), F.col("snapshot_ts"))
        for name in ("user_name", "query_text")
    }
    return observed.groupBy(*STATEMENT_KEY).agg(
        *(F.max_by(name, ts).alias(name) for name, ts in timestamps.items())
    )


def _poll_observations(
    observed: DataFrame, users: DataFrame, key: list[str], time_column: str
) -> DataFrame:
    """Return the `id`, start time (`ts`) and `user` of each statement or query per poll."""
    start_times = (
        observed.select(*key, "snapshot_ts", F.col(time_column).alias("ts"))
        .dropna(subset="ts")
        .distinct()
    )
    with_users = salted_join(start_times, users, key, ways=LIGHT_SALT_WAYS)
    return checkpoint(
        with_users.select(*POLL_KEY, F.struct(*key).alias("id"), "ts", "user")
    )


def _match_nearest_by_user(
    source: DataFrame, candidates: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Match each source record to the nearest candidate in time with a compatible user.

    Users are compatible if they are equal or either is unknown. Exploding each row into up to two `lane` keys turns
    this condition into an equi-join.
    """
    user_key = F.concat(F.lit("user "), "user")
    unknown_key = F.lit("unknown")
    wildcard_key = F.lit("anyone")
    lookup_keys = F.when(user_key.isNull(), F.array(wildcard_key)).otherwise(
        F.array(user_key, unknown_key)
    )
    source = source.withColumn("lane", F.explode(lookup_keys))
    candidates = candidates.withColumn(
        "lane", F.explode(F.array(F.coalesce(user_key, unknown_key), wildcard_key))
    )
    return find_nearest_matches(
        source, candidates, [*POLL_KEY, "lane"], tolerance_seconds
    )


def link_statements(
    statements: DataFrame,
    recent_queries: DataFrame,
    queue_state: DataFrame,
    history: DataFrame,
    polls: DataFrame,
    tolerance_seconds: int = MATCH_TOLERANCE_SECONDS,
) -> DataFrame:
    """Return the linked `query_id` for each statement that has a candidate, or null if the match is ambiguous.

    A query is a candidate if both appear in the same successful poll, their users are compatible, and it was queued
    within `tolerance_seconds` of the statement's start. They are linked only if each is the other's unique nearest
    candidate, so no query is linked twice.
    """
    statement_users = statements.select(
        *STATEMENT_KEY, F.col("user_name").alias("user")
    )
    query_users = history.select(
        *QUERY_KEY, F.nullif("username", F.lit(UNKNOWN_USER)).alias("user")
    )
    statement_polls = _poll_observations(
        drop_failed_polls(recent_queries, polls),
        statement_users,
        STATEMENT_KEY,
        "starttime",
    )
    query_polls = _poll_observations(
        drop_failed_polls(queue_state, polls), query_users, QUERY_KEY, "wlm_start_time"
    )
    forward = _match_nearest_by_user(
        statement_polls, query_polls, tolerance_seconds
    ).select("id.*", "partner.query_id")
    backward = (
        _match_nearest_by_user(query_polls, statement_polls, tolerance_seconds)
        .dropna()
        .select("partner.*", "id.query_id")
    )
    matches = forward.join(
        backward.withColumn("is_mutual", F.lit(True)),
        [*STATEMENT_KEY, "query_id"],
        "left",
    )
    return matches.select(
        *STATEMENT_KEY, F.when(F.col("is_mutual"), F.col("query_id")).alias("query_id")
    )


def statement_query_log(
    statements: DataFrame, links: DataFrame, history: DataFrame, scans: DataFrame
) -> DataFrame:
    """Add each statement's match status (`verdict`) and, if linked, its query's queue, times, spills and row counts."""
    rows_scanned = (
        SCANS.distinct(scans, "row_count")
        .groupBy(*QUERY_KEY)
        .agg(F.sum("row_count").alias("rows_scanned"))
    )
    costs = (
        links.join(history.select(*QUERY_KEY, *_COST_COLUMNS), QUERY_KEY)
        .join(rows_scanned, QUERY_KEY, "left")
        .withColumns(
            {"rows_scanned": zero_if_null("rows_scanned"), "verdict": F.lit(LINKED)}
        )
    )
    ambiguous = links.where(F.col("query_id").isNull()).withColumn(
        "verdict", F.lit(AMBIGUOUS)
    )
    enriched = statements.join(
        costs.unionByName(ambiguous, allowMissingColumns=True), STATEMENT_KEY, "left"
    )
    columns = [
        *statements.columns,
        "verdict",
        "query_id",
        *_COST_COLUMNS,
        "rows_scanned",
    ]
    return enriched.fillna({"verdict": UNMATCHED}).select(*columns)
