"""DuckDB SQL reference queries for the queue jobs. The percentile reference returns the raw observations."""

from fleetgauge.plans.histories_sql import QUERY_HISTORY
from fleetgauge.plans.profiles_sql import QUERY_PROFILE
from fleetgauge.plans.shared_sql import OK_POLLS, POLLED_QUERIES, QUEUE_ROWS

QUEUE_HOURLY_LOAD = f"""
    WITH per_poll AS (
        SELECT cluster_name, service_class, hour_start, snapshot_ts,
               count(*) FILTER (state = 'Running') AS running, count(*) FILTER (state = 'QueuedWaiting') AS waiting,
               coalesce(sum(slot_count) FILTER (state = 'Running'), 0) AS slots
        FROM (SELECT DISTINCT cluster_name, service_class, date_trunc('hour', snapshot_ts) AS hour_start
              FROM {QUEUE_ROWS})
        JOIN (SELECT cluster_name, snapshot_ts, date_trunc('hour', snapshot_ts) AS hour_start FROM {OK_POLLS})
             USING (cluster_name, hour_start)
        LEFT JOIN {QUEUE_ROWS} USING (cluster_name, snapshot_ts, service_class)
        GROUP BY ALL
    )
    SELECT cluster_name, service_class, hour_start, count(*) AS n_polls, avg(running) AS avg_running,
           avg(waiting) AS avg_waiting, max(running) AS peak_running, max(waiting) AS peak_waiting,
           max(slots)::BIGINT AS peak_slots, avg((waiting > 0)::INT) AS backlog_share
    FROM per_poll GROUP BY ALL
"""

QUEUE_WAITS = f"""
    SELECT cluster_name, service_class, list(wait) AS observed
    FROM (SELECT cluster_name, service_class, query_id, max(queue_time) AS wait FROM {QUEUE_ROWS} GROUP BY ALL)
    WHERE wait IS NOT NULL GROUP BY ALL
"""

QUEUE_BLOCKERS = f"""
    SELECT cluster_name, queue, username, count(DISTINCT snapshot_ts) AS n_polls, count(DISTINCT query_id) AS n_queries,
           sum(slot_count)::BIGINT AS slots_held, sum(waiting / running) AS waiting_caused
    FROM (SELECT *, count(*) FILTER (state = 'Running') OVER same_queue AS running,
                    count(*) FILTER (state = 'QueuedWaiting') OVER same_queue AS waiting
          FROM ({QUERY_PROFILE}) WINDOW same_queue AS (PARTITION BY cluster_name, snapshot_ts, queue))
    WHERE state = 'Running' AND waiting > 0 GROUP BY ALL
"""

QUERY_STATE_SPELLS = f"""
    WITH numbered AS (
        SELECT cluster_name, snapshot_ts, row_number() OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) AS n
        FROM {OK_POLLS}
    ),
    spells AS (
        SELECT cluster_name, query_id, state, service_class AS queue, island, min(snapshot_ts) AS first_ts,
               max(snapshot_ts) AS last_ts, count(*) AS n_polls
        FROM (SELECT *, n - row_number() OVER (PARTITION BY cluster_name, query_id, state, service_class
                                               ORDER BY n) AS island
              FROM {POLLED_QUERIES} JOIN numbered USING (cluster_name, snapshot_ts))
        GROUP BY ALL
    )
    SELECT cluster_name, query_id, (row_number() OVER in_time)::INT AS spell_no, state, queue, first_ts, last_ts,
           n_polls, lead(state) OVER in_time AS next_state
    FROM spells WINDOW in_time AS (PARTITION BY cluster_name, query_id ORDER BY first_ts)
"""

USER_DAILY_RESOURCES = f"""
    SELECT *, slot_seconds / nullif(sum(slot_seconds) OVER (PARTITION BY cluster_name, day), 0) AS slot_share
    FROM (SELECT cluster_name, last_modified_on::DATE AS day, username, count(*) AS n_queries,
                 sum(exec_time) AS exec_seconds, sum(queue_time) AS queue_seconds,
                 sum(num_diskhits)::BIGINT AS num_diskhits, sum(bcast_rows)::BIGINT AS bcast_rows,
                 sum(exec_time * slot_count) AS slot_seconds, max(workmem) AS max_workmem
          FROM ({QUERY_HISTORY}) GROUP BY ALL)
"""
