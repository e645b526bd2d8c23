"""DuckDB SQL reference queries for the query profiling jobs."""

from fleetgauge.plans.shared_sql import (
    ACCEPTED_SAMPLES,
    BROADCAST_LINES,
    OK_POLLS_SEMI_JOIN,
    LOCAL_START,
    OK_POLLS,
    POLLED_QUERIES,
    QUEUE_ROWS,
    SCAN_ROWS,
    STEP_ROWS,
)

UNFILLED_PROFILE = f"""
    WITH steps AS (
        SELECT s.cluster_name, snapshot_ts, query_id, max(trim(object_name, ' ')) AS username,
               sum(workmem) / 1e9 AS workmem, count(*) FILTER (is_diskbased = 't') AS num_diskhits
        FROM {STEP_ROWS} s
        LEFT JOIN catalog_objects u ON u.cluster_name = s.cluster_name AND u.kind = 'user' AND u.oid = s.userid
        GROUP BY ALL
    )
    SELECT cluster_name, snapshot_ts, query_id, state, service_class AS queue, {LOCAL_START} AS starttime, slot_count,
           username,
           (SELECT nullif(count(*), 0) FROM {BROADCAST_LINES} p
            WHERE p.cluster_name = q.cluster_name AND p.query_id = q.query_id AND p.logged_at <= q.snapshot_ts
              AND q.state = 'Running') AS inner_bcast_count,
           (SELECT sum(row_count)::BIGINT FROM (SELECT DISTINCT * FROM broadcasts) b
            WHERE b.cluster_name = q.cluster_name AND b.query_id = q.query_id
              AND b.logged_at <= q.snapshot_ts) AS bcast_rows,
           exec_time / 1e6 AS exec_time, queue_time / 1e6 AS queue_time, workmem,
           coalesce(num_diskhits, 0) AS num_diskhits
    FROM {POLLED_QUERIES} q LEFT JOIN steps USING (cluster_name, snapshot_ts, query_id)
"""

QUERY_PROFILE = f"""
    SELECT * REPLACE (
        coalesce(slot_count, 0) AS slot_count, coalesce(username, 'NULL') AS username,
        coalesce(inner_bcast_count, 0) AS inner_bcast_count, coalesce(bcast_rows, 0) AS bcast_rows,
        coalesce(exec_time, 0) AS exec_time, coalesce(queue_time, 0) AS queue_time, coalesce(workmem, 0) AS workmem
    ) FROM ({UNFILLED_PROFILE})
"""


def build_query_history_sql(poll_predicate: str) -> str:
    """Build the query history SQL for polls matching a predicate on `snapshot_ts`."""
    return f"""
        SELECT cluster_name, query_id, CASE WHEN snapshot_ts < latest THEN 'Done' ELSE state END AS state,
               queue, starttime, slot_count,
               coalesce(arg_max(nullif(username, 'NULL'), snapshot_ts) OVER same_query, 'NULL') AS username,
               inner_bcast_count, bcast_rows, exec_time, queue_time, workmem,
               (sum(num_diskhits) OVER same_query)::BIGINT AS num_diskhits, snapshot_ts AS last_modified_on
        FROM ({QUERY_PROFILE})
        JOIN (SELECT cluster_name, max(snapshot_ts) AS latest FROM {OK_POLLS} WHERE {poll_predicate} GROUP BY ALL)
             USING (cluster_name)
        WHERE {poll_predicate}
        WINDOW same_query AS (PARTITION BY cluster_name, query_id)
        QUALIFY snapshot_ts = max(snapshot_ts) OVER same_query
    """


RUNNING_SCANS = f"""
    SELECT * FROM {POLLED_QUERIES} JOIN {SCAN_ROWS} USING (cluster_name, query_id)
    WHERE state = 'Running' AND starttime <= snapshot_ts AND tablename IS NOT NULL
"""

QUERY_SCAN_PROFILE = f"""
    SELECT cluster_name, snapshot_ts, query_id, service_class AS queue, tablename, {LOCAL_START} AS query_start_time,
           100 * count(*) FILTER (is_rrscan = 't') / count(*) AS range_scan_pct,
           avg(row_count) AS rows_scan, avg(secs) AS avg_time
    FROM ({RUNNING_SCANS}) GROUP BY ALL
"""

QUERY_BROADCAST_TOTALS = f"""
    WITH planned AS (SELECT cluster_name, query_id, count(*) AS n_lines FROM {BROADCAST_LINES} GROUP BY ALL),
    sent AS (
        SELECT cluster_name, query_id, count(*) AS n_sent, sum(row_count)::BIGINT AS n_rows
        FROM (SELECT DISTINCT * FROM broadcasts) GROUP BY ALL
    )
    SELECT cluster_name, query_id, coalesce(n_lines, 0) AS inner_bcast_count, coalesce(n_sent, 0) AS n_steps,
           coalesce(n_rows, 0) AS bcast_rows,
           CASE WHEN n_sent IS NULL THEN 'planned_only' WHEN n_lines IS NULL THEN 'unplanned' ELSE 'both' END AS finding
    FROM planned FULL JOIN sent USING (cluster_name, query_id)
"""

HEAVIEST_QUERIES = f"""
    WITH measured AS (
        SELECT cluster_name, query_id, username, queue,
               unnest(['exec_time', 'queue_time', 'workmem', 'num_diskhits', 'bcast_rows']) AS measure,
               unnest([exec_time, queue_time, workmem, num_diskhits::DOUBLE, bcast_rows::DOUBLE]) AS value
        FROM ({build_query_history_sql("true")})
    ),
    main AS (
        SELECT cluster_name, query_id, first(tablename ORDER BY n_rows DESC, tablename) AS main_table
        FROM (SELECT cluster_name, query_id, tablename, sum(coalesce(row_count, 0)) AS n_rows
              FROM {SCAN_ROWS} WHERE tablename <> '' GROUP BY ALL)
        GROUP BY ALL
    )
    SELECT cluster_name, measure,
           (row_number() OVER (PARTITION BY cluster_name, measure ORDER BY value DESC, query_id))::INT AS rank,
           query_id, username, queue, value, main_table
    FROM measured LEFT JOIN main USING (cluster_name, query_id)
    WHERE value > 0 QUALIFY rank <= 10
"""

QUERY_CPU_EXPOSURE = f"""
    WITH spans AS (
        SELECT cluster_name, query_id, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
        FROM {QUEUE_ROWS} WHERE state = 'Running' GROUP BY ALL
    ),
    cpu AS (SELECT * FROM {ACCEPTED_SAMPLES} WHERE metric = 'CPUUtilization' AND starts_with(node, 'Compute-'))
    SELECT q.*, count(value) AS n_samples, avg(value) AS avg_cpu, max(value) AS peak_cpu
    FROM spans q
    LEFT JOIN cpu s ON s.cluster_name = q.cluster_name AND sample_ts BETWEEN first_ts - INTERVAL 60 SECOND AND last_ts
    GROUP BY ALL
"""

PLAN_TREE_DEPTH = """
    WITH RECURSIVE lines AS (
        SELECT DISTINCT cluster_name, query_id, nodeid, parentid,
               coalesce(plannode LIKE '%DS_BCAST_INNER%', false)::INT AS broadcasts
        FROM plan_nodes
    ),
    placed AS (
        SELECT c.*, c.nodeid AS root_nodeid, 0 AS depth, 0 AS bcast_above
        FROM lines c
        ANTI JOIN lines p ON p.cluster_name = c.cluster_name AND p.query_id = c.query_id AND p.nodeid = c.parentid
        UNION ALL
        SELECT c.*, root_nodeid, depth + 1, bcast_above + p.broadcasts
        FROM placed p
        JOIN lines c ON p.cluster_name = c.cluster_name AND p.query_id = c.query_id AND p.nodeid = c.parentid
    )
    SELECT cluster_name, query_id, nodeid, root_nodeid, depth, bcast_above,
           NOT EXISTS (SELECT 1 FROM lines c WHERE c.cluster_name = p.cluster_name AND c.query_id = p.query_id
                                               AND c.parentid = p.nodeid) AS is_leaf
    FROM placed p
"""

BROADCAST_SOURCE_TABLES = f"""
    WITH RECURSIVE inner_sides AS (
        SELECT j.cluster_name, j.query_id, j.nodeid AS join_id, j.logged_at AS planned_ts, max(c.nodeid) AS nodeid
        FROM {BROADCAST_LINES} j
        JOIN plan_nodes c ON c.cluster_name = j.cluster_name AND c.query_id = j.query_id AND c.parentid = j.nodeid
        GROUP BY ALL
        UNION
        SELECT s.cluster_name, s.query_id, join_id, planned_ts, c.nodeid
        FROM inner_sides s
        JOIN plan_nodes c ON c.cluster_name = s.cluster_name AND c.query_id = s.query_id AND c.parentid = s.nodeid
    ),
    scanning AS (
        SELECT *, substr(plannode, strpos(plannode, 'Seq Scan on ') + length('Seq Scan on ')) AS rest
        FROM plan_nodes WHERE contains(plannode, 'Seq Scan on ')
    )
    SELECT cluster_name, left(rest, strpos(rest, ' (cost=') - 1) AS tablename,
           count(DISTINCT (query_id, join_id)) AS n_joins, count(DISTINCT query_id) AS n_queries,
           max(planned_ts) AS last_planned_ts
    FROM inner_sides JOIN scanning USING (cluster_name, query_id, nodeid)
    WHERE contains(rest, ' (cost=') GROUP BY ALL
"""

PLAN_ESTIMATE_ERRORS = rf"""
    WITH expected AS (
        SELECT cluster_name, query_id, regexp_extract_all(plannode, '(?s)Seq Scan on (.*?) \(cost=', 1)[1] AS tablename,
               1 + sum(try_cast(regexp_extract(plannode, ' rows=([0-9]+)', 1) AS DOUBLE)) AS e
        FROM (SELECT DISTINCT * FROM plan_nodes) GROUP BY ALL
    ),
    actual AS (
        SELECT cluster_name, query_id, tablename, 1 + sum(row_count) AS a FROM {SCAN_ROWS} WHERE row_count >= 0
        GROUP BY ALL
    )
    SELECT cluster_name, tablename, count(*) AS n_queries, exp(avg(ln(a / e))) AS typical_ratio,
           max(greatest(a / e, e / a)) AS worst_factor, count(*) FILTER (a > 10 * e OR e > 10 * a) AS n_far_off
    FROM expected JOIN actual USING (cluster_name, query_id, tablename) WHERE e IS NOT NULL GROUP BY ALL
"""

RECURRING_STATEMENTS = rf"""
    WITH split AS (
        SELECT query_text, regexp_extract_all(
            query_text,
            '(?s)--[^\n]*|/\*.*?(?:\*/|$)|[beBEnNxX]?\x27(?:\x27\x27|\\.?|[^\x27\\])*\x27?|\$\$.*?(?:\$\$|$)'
            || '|(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|"(?:""|[^"])*"?|[\pL\pM\pN_][\pL\pM\pN_$]*'
            || '|[<>!]=|<>|::|\|\||[^\s\v\pZ]'
        ).list_filter(lambda token: token[:2] NOT IN ('--', '/*')).list_transform(
            lambda token: CASE WHEN regexp_matches(token, '^(?:[a-zA-Z]?\x27|\$\$|\.?\d)') THEN '?'
                               WHEN token[1] = '"' THEN token ELSE lower(token) END
        ) AS tokens
        FROM (SELECT DISTINCT query_text FROM recent_queries WHERE query_text IS NOT NULL)
    ),
    unsigned AS (
        SELECT query_text, list_filter(tokens, lambda token, i: (
            token IN ('+', '-') AND tokens[i + 1] = '?' AND regexp_full_match(
                tokens[i - 1], '[-+*/%=<>!(,\[|]+|select|where|having|on|and|or|not|between|when|then|else|limit|offset'
            )
        ) IS NOT TRUE) AS tokens FROM split
    ),
    shapes AS (
        SELECT query_text, trim(coalesce(array_to_string(list_filter(tokens, lambda token, i: (
            (tokens[i - 1] = '?' AND token = ',' AND tokens[i + 1] = '?')
            OR (i > 2 AND tokens[i - 2] = '?' AND tokens[i - 1] = ',' AND token = '?')
        ) IS NOT TRUE), ' '), ''), ' ;') AS shape FROM unsigned
    ),
    runs AS (
        SELECT cluster_name, pid, starttime, shape, max(rtrim(user_name, ' ')) AS user_name, max(duration) / 1e6 AS secs
        FROM recent_queries {OK_POLLS_SEMI_JOIN} JOIN shapes USING (query_text) GROUP BY ALL
    )
    SELECT cluster_name, shape, count(*) AS n_runs, count(DISTINCT user_name) AS n_users, sum(secs) AS total_seconds,
           max(secs) AS longest_seconds, max(starttime) AS last_start_ts
    FROM runs GROUP BY ALL
"""

SLOW_PERIODS = f"""
    WITH held_up AS (
        SELECT cluster_name, snapshot_ts, count(*) FILTER (state = 'QueuedWaiting' OR num_diskhits > 0) AS n
        FROM {OK_POLLS} LEFT JOIN ({QUERY_PROFILE}) USING (cluster_name, snapshot_ts) GROUP BY ALL
    ),
    marked AS (
        SELECT *, quantile_cont(n, 0.25) OVER earlier AS usual,
               count(*) OVER earlier >= 5
               AND n >= usual + greatest(3, 4 * median(change) OVER earlier, 4 * sqrt(usual)) AS slow
        FROM (SELECT *, abs(n - lag(n) OVER (PARTITION BY cluster_name ORDER BY snapshot_ts)) AS change FROM held_up)
        WINDOW earlier AS (PARTITION BY cluster_name ORDER BY snapshot_ts ROWS BETWEEN 720 PRECEDING AND 1 PRECEDING)
    ),
    linked AS (
        SELECT *, (lag(slow) OVER in_time AND lag(snapshot_ts) OVER in_time >= snapshot_ts - INTERVAL 5 MINUTE)
                  IS NOT TRUE AS starts
        FROM marked WINDOW in_time AS (PARTITION BY cluster_name ORDER BY snapshot_ts)
    )
    SELECT cluster_name, min(snapshot_ts) AS period_start, max(snapshot_ts) AS period_end, count(*) AS n_polls,
           max(n) AS peak_held_up
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY cluster_name ORDER BY snapshot_ts) AS run
          FROM linked WHERE slow)
    GROUP BY cluster_name, run HAVING count(*) >= 2
"""

STATEMENT_QUERY_LOG = f"""
    WITH history AS ({build_query_history_sql("true")}),
    seen AS (SELECT * FROM recent_queries {OK_POLLS_SEMI_JOIN}),
    statements AS (
        SELECT cluster_name, pid, starttime, arg_max(trim(user_name, ' '), snapshot_ts) AS user_name,
               arg_max(query_text, snapshot_ts) AS query_text
        FROM seen GROUP BY ALL
    ),
    candidates AS (
        SELECT s.cluster_name, s.pid, s.starttime, q.query_id,
               min(abs(epoch_us(wlm_start_time) - epoch_us(s.starttime))) AS distance
        FROM statements s JOIN seen USING (cluster_name, pid, starttime)
        JOIN queue_state q USING (cluster_name, snapshot_ts) JOIN history h USING (cluster_name, query_id)
        WHERE s.user_name IS NULL OR h.username IN (s.user_name, 'NULL')
        GROUP BY ALL HAVING distance <= 5000000
    ),
    links AS (
        SELECT * FROM candidates
        QUALIFY count(*) OVER (PARTITION BY cluster_name, pid, starttime ORDER BY distance) = 1
            AND count(*) OVER (PARTITION BY cluster_name, query_id ORDER BY distance) = 1
    ),
    costs AS (
        SELECT l.*, queue, exec_time, queue_time, num_diskhits, bcast_rows, coalesce(n_rows, 0)::BIGINT AS rows_scanned
        FROM links l JOIN history USING (cluster_name, query_id)
        LEFT JOIN (SELECT cluster_name, query_id, sum(row_count) AS n_rows FROM {SCAN_ROWS} GROUP BY ALL)
             USING (cluster_name, query_id)
    )
    SELECT s.*, CASE WHEN query_id IS NOT NULL THEN 'linked' WHEN found THEN 'ambiguous'
                     ELSE 'unmatched' END AS verdict,
           query_id, queue, exec_time, queue_time, num_diskhits, bcast_rows, rows_scanned
    FROM statements s LEFT JOIN costs USING (cluster_name, pid, starttime)
    LEFT JOIN (SELECT DISTINCT cluster_name, pid, starttime, true AS found FROM candidates)
         USING (cluster_name, pid, starttime)
"""

PLAN_REGRESSIONS = """
    WITH RECURSIVE lines AS (
        SELECT *, row_number() OVER (PARTITION BY cluster_name, query_id, parentid ORDER BY nodeid) AS nth,
               count(*) OVER (PARTITION BY cluster_name, query_id) AS n_lines
        FROM (SELECT DISTINCT cluster_name, query_id, nodeid, parentid, string_split(plannode, ' (cost=')[1] AS label
              FROM plan_nodes)
    ),
    placed AS (
        SELECT c.*, '' AS path FROM lines c
        ANTI JOIN lines p ON p.cluster_name = c.cluster_name AND p.query_id = c.query_id AND p.nodeid = c.parentid
        UNION ALL
        SELECT c.*, path || '.' || c.nth FROM placed p
        JOIN lines c ON p.cluster_name = c.cluster_name AND p.query_id = c.query_id AND p.nodeid = c.parentid
    ),
    plans AS (
        SELECT cluster_name, query_id, list([path, label] ORDER BY path) AS plan FROM placed GROUP BY ALL
        HAVING count(label) = max(n_lines) AND count(*) FILTER (path = '') = 1
    ),
    runs AS (
        SELECT cluster_name, query_id, min(starttime) < TIMESTAMP '2024-03-24' AS earlier,
               (epoch_us(max(endtime)) - epoch_us(min(starttime))) / 1e6 AS secs,
               coalesce(sum(row_count), 0)::DOUBLE AS n_rows
        FROM (SELECT DISTINCT * FROM scans WHERE starttime > TIMESTAMP '2001-01-01' AND endtime >= starttime)
        GROUP BY ALL
    )
    SELECT cluster_name, min(query_id) AS plan_query_id,
           count(*) FILTER (earlier) AS n_earlier, count(*) FILTER (NOT earlier) AS n_recent,
           median(secs) FILTER (earlier) AS seconds_earlier, median(secs) FILTER (NOT earlier) AS seconds_recent,
           median(n_rows) FILTER (earlier) AS rows_earlier, median(n_rows) FILTER (NOT earlier) AS rows_recent,
           seconds_recent / nullif(seconds_earlier, 0) AS slowdown
    FROM plans JOIN runs USING (cluster_name, query_id)
    GROUP BY cluster_name, plan HAVING n_earlier > 0 AND n_recent > 0
"""
