"""Reference SQL for jobs whose result plain SQL can state, over the stored tables as views.

Each constant computes the same rows as the job of the same name, written independently of the
Spark implementation (standard SQL as DuckDB runs it), and the test suite compares the two.
Positions follow the job's rule: a sequence number of ASCII digits compared as an integer
(length of the digits without leading zeros first, then the digits), then the sub-sequence.
"""

# Ledger rows and distinct (sequence, sub, msg_index, tag) pairs per shard and status.
LEDGER_STATUS_SUMMARY = """
WITH per_status AS (
  SELECT shard_id, status, count(*) AS rows,
         count(DISTINCT (sequence_number, sub_sequence_number, msg_index, tag)) AS pairs
  FROM delivery_ledger GROUP BY shard_id, status),
per_shard AS (
  SELECT shard_id, count(DISTINCT (sequence_number, sub_sequence_number, msg_index, tag)) AS all_pairs
  FROM delivery_ledger GROUP BY shard_id)
SELECT s.shard_id, s.status, s.rows, s.pairs, s.pairs / t.all_pairs AS share
FROM per_status s JOIN per_shard t ON s.shard_id IS NOT DISTINCT FROM t.shard_id
"""

# Pending pairs, the oldest pending entry, the latest entry and the age between them.
PENDING_BACKLOG_AGE = """
SELECT shard_id,
       count(DISTINCT CASE WHEN status = 'pending'
             THEN (sequence_number, sub_sequence_number, msg_index, tag) END) AS pending,
       min(CASE WHEN status = 'pending' THEN recorded_at END) AS oldest_pending,
       max(recorded_at) AS latest,
       (epoch_us(max(recorded_at)) - epoch_us(min(CASE WHEN status = 'pending' THEN recorded_at END))) / 1e6
         AS age_seconds
FROM delivery_ledger GROUP BY shard_id
"""

_POSITIONS = """
positioned AS (
  SELECT *,
         regexp_full_match(coalesce(sequence_number, ''), '[0-9]+') AND sub_sequence_number IS NOT NULL AS valid,
         CASE WHEN ltrim(sequence_number, '0') = '' THEN '0' ELSE ltrim(sequence_number, '0') END AS canon
  FROM stream_records)
"""

# Largest valid position per shard with counts of valid and invalid rows.
SHARD_HIGH_WATER = "WITH " + _POSITIONS + """,
counts AS (
  SELECT shard_id, count(*) FILTER (WHERE valid) AS records, count(*) FILTER (WHERE NOT valid) AS invalid
  FROM positioned GROUP BY shard_id),
ranked AS (
  SELECT shard_id, canon, sub_sequence_number,
         row_number() OVER (PARTITION BY shard_id
                            ORDER BY length(canon) DESC, canon DESC, sub_sequence_number DESC) AS rn
  FROM positioned WHERE valid)
SELECT c.shard_id, r.canon AS pos_seq, r.sub_sequence_number AS pos_sub, c.records, c.invalid
FROM counts c JOIN ranked r ON c.shard_id = r.shard_id AND r.rn = 1
"""

# Positions delivered more than once.
REDELIVERED_RECORDS = "WITH " + _POSITIONS + """
SELECT shard_id, canon AS pos_seq, sub_sequence_number AS pos_sub, count(*) AS copies,
       count(DISTINCT data) AS distinct_data, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM positioned WHERE valid
GROUP BY shard_id, canon, sub_sequence_number HAVING count(*) > 1
"""

# One record per position: earliest arrival, then smallest data text, then sequence text.
DEDUP_RECORDS_BY_POSITION = "WITH " + _POSITIONS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard_id, canon, sub_sequence_number
                               ORDER BY arrival_ts, data, sequence_number) AS rn,
         count(*) OVER (PARTITION BY shard_id, canon, sub_sequence_number) AS copies
  FROM positioned WHERE valid)
SELECT shard_id, canon AS pos_seq, sub_sequence_number AS pos_sub, sequence_number, partition_key, data,
       arrival_ts, copies
FROM ranked WHERE rn = 1
"""

_ROUTED = """
routed AS (
  SELECT *,
         CASE WHEN outcome = 'ignored' THEN 'ignored'
              WHEN outcome = 'failed' THEN 'error'
              WHEN tags IS NULL OR len(tags) = 0 THEN 'error'
              WHEN list_position(tags, '') IS NOT NULL OR list_aggregate(tags, 'count') < len(tags) THEN 'error'
              ELSE 'ok' END AS status,
         CASE WHEN outcome = 'ignored' THEN NULL
              WHEN outcome = 'failed' THEN 'unknown-error'
              WHEN tags IS NULL OR len(tags) = 0 THEN 'no-tags'
              WHEN list_position(tags, '') IS NOT NULL OR list_aggregate(tags, 'count') < len(tags) THEN 'blank-tag'
         END AS reason
  FROM outbound)
"""

# Each message's verdict.
ROUTE_MESSAGES = "WITH " + _ROUTED + """
SELECT shard_id, sequence_number, sub_sequence_number, msg_index, status, reason, tags FROM routed
"""

_FANNED = _ROUTED + """,
fanned AS (
  SELECT shard_id, sequence_number, sub_sequence_number, msg_index,
         CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS tag_index, unnest(tags) AS tag, arrival_ts,
         CAST(strlen(message) AS INTEGER) AS bytes
  FROM routed WHERE status = 'ok')
"""

# One row per ok message and tag.
FAN_OUT_TAGS = "WITH " + _FANNED + """
SELECT shard_id, sequence_number, sub_sequence_number, msg_index, tag_index, tag, arrival_ts, bytes FROM fanned
"""

# Volume per tag.
TAG_VOLUME = "WITH " + _FANNED + """
SELECT tag, count(*) AS deliveries,
       count(DISTINCT (shard_id, sequence_number, sub_sequence_number, msg_index)) AS messages,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT shard_id) AS shards, max(bytes) AS max_bytes
FROM fanned GROUP BY tag
"""

# Per shard and minute: tags first seen then and the running distinct count.
DISTINCT_TAGS_RUNNING = "WITH " + _FANNED + """,
rows_m AS (SELECT shard_id, tag, date_trunc('minute', arrival_ts) AS minute FROM fanned),
firsts AS (SELECT shard_id, tag, min(minute) AS minute FROM rows_m GROUP BY shard_id, tag),
new_m AS (SELECT shard_id, minute, count(*) AS new_tags FROM firsts GROUP BY shard_id, minute),
minutes AS (SELECT DISTINCT shard_id, minute FROM rows_m)
SELECT m.shard_id, m.minute, coalesce(n.new_tags, 0) AS new_tags,
       CAST(sum(coalesce(n.new_tags, 0)) OVER (PARTITION BY m.shard_id ORDER BY m.minute) AS BIGINT) AS tags_so_far
FROM minutes m LEFT JOIN new_m n ON m.shard_id = n.shard_id AND m.minute = n.minute
"""

_EVENTS = """
exploded AS (
  SELECT bundle_id, messageType, owner, logGroup, logStream,
         CAST(generate_subscripts(logEvents, 1) - 1 AS INTEGER) AS event_index, unnest(logEvents) AS ev
  FROM log_bundles),
bad AS (SELECT DISTINCT bundle_id FROM exploded WHERE ev.timestamp IS NULL),
good AS (
  SELECT bundle_id, event_index, messageType, owner, logGroup, logStream, ev.id AS event_id,
         make_timestamp(ev.timestamp * 1000) AS event_ts, ev.message AS message
  FROM exploded WHERE bundle_id NOT IN (SELECT bundle_id FROM bad))
"""

# One row per bundle event; a bundle with a NULL event time gives one error row.
EXPLODE_LOG_BUNDLES = "WITH " + _EVENTS + """
SELECT bundle_id, event_index, messageType, owner, logGroup, logStream, event_id, event_ts, message,
       CAST(NULL AS VARCHAR) AS error
FROM good
UNION ALL
SELECT bundle_id, NULL, messageType, owner, logGroup, logStream, NULL, NULL, NULL, 'bundle: an event has no timestamp'
FROM log_bundles WHERE bundle_id IN (SELECT bundle_id FROM bad)
"""

# One copy per event id: smallest bundle id, then event index; with the number of copies.
DEDUP_LOG_EVENTS = "WITH " + _EVENTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY bundle_id, event_index) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM good)
SELECT event_id, bundle_id, logGroup, logStream, event_ts, message, copies FROM ranked WHERE rn = 1
"""

# Counter sums per shard and minute; standard counters get zeros in every minute of the span.
MINUTE_COUNTERS = """
WITH stats AS (SELECT *, date_trunc('minute', ts) AS minute FROM consumer_stats),
span AS (SELECT shard_id, min(minute) AS lo, max(minute) AS hi FROM stats GROUP BY shard_id),
names(name) AS (VALUES ('processed-messages'), ('unknown-error'), ('no-tags'), ('blank-tag'), ('msg-batched'),
                       ('batches-sent'), ('batch-log-failures'), ('checkpoints-sent')),
grid AS (
  SELECT s.shard_id, g.minute, n.name
  FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 MINUTE)) AS minute) g, names n),
sums AS (
  SELECT shard_id, minute, name, sum(value) AS value FROM stats WHERE category = 'counter'
  GROUP BY shard_id, minute, name)
SELECT coalesce(g.shard_id, s.shard_id) AS shard_id, coalesce(g.minute, s.minute) AS minute,
       coalesce(g.name, s.name) AS name, CAST(coalesce(s.value, 0) AS BIGINT) AS value
FROM grid g FULL OUTER JOIN sums s
  ON g.shard_id IS NOT DISTINCT FROM s.shard_id AND g.minute = s.minute AND g.name = s.name
"""

# Idle batching: a row starts a batch when it arrives at least 10 s after the previous row.
IDLE_BATCHES = "WITH " + _FANNED + """,
ordered AS (
  SELECT *, CASE WHEN ltrim(sequence_number, '0') = '' THEN '0' ELSE ltrim(sequence_number, '0') END AS canon
  FROM fanned),
gaps AS (
  SELECT *, CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) >= 10000000 THEN 1 ELSE 0 END AS start
  FROM ordered
  WINDOW w AS (PARTITION BY shard_id, tag ORDER BY length(canon), canon, sub_sequence_number, msg_index, tag_index)),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY shard_id, tag ORDER BY length(canon), canon, sub_sequence_number,
                             msg_index, tag_index ROWS UNBOUNDED PRECEDING) AS batch_no
  FROM gaps)
SELECT shard_id, tag, CAST(batch_no AS BIGINT) AS batch_no,
       CAST(row_number() OVER (PARTITION BY shard_id, tag, batch_no
                               ORDER BY length(canon), canon, sub_sequence_number, msg_index, tag_index) - 1 AS INTEGER) AS idx,
       sequence_number, sub_sequence_number, msg_index, tag_index
FROM numbered
"""

def _greater(a: str, b: str) -> str:
    """SQL for: position a (canon, sub columns prefixed by alias) is after position b."""
    return (f"(length({a}.canon) > length({b}.canon) OR (length({a}.canon) = length({b}.canon) AND "
            f"({a}.canon > {b}.canon OR ({a}.canon = {b}.canon AND {a}.sub_sequence_number > {b}.sub_sequence_number))))")


_STARTS = """
cp AS (
  SELECT * REPLACE (coalesce(sub_sequence_number, 0) AS sub_sequence_number), sub_sequence_number AS given_sub,
         regexp_full_match(coalesce(sequence_number, ''), '[0-9]+') AS valid,
         CASE WHEN ltrim(sequence_number, '0') = '' THEN '0' ELSE ltrim(sequence_number, '0') END AS canon
  FROM shard_checkpoints),
starts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY checkpointed_at DESC, valid DESC,
                                 CASE WHEN valid THEN length(canon) END DESC, CASE WHEN valid THEN canon END DESC,
                                 sub_sequence_number DESC) AS k
    FROM cp) WHERE k = 1)
"""

# Records strictly after each shard's latest checkpoint, plus records without a valid position.
RECORDS_AFTER_CHECKPOINT = "WITH " + _POSITIONS + "," + _STARTS + f"""
SELECT r.shard_id, r.sequence_number, r.sub_sequence_number, r.partition_key, r.data, r.arrival_ts
FROM positioned r LEFT JOIN starts s ON r.shard_id = s.shard_id
WHERE s.shard_id IS NULL OR NOT s.valid OR NOT r.valid OR {_greater('r', 's')}
"""

_CLEAN = """
clean AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shard_id, canon, sub_sequence_number
                                 ORDER BY arrival_ts, data, sequence_number) AS rn
    FROM positioned WHERE valid) WHERE rn = 1)
"""

# Distinct positions and their base64 bytes after each shard's latest checkpoint.
CHECKPOINT_LAG = "WITH " + _POSITIONS + "," + _STARTS + "," + _CLEAN + f""",
behind AS (
  SELECT c.shard_id, count(*) AS records_behind, sum(length(c.data)) AS bytes_behind
  FROM clean c LEFT JOIN starts s ON c.shard_id = s.shard_id
  WHERE s.shard_id IS NULL OR NOT s.valid OR {_greater('c', 's')}
  GROUP BY c.shard_id)
SELECT sh.shard_id, s.sequence_number AS checkpoint_seq, CAST(coalesce(b.records_behind, 0) AS BIGINT) AS records_behind,
       CAST(coalesce(b.bytes_behind, 0) AS BIGINT) AS bytes_behind
FROM (SELECT DISTINCT shard_id FROM stream_records) sh
LEFT JOIN starts s ON sh.shard_id = s.shard_id LEFT JOIN behind b ON sh.shard_id = b.shard_id
"""

# Records that arrived at least 60 s before some record placed ahead of them.
OUT_OF_ORDER_ARRIVALS = "WITH " + _POSITIONS + "," + _CLEAN + """,
ahead AS (
  SELECT shard_id, canon, sub_sequence_number, arrival_ts,
         max(arrival_ts) OVER (PARTITION BY shard_id ORDER BY length(canon), canon, sub_sequence_number
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_arrival
  FROM clean)
SELECT shard_id, canon AS pos_seq, sub_sequence_number AS pos_sub, arrival_ts, ahead_arrival,
       (epoch_us(ahead_arrival) - epoch_us(arrival_ts)) / 1e6 AS lag_seconds
FROM ahead WHERE (epoch_us(ahead_arrival) - epoch_us(arrival_ts)) / 1e6 >= 60
"""

# Rounds of 1000 records per shard after the committed start, in position order.
RESUME_UNTIL_CAUGHT_UP = "WITH " + _POSITIONS + "," + _STARTS + "," + _CLEAN + f""",
todo AS (
  SELECT c.* FROM clean c LEFT JOIN starts s ON c.shard_id = s.shard_id
  WHERE s.shard_id IS NULL OR NOT s.valid OR {_greater('c', 's')})
SELECT shard_id, canon AS pos_seq, sub_sequence_number AS pos_sub,
       CAST(floor((row_number() OVER (PARTITION BY shard_id ORDER BY length(canon), canon, sub_sequence_number) - 1)
                  / 1000) + 1 AS INTEGER) AS round
FROM todo
"""

# Per shard: the position before the first pending record (or the last one), and pending records.
SAFE_RESUME_POSITIONS = """
WITH ledger AS (
  SELECT *,
         regexp_full_match(coalesce(sequence_number, ''), '[0-9]+') AND sub_sequence_number IS NOT NULL AS valid,
         CASE WHEN ltrim(sequence_number, '0') = '' THEN '0' ELSE ltrim(sequence_number, '0') END AS canon
  FROM delivery_ledger),
recs AS (
  SELECT shard_id, canon, sub_sequence_number AS sub, max(CASE WHEN status = 'pending' THEN 1 ELSE 0 END) AS pending
  FROM ledger WHERE valid GROUP BY shard_id, canon, sub_sequence_number),
ordered AS (
  SELECT *, lag(canon) OVER w AS prev_canon, lag(sub) OVER w AS prev_sub,
         row_number() OVER (PARTITION BY shard_id, pending ORDER BY length(canon), canon, sub) AS k,
         row_number() OVER (PARTITION BY shard_id ORDER BY length(canon) DESC, canon DESC, sub DESC) AS top
  FROM recs WINDOW w AS (PARTITION BY shard_id ORDER BY length(canon), canon, sub)),
first_pending AS (SELECT * FROM ordered WHERE pending = 1 AND k = 1),
last_one AS (SELECT * FROM ordered WHERE top = 1),
counts AS (SELECT shard_id, CAST(sum(pending) AS BIGINT) AS pending FROM recs GROUP BY shard_id)
SELECT c.shard_id,
       CASE WHEN f.shard_id IS NULL THEN l.canon ELSE f.prev_canon END AS pos_seq,
       CASE WHEN f.shard_id IS NULL THEN l.sub ELSE f.prev_sub END AS pos_sub,
       c.pending
FROM counts c JOIN last_one l ON c.shard_id = l.shard_id LEFT JOIN first_pending f ON c.shard_id = f.shard_id
"""

_N = "[a-z0-9-]+"
_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_ARN = "/arn%3Aaws%3Aecs%3Aus-east-1%3A999988887777%3Atask%2F"
_DUMMY = "12345678-1234-1234-1234-555566667777"

_ATTRIBUTED = _EVENTS + f""",
ruled AS (
  SELECT *,
    regexp_full_match(logGroup, '/aws/lambda/{_N}--{_N}') AS is_lambda,
    regexp_full_match(logGroup, '/ecs/{_N}--{_N}') AND regexp_full_match(logStream, 'fargate/{_N}--{_N}/[a-z0-9]+') AS is_fargate,
    regexp_matches(logStream, '{_N}--{_N}/default/{_UUID}') AS is_batch,
    regexp_full_match(logGroup, '/aws/rds/cluster/{_N}/slowquery') AS is_rds,
    regexp_full_match(logGroup, '/aws-glue/jobs/{_N}/{_N}/{_N}') AND regexp_full_match(logStream, 'jr_{_N}-.*') AS is_glue
  FROM good),
attributed AS (
  SELECT *,
    CASE WHEN is_lambda THEN 'lambda' WHEN is_fargate THEN 'fargate' WHEN is_batch THEN 'batch'
         WHEN is_rds THEN 'rds' WHEN is_glue THEN 'glue' ELSE 'default' END AS source_kind,
    CASE WHEN is_lambda THEN 'aws-lambda' WHEN is_fargate THEN 'aws-fargate' WHEN is_batch THEN 'aws-batch'
         WHEN is_rds THEN 'aws-rds' WHEN is_glue THEN 'aws-glue' ELSE logStream END AS hostname,
    CASE WHEN is_lambda THEN regexp_extract(logGroup, '^/aws/lambda/(({_N})--({_N}))$', 1) || '{_ARN}' ||
                             coalesce(nullif(regexp_extract(message, '{_UUID}', 0), ''), '{_DUMMY}')
         WHEN is_fargate THEN regexp_extract(logGroup, '^/ecs/(({_N})--({_N}))$', 1) || '{_ARN}' ||
                             regexp_extract(logStream, '^fargate/{_N}--{_N}/([a-z0-9]+)$', 1)
         WHEN is_batch THEN regexp_extract(logStream, '(({_N})--({_N}))/default/({_UUID})', 1) || '{_ARN}' ||
                             regexp_extract(logStream, '(({_N})--({_N}))/default/({_UUID})', 4)
         WHEN is_rds THEN regexp_extract(logGroup, '^/aws/rds/cluster/({_N})/slowquery$', 1)
         WHEN is_glue THEN regexp_extract(logGroup, '^/aws-glue/jobs/({_N})/({_N})/{_N}$', 1) || '--' ||
                           regexp_extract(logGroup, '^/aws-glue/jobs/({_N})/({_N})/{_N}$', 2) || '{_ARN}' ||
                           regexp_extract(logStream, '^(jr_{_N})-.*$', 1)
         ELSE logGroup || '--' || logStream || '{_ARN}' || '{_DUMMY}' END AS programname
  FROM ruled)
"""

# Source kind, host and program of each bundle event by the six ordered rules.
ATTRIBUTE_LOG_EVENTS = "WITH " + _ATTRIBUTED + """
SELECT bundle_id, event_index, source_kind, hostname, programname FROM attributed
"""

# Each attributed event as an RFC 3339 syslog line, its time plus one microsecond.
RENDER_SYSLOG_LINES = "WITH " + _ATTRIBUTED + """
SELECT bundle_id, event_index,
       strftime(event_ts + INTERVAL 1 MICROSECOND, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00 ' || hostname || ' ' ||
       programname || ': ' || message AS line
FROM attributed
"""

# Hourly events, bundles and programs per source kind and log group.
SOURCE_KIND_HOURLY = "WITH " + _ATTRIBUTED + """
SELECT source_kind, logGroup, date_trunc('hour', event_ts) AS hour, count(*) AS events,
       count(DISTINCT bundle_id) AS bundles, count(DISTINCT programname) AS programs
FROM attributed GROUP BY source_kind, logGroup, date_trunc('hour', event_ts)
"""

# Per function and hour over deduplicated function events: events, request ids, events without.
LAMBDA_REQUEST_COUNTS = "WITH " + _ATTRIBUTED + f""",
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY bundle_id, event_index) AS rn
                 FROM attributed) WHERE rn = 1 AND source_kind = 'lambda'),
req AS (
  SELECT regexp_extract(logGroup, '^/aws/lambda/(({_N})--({_N}))$', 1) AS function,
         date_trunc('hour', event_ts) AS hour, nullif(regexp_extract(message, '{_UUID}', 0), '') AS request
  FROM firsts)
SELECT function, hour, count(*) AS events, count(DISTINCT request) AS requests,
       count(*) FILTER (WHERE request IS NULL) AS without_id
FROM req GROUP BY function, hour
"""

# Ledger of a delivery whose sender always succeeds: statuses do not depend on batch numbers.
DELIVER_BATCHES = "WITH " + _FANNED + """
SELECT shard_id, sequence_number, sub_sequence_number, msg_index, tag_index, tag,
       CASE WHEN bytes > 4194304 THEN 'dead' ELSE 'sent' END AS status
FROM fanned
UNION ALL
SELECT shard_id, sequence_number, sub_sequence_number, msg_index, NULL, NULL,
       CASE WHEN status = 'ignored' THEN 'ignored' ELSE 'dead' END
FROM routed WHERE status <> 'ok'
"""

# Last gauge reading per shard, name and minute, carried through minutes without one.
MINUTE_GAUGES = """
WITH stats AS (SELECT *, date_trunc('minute', ts) AS minute FROM consumer_stats),
span AS (SELECT shard_id, max(minute) AS hi FROM stats GROUP BY shard_id),
ranked AS (
  SELECT shard_id, name, minute, value,
         row_number() OVER (PARTITION BY shard_id, name, minute ORDER BY ts DESC, value DESC) AS k
  FROM stats WHERE category = 'gauge'),
readings AS (SELECT shard_id, name, minute, value FROM ranked WHERE k = 1),
firsts AS (SELECT shard_id, name, min(minute) AS lo FROM readings GROUP BY shard_id, name),
grid AS (
  SELECT f.shard_id, f.name, g.minute
  FROM firsts f JOIN span s ON f.shard_id IS NOT DISTINCT FROM s.shard_id,
       LATERAL (SELECT unnest(generate_series(f.lo, s.hi, INTERVAL 1 MINUTE)) AS minute) g),
joined AS (
  SELECT g.shard_id, g.name, g.minute, r.value AS reading
  FROM grid g LEFT JOIN readings r
    ON g.shard_id IS NOT DISTINCT FROM r.shard_id AND g.name = r.name AND g.minute = r.minute)
SELECT shard_id, name, minute,
       last_value(reading IGNORE NULLS) OVER (PARTITION BY shard_id, name ORDER BY minute
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       reading IS NULL AS carried
FROM joined
"""

# Each shard's checkpoint advanced to the ledger's resume position, never moved back.
MERGE_SHARD_CHECKPOINTS = "WITH " + _STARTS + """,
resume AS (""" + SAFE_RESUME_POSITIONS + """),
both_sides AS (
  SELECT coalesce(s.shard_id, r.shard_id) AS shard_id, s.sequence_number AS cur_seq,
         s.given_sub AS cur_sub, coalesce(s.valid, false) AS cur_valid, s.canon AS cur_canon,
         r.pos_seq AS new_canon, r.pos_sub AS new_sub
  FROM starts s FULL OUTER JOIN resume r ON s.shard_id = r.shard_id),
decided AS (
  SELECT *, new_canon IS NOT NULL AND (
           NOT cur_valid OR length(new_canon) > length(cur_canon)
           OR (length(new_canon) = length(cur_canon) AND (new_canon > cur_canon
               OR (new_canon = cur_canon AND new_sub > coalesce(cur_sub, 0))))) AS use_ledger
  FROM both_sides)
SELECT shard_id,
       CASE WHEN use_ledger THEN new_canon ELSE cur_seq END AS sequence_number,
       CASE WHEN use_ledger THEN new_sub ELSE cur_sub END AS sub_sequence_number,
       CASE WHEN use_ledger THEN 'ledger' ELSE 'existing' END AS source
FROM decided
"""

# Sequence and base64 validation with a sortable position; error texts as the job writes them.
NORMALIZE_RECORDS = "WITH " + _POSITIONS + """,
checked AS (
  SELECT *, coalesce(length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}'), false) AS b64
  FROM positioned)
SELECT shard_id, sequence_number, sub_sequence_number, partition_key,
       CASE WHEN b64 THEN from_base64(data) END AS data, arrival_ts,
       CASE WHEN valid THEN CAST(length(canon) AS INTEGER) END AS pos_len,
       CASE WHEN valid THEN canon END AS pos_seq,
       CASE WHEN valid THEN sub_sequence_number END AS pos_sub,
       CASE WHEN NOT valid THEN 'normalize: sequence number is not a decimal integer'
            WHEN NOT b64 THEN 'normalize: data is not standard base64' END AS error
FROM checked
"""

_HEADER = (r"^([A-Z][a-z]{2} [ 0-9][0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2}T[^\t\n\f\r\v ]+)"
           r" ([^\t\n\f\r\v ]+) ([^\[: ]*)(?:\[[^\]]*\])?:? ?")

# Syslog lines split into stamp, host, program and body; traditional stamps read in 2026, UTC.
PARSE_SYSLOG = f"""
WITH h AS (SELECT line_id, line, regexp_extract(line, '{_HEADER}', 0) AS hdr FROM log_lines),
p AS (
  SELECT *, regexp_extract(hdr, '{_HEADER}', 1) AS stamp, regexp_extract(hdr, '{_HEADER}', 2) AS host,
         regexp_extract(hdr, '{_HEADER}', 3) AS prog
  FROM h),
t AS (
  SELECT *,
         CASE WHEN hdr = '' THEN NULL
              WHEN regexp_matches(stamp, '^[A-Z][a-z]{{2}} ')
                THEN try_strptime(replace(stamp, '  ', ' ') || ' 2026', '%b %d %H:%M:%S %Y')::TIMESTAMPTZ
              ELSE coalesce(try_strptime(stamp, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(stamp, '%Y-%m-%dT%H:%M:%S%z'),
                            try_strptime(replace(stamp, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                            try_strptime(replace(stamp, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
         END AS ts
  FROM p)
SELECT line_id, ts AS timestamp,
       CASE WHEN ts IS NOT NULL THEN host END AS hostname,
       CASE WHEN ts IS NOT NULL THEN prog END AS programname,
       CASE WHEN ts IS NOT NULL THEN substr(line, length(hdr) + 1) END AS rawlog,
       CASE WHEN line IS NULL THEN 'syslog: no line'
            WHEN hdr = '' THEN 'syslog: line does not match the syslog layout'
            WHEN ts IS NULL THEN 'syslog: unparsable timestamp' END AS error
FROM t
"""

_CONTAINER = ("([a-z0-9-]+)--([a-z0-9-]+)/arn%3Aaws%3Aecs%3Aus-(?:west|east)-[1-2]%3A[0-9]{12}%3Atask%2F"
              "([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[a-z0-9]{32}|jr_[a-z0-9-]+)")

# Container env, app and task from program names of parsed syslog lines.
ENRICH_CONTAINER_META = f"""
WITH parsed AS ({PARSE_SYSLOG})
SELECT line_id,
       CASE WHEN regexp_matches(programname, '{_CONTAINER}') THEN regexp_extract(programname, '{_CONTAINER}', 1) END AS container_env,
       CASE WHEN regexp_matches(programname, '{_CONTAINER}') THEN regexp_extract(programname, '{_CONTAINER}', 2) END AS container_app,
       CASE WHEN regexp_matches(programname, '{_CONTAINER}') THEN regexp_extract(programname, '{_CONTAINER}', 3) END AS container_task
FROM parsed WHERE error IS NULL
"""

_SLOW = r"#[\t\n\f\r ]User@Host:[\t\n\f\r ]([a-zA-Z]+\[[a-zA-Z]+\])[\t\n\f\r ]@[\t\n\f\r ].*Id:[\t\n\f\r ]+([0-9]+)"

# Database user and connection id of slow-query entries on the database host.
ENRICH_SLOW_QUERIES = f"""
WITH parsed AS ({PARSE_SYSLOG})
SELECT line_id,
       CASE WHEN hostname = 'aws-rds' AND regexp_matches(rawlog, '{_SLOW}') THEN regexp_extract(rawlog, '{_SLOW}', 1) END AS user,
       CASE WHEN hostname = 'aws-rds' AND regexp_matches(rawlog, '{_SLOW}') THEN regexp_extract(rawlog, '{_SLOW}', 2) END AS user_id
FROM parsed WHERE error IS NULL
"""

# Fluent Bit envelopes: checks in order, then host, body and container identity.
PARSE_FLUENTBIT = r"""
WITH j AS (
  SELECT line_id, line, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS obj FROM log_lines),
f AS (
  SELECT *,
    CASE WHEN obj AND json_type(line, '$.fluent_ts') = 'VARCHAR' THEN line ->> '$.fluent_ts' END AS ts_text,
    CASE WHEN obj AND json_type(line, '$.log') = 'VARCHAR' THEN line ->> '$.log' END AS log,
    CASE WHEN obj AND json_type(line, '$.ecs_task_definition') = 'VARCHAR' THEN line ->> '$.ecs_task_definition' END AS def,
    CASE WHEN obj AND json_type(line, '$.ecs_task_arn') = 'VARCHAR' THEN line ->> '$.ecs_task_arn' END AS arn
  FROM j),
t AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[+-][0-9]{4}')
                 THEN try_strptime(regexp_replace(ts_text, '\.([0-9]{1,6})[0-9]*', '.\1'),
                                   ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) END AS ts
  FROM f),
e AS (
  SELECT *, CASE WHEN NOT obj THEN 'fluentbit: not one JSON object'
                 WHEN ts_text IS NULL OR ts_text = '' THEN 'fluentbit: no timestamp'
                 WHEN ts IS NULL THEN 'fluentbit: timestamp has bad format'
                 WHEN log IS NULL THEN 'fluentbit: no log' END AS error
  FROM t)
SELECT line_id, CASE WHEN error IS NULL THEN ts END AS timestamp,
       CASE WHEN error IS NULL THEN 'aws-fargate' END AS hostname,
       CASE WHEN error IS NULL THEN log END AS rawlog,
       CASE WHEN error IS NULL AND len(string_split(def, '--')) >= 3 THEN string_split(def, '--')[1] END AS container_env,
       CASE WHEN error IS NULL AND len(string_split(def, '--')) >= 3 THEN string_split(def, '--')[2] END AS container_app,
       CASE WHEN error IS NULL AND strpos(arn, '/') > 0 THEN regexp_extract(arn, '[^/]*$', 0) END AS container_task,
       error
FROM e
"""

SENDER_RETRY_REPORT = """
WITH batches AS (
  SELECT tag, count(*) AS n, count(*) FILTER (outcome IN ('sent', 'partial')) AS ok
  FROM (SELECT DISTINCT * FROM send_attempts)
  GROUP BY epoch, shard_id, tag, batch_no)
SELECT tag, count(*), sum(n), count(*) FILTER (n > 1), max(n), count(*) FILTER (ok = 0), count(*) FILTER (ok > 1)
FROM batches GROUP BY tag
"""

SHARD_SPLIT_POINTS = """
WITH keys AS (
  SELECT shard_id, partition_key, md5(partition_key) AS hash, sum(length(data)) AS size
  FROM (SELECT DISTINCT * FROM stream_records) GROUP BY shard_id, partition_key),
summed AS (
  SELECT *, sum(size) OVER (PARTITION BY shard_id) AS bytes,
         sum(size) OVER (PARTITION BY shard_id ORDER BY hash) AS lower,
         first_value(partition_key) OVER biggest AS top_key, first_value(size) OVER biggest AS top_size
  FROM keys WINDOW biggest AS (PARTITION BY shard_id ORDER BY size DESC, encode(partition_key)))
SELECT shard_id, any_value(bytes), min(hash), min(lower) / nullif(any_value(bytes), 0), any_value(top_key),
       any_value(top_size) / nullif(any_value(bytes), 0)
FROM summed WHERE lower * 2 >= bytes GROUP BY shard_id
"""

BY_QUERY = {
    "parse_fluentbit": PARSE_FLUENTBIT,
    "enrich_container_meta": ENRICH_CONTAINER_META,
    "enrich_slow_queries": ENRICH_SLOW_QUERIES,
    "parse_syslog": PARSE_SYSLOG,
    "deliver_batches": DELIVER_BATCHES,
    "attribute_log_events": ATTRIBUTE_LOG_EVENTS,
    "render_syslog_lines": RENDER_SYSLOG_LINES,
    "source_kind_hourly": SOURCE_KIND_HOURLY,
    "lambda_request_counts": LAMBDA_REQUEST_COUNTS,
    "route_messages": ROUTE_MESSAGES,
    "fan_out_tags": FAN_OUT_TAGS,
    "tag_volume": TAG_VOLUME,
    "distinct_tags_running": DISTINCT_TAGS_RUNNING,
    "explode_log_bundles": EXPLODE_LOG_BUNDLES,
    "dedup_log_events": DEDUP_LOG_EVENTS,
    "idle_batches": IDLE_BATCHES,
    "sender_retry_report": SENDER_RETRY_REPORT,
    "shard_split_points": SHARD_SPLIT_POINTS,
}
