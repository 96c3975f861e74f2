"""Reference SQL (DuckDB dialect) stating what the correlation jobs return.

Each constant reads the input tables as views named after them (``event_messages``, ...) and
is written the direct way, with windows over whole transactions, so that it can check the
distributed plans of the jobs. The tests run them with DuckDB and compare the rows.
"""

# Decoded events: one row per distinct record of the five required topics whose payload is a
# JSON object with a non-empty string transaction.
DECODED_EVENTS_CTE = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         "timestamp" AS ts, decode(value) AS txt, key
  FROM event_messages
  WHERE topic IN ('Events-TypeA', 'Events-TypeB', 'Events-TypeC', 'Events-TypeD', 'Events-TypeE')
    AND value IS NOT NULL
), parsed AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM rec
), obj AS (
  SELECT * FROM parsed WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), decoded AS (
  SELECT json_extract_string(j, '$.transaction') AS "transaction",
         substr(topic, 8) AS event_type,
         CASE json_type(j, '$.log') WHEN 'VARCHAR' THEN json_extract_string(j, '$.log')
              WHEN 'NULL' THEN NULL ELSE nullif(regexp_extract(txt, '"log"[ ]*:[ ]*([{][^{}]*[}]|[^,{} ]+)', 1), '') END AS log,
         ts, topic, "partition", "offset", key
  FROM obj
  WHERE json_type(j, '$.transaction') = 'VARCHAR' AND json_extract_string(j, '$.transaction') <> ''
)"""

DECODED_EVENTS_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT "transaction", event_type, log, ts, topic, "partition", "offset" FROM decoded
"""

# Accepted / late marking of every decoded event, with timeout 120 s.
MARKED_EVENTS_CTE = DECODED_EVENTS_CTE + """,
marked AS (
  SELECT *,
         coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 120000000, false)::INT AS is_gap,
         (row_number() OVER (PARTITION BY "transaction", event_type
                             ORDER BY ts, topic, "partition", "offset") = 1)::INT AS is_new,
         row_number() OVER w AS pos
  FROM decoded
  WINDOW w AS (PARTITION BY "transaction" ORDER BY ts, topic, "partition", "offset")
), tagged AS (
  SELECT *,
         sum(is_gap) OVER w2 = 0 AND sum(is_new) OVER w2 - is_new < 5 AS accepted,
         sum(is_new) OVER w2 - is_new >= 5 AS after_complete
  FROM marked
  WINDOW w2 AS (PARTITION BY "transaction" ORDER BY pos ROWS UNBOUNDED PRECEDING)
)"""

CORRELATED_CTE = MARKED_EVENTS_CTE + """,
correlated AS (
  SELECT "transaction",
         CASE WHEN count(DISTINCT event_type) = 5 THEN 'complete'
              WHEN (SELECT epoch_us(max(ts)) FROM decoded) - epoch_us(max(ts)) > 120000000
                THEN 'expired'
              ELSE 'pending' END AS status,
         arg_max_null(log, pos) FILTER (event_type = 'TypeA') AS typea_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeB') AS typeb_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeC') AS typec_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeD') AS typed_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeE') AS typee_value,
         count(*) AS n_events,
         max(ts) AS last_seen
  FROM tagged WHERE accepted GROUP BY "transaction"
)"""

CORRELATED_TRANSACTIONS_SQL = "WITH " + CORRELATED_CTE + """
SELECT * FROM correlated
"""

LATE_EVENTS_SQL = "WITH " + MARKED_EVENTS_CTE + """
SELECT topic, "partition", "offset", "transaction", event_type, ts,
       CASE WHEN after_complete THEN 'after_complete' ELSE 'after_gap' END AS reason
FROM tagged WHERE NOT accepted
"""

# Per-transaction details of accepted events: presence of each type and first arrival order.
DETAIL_CTE = CORRELATED_CTE + """,
acc AS (SELECT * FROM tagged WHERE accepted),
detail AS (
  SELECT c.*, d.first_seen, d.types, d.arrival, d.completing_type,
         (SELECT epoch_us(max(ts)) FROM decoded) AS as_of_us
  FROM correlated c JOIN (
    SELECT "transaction", min(ts) AS first_seen, list(DISTINCT event_type) AS types,
           list(event_type ORDER BY pos) FILTER (is_new = 1) AS arrival,
           arg_max(event_type, pos) AS completing_type
    FROM acc GROUP BY "transaction") d USING ("transaction")
), type_list AS (
  SELECT unnest(['TypeA', 'TypeB', 'TypeC', 'TypeD', 'TypeE']) AS event_type
)"""

_SLOT_COLUMNS = "typea_value, typeb_value, typec_value, typed_value, typee_value"

CORRELATED_COMPLETE_SQL = "WITH " + CORRELATED_CTE + f"""
SELECT "transaction", {_SLOT_COLUMNS}, n_events, last_seen FROM correlated WHERE status = 'complete'
"""

CORRELATED_EXPIRED_SQL = "WITH " + CORRELATED_CTE + f"""
SELECT "transaction", {_SLOT_COLUMNS}, n_events, last_seen FROM correlated WHERE status = 'expired'
"""

EVENT_DISPOSITION_SQL = "WITH " + MARKED_EVENTS_CTE + """
SELECT topic, "partition", "offset", "transaction", event_type, pos AS position, accepted,
       CASE WHEN accepted THEN 'accepted' WHEN after_complete THEN 'after_complete'
            ELSE 'after_gap' END AS reason,
       accepted AND is_new = 0 AS overwrites
FROM tagged
"""

LATEST_SLOTS_SQL = "WITH " + MARKED_EVENTS_CTE + """
SELECT "transaction",
       arg_max_null(log, pos) FILTER (event_type = 'TypeA') AS typea_value,
       arg_max_null(log, pos) FILTER (event_type = 'TypeB') AS typeb_value,
       arg_max_null(log, pos) FILTER (event_type = 'TypeC') AS typec_value,
       arg_max_null(log, pos) FILTER (event_type = 'TypeD') AS typed_value,
       arg_max_null(log, pos) FILTER (event_type = 'TypeE') AS typee_value
FROM tagged GROUP BY "transaction"
"""

LAST_SEEN_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT "transaction", min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS n_events
FROM decoded GROUP BY "transaction"
"""

STATE_SNAPSHOT_SQL = "WITH " + CORRELATED_CTE + """
SELECT s."transaction", s.typea_value, s.typeb_value, s.typec_value, s.typed_value, s.typee_value,
       s.last_seen, s.n_events, c.status, c.status IN ('complete', 'expired') AS closed
FROM (
  SELECT "transaction",
         arg_max_null(log, pos) FILTER (event_type = 'TypeA') AS typea_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeB') AS typeb_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeC') AS typec_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeD') AS typed_value,
         arg_max_null(log, pos) FILTER (event_type = 'TypeE') AS typee_value,
         max(ts) AS last_seen, count(*) AS n_events
  FROM tagged GROUP BY "transaction") s JOIN correlated c USING ("transaction")
"""

KEY_BY_TRANSACTION_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT "transaction", count(*) AS n_records, count(DISTINCT topic) AS n_topics,
       count(DISTINCT (topic, "partition")) AS n_partitions
FROM decoded GROUP BY "transaction"
"""

PENDING_TRANSACTIONS_SQL = "WITH " + DETAIL_CTE + """
SELECT "transaction", last_seen, (as_of_us - epoch_us(last_seen)) // 1000 AS idle_ms, n_events,
       [t FOR t IN ['TypeA', 'TypeB', 'TypeC', 'TypeD', 'TypeE'] IF NOT list_contains(types, t)]
         AS missing
FROM detail WHERE status = 'pending'
"""

COMPLETION_LATENCY_SQL = "WITH " + DETAIL_CTE + """
SELECT "transaction", first_seen, last_seen AS completed_at,
       (epoch_us(last_seen) - epoch_us(first_seen)) // 1000 AS latency_ms
FROM detail WHERE status = 'complete'
"""

HOURLY_OUTCOMES_SQL = "WITH " + CORRELATED_CTE + """
SELECT date_trunc('hour', last_seen) AS hour, status, count(*) AS n_transactions,
       sum(n_events) AS n_events
FROM correlated GROUP BY ALL
"""

LAST_ARRIVING_TYPE_SQL = "WITH " + DETAIL_CTE + """
SELECT t.event_type, coalesce(n, 0) AS n_complete,
       coalesce(n, 0) / nullif((SELECT count(*) FROM detail WHERE status = 'complete'), 0) AS share
FROM type_list t LEFT JOIN (
  SELECT completing_type AS event_type, count(*) AS n FROM detail WHERE status = 'complete'
  GROUP BY ALL) USING (event_type)
"""

NULL_PAYLOAD_SLOTS_SQL = "WITH " + DETAIL_CTE + """
SELECT status, t.event_type,
       count(*) FILTER (list_contains(types, t.event_type)) AS n_present,
       count(*) FILTER (list_contains(types, t.event_type) AND CASE t.event_type
           WHEN 'TypeA' THEN typea_value WHEN 'TypeB' THEN typeb_value
           WHEN 'TypeC' THEN typec_value WHEN 'TypeD' THEN typed_value
           ELSE typee_value END IS NULL) AS n_null
FROM detail, type_list t GROUP BY ALL
"""

ARRIVAL_PATTERN_SQL = "WITH " + DETAIL_CTE + """
SELECT "transaction", status,
       CASE WHEN status = 'expired' THEN 'omitted'
            WHEN arrival = ['TypeA', 'TypeB', 'TypeC', 'TypeD', 'TypeE'] THEN 'in_order'
            ELSE 'out_of_order' END AS pattern,
       arrival
FROM detail WHERE status IN ('complete', 'expired')
"""

MISSING_TYPES_SQL = "WITH " + DETAIL_CTE + """
SELECT "transaction", t.event_type FROM detail, type_list t
WHERE status = 'expired' AND NOT list_contains(types, t.event_type)
"""

MISSING_TYPE_BY_SERVICE_SQL = "WITH " + DETAIL_CTE + """,
miss AS (
  SELECT t.event_type, count(*) AS n FROM detail, type_list t
  WHERE status = 'expired' AND NOT list_contains(types, t.event_type) GROUP BY ALL)
SELECT c.event_type, c.owner_service, coalesce(m.n, 0) AS n_missing,
       coalesce(m.n, 0) / nullif((SELECT count(*) FROM detail WHERE status = 'expired'), 0) AS share
FROM topic_catalog c LEFT JOIN miss m USING (event_type)
WHERE c.required
"""

SLOT_FILL_RATES_SQL = "WITH " + DETAIL_CTE + """,
closed AS (SELECT * FROM detail WHERE status IN ('complete', 'expired'))
SELECT *, n_filled / nullif(n_closed, 0) AS fill_rate FROM (
  SELECT c.event_type, c.owner_service, (SELECT count(*) FROM closed) AS n_closed,
         (SELECT count(*) FROM closed WHERE list_contains(types, c.event_type)) AS n_filled
  FROM topic_catalog c WHERE c.required)
"""

SLOT_OVERWRITES_SQL = "WITH " + MARKED_EVENTS_CTE + """
SELECT "transaction", event_type, count(*) AS n_accepted, count(*) - 1 AS n_overwrites,
       arg_max_null(log, pos) AS kept_log
FROM tagged WHERE accepted GROUP BY ALL HAVING count(*) > 1
"""

HOT_TRANSACTIONS_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT row_number() OVER (ORDER BY n_events DESC, "transaction") AS rank, *,
       n_events / (SELECT count(*) FROM decoded) AS share
FROM (SELECT "transaction", count(*) AS n_events, count(DISTINCT event_type) AS n_types
      FROM decoded GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

GAP_DISTRIBUTION_SQL = "WITH " + MARKED_EVENTS_CTE + """,
gaps AS (
  SELECT (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY "transaction" ORDER BY pos))) / 1000.0
         AS g FROM tagged),
b AS (
  SELECT CASE WHEN g < 1000 THEN 'lt_1s' WHEN g < 10000 THEN '1s_10s'
              WHEN g < 60000 THEN '10s_60s' WHEN g <= 120000 THEN '60s_120s'
              WHEN g <= 600000 THEN '120s_10m' ELSE 'gt_10m' END AS bucket
  FROM gaps WHERE g IS NOT NULL)
SELECT n.bucket, count(b.bucket) AS n_gaps
FROM (SELECT unnest(['lt_1s', '1s_10s', '10s_60s', '60s_120s', '120s_10m', 'gt_10m']) AS bucket) n
LEFT JOIN b USING (bucket) GROUP BY ALL
"""

MINIMAL_COMPLETE_TIMEOUT_SQL = "WITH " + MARKED_EVENTS_CTE + """,
g AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY "transaction" ORDER BY pos)) AS gap,
         sum(is_new) OVER (PARTITION BY "transaction" ORDER BY pos ROWS UNBOUNDED PRECEDING) AS covered
  FROM tagged),
done AS (SELECT "transaction", min(pos) AS n_before FROM g WHERE covered = 5 GROUP BY ALL)
SELECT "transaction", coalesce(max(gap), 0) // 1000 AS min_timeout_ms, any_value(d.n_before) AS n_before
FROM g JOIN done d USING ("transaction") WHERE g.pos <= d.n_before GROUP BY ALL
"""

TRANSACTION_ID_VARIANTS_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT lower(regexp_replace(split_part("transaction", '(', 1), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))
         AS canonical,
       count(DISTINCT "transaction") AS n_variants, count(*) AS n_events
FROM decoded GROUP BY ALL HAVING count(DISTINCT "transaction") >= 2
"""

LOG_LENGTH_BY_TYPE_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT event_type, count(*) AS n_events, count(*) FILTER (log IS NULL) AS n_null_log,
       min(length(log)) AS min_len, max(length(log)) AS max_len, avg(length(log)) AS avg_len
FROM decoded GROUP BY ALL
"""

KEY_MISMATCH_AUDIT_SQL = "WITH " + DECODED_EVENTS_CTE + """,
k AS (SELECT *, decode(key) AS k FROM decoded)
SELECT topic, "partition", "offset", "transaction", k AS key,
       CASE WHEN k IS NULL THEN 'null_key' WHEN k = "transaction" THEN 'unquoted'
            ELSE 'different' END AS kind
FROM k
WHERE NOT coalesce(CASE WHEN json_valid(k) THEN json_type(k::JSON) = 'VARCHAR'
                        AND json_extract_string(k::JSON, '$') = "transaction" END, false)
"""

_RECORDS_CTE = """
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages),
verd AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM recs),
verdicts AS (
  SELECT topic, "partition", "offset", "timestamp", key, value,
         CASE WHEN topic NOT IN ('Events-TypeA', 'Events-TypeB', 'Events-TypeC', 'Events-TypeD',
                                 'Events-TypeE') THEN 'unknown_topic'
              WHEN value IS NULL THEN 'tombstone'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
              WHEN coalesce(json_type(j, '$.transaction'), 'NULL') = 'NULL' THEN 'no_transaction'
              WHEN json_type(j, '$.transaction') <> 'VARCHAR'
                   OR json_extract_string(j, '$.transaction') = '' THEN 'bad_transaction'
              ELSE 'ok' END AS verdict,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT'
                   AND json_type(j, '$.transaction') = 'VARCHAR'
                   AND json_extract_string(j, '$.transaction') <> ''
              THEN json_extract_string(j, '$.transaction') END AS tx
  FROM verd)"""

VALIDATE_MESSAGES_SQL = "WITH " + _RECORDS_CTE + """
SELECT v.topic, v."partition", v."offset", v.verdict, c.n AS n_copies
FROM verdicts v JOIN (SELECT topic, "partition", "offset", count(*) AS n FROM event_messages
                      GROUP BY ALL) c USING (topic, "partition", "offset")
"""

TYPE_VOLUME_HOURLY_SQL = "WITH " + _RECORDS_CTE + """
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS n_records,
       count(*) FILTER (verdict = 'ok') AS n_decoded,
       count(DISTINCT tx) FILTER (verdict = 'ok') AS n_transactions
FROM verdicts WHERE verdict <> 'unknown_topic' GROUP BY ALL
"""

UNKNOWN_TYPE_EVENTS_SQL = "WITH " + _RECORDS_CTE + """,
req AS (SELECT DISTINCT tx FROM verdicts WHERE verdict = 'ok')
SELECT topic, count(*) AS n_records, count(DISTINCT tx) AS n_transactions,
       count(DISTINCT tx) FILTER (tx IN (SELECT tx FROM req)) AS n_also_required
FROM verdicts WHERE verdict = 'unknown_topic' GROUP BY ALL
"""

DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS n_copies FROM event_messages
GROUP BY ALL HAVING count(*) > 1
"""

RESENT_MESSAGES_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages)
SELECT topic, "partition", min("offset") AS first_offset, "timestamp" AS ts, count(*) AS n_records
FROM recs GROUP BY topic, "partition", key, value, "timestamp" HAVING count(*) >= 2
"""

PARTITION_OFFSET_RANGES_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages)
SELECT topic, "partition", count(*) AS n_records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS n_missing,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM recs GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM event_messages),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - prev - 1 AS gap_size
FROM p WHERE "offset" - prev > 1
"""

_LATENESS_CTE = """
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM event_messages),
l AS (
  SELECT *, epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp") AS late
  FROM recs)"""

TIMESTAMP_DISORDER_SQL = "WITH " + _LATENESS_CTE + """
SELECT topic, "partition", count(*) AS n_records, count(*) FILTER (late > 0) AS n_late,
       coalesce(max(late) FILTER (late > 0), 0) // 1000 AS max_lateness_ms
FROM l GROUP BY ALL
"""

WATERMARK_LATENESS_SQL = "WITH " + _LATENESS_CTE + """
SELECT a AS allowance_s,
       count(*) FILTER (coalesce(late, 0) > a::BIGINT * 1000000) AS n_behind, count(*) AS n_records
FROM l, (SELECT unnest([0, 10, 120, 600, 3600, 21600]) AS a)
WHERE topic IN ('Events-TypeA', 'Events-TypeB', 'Events-TypeC', 'Events-TypeD', 'Events-TypeE')
GROUP BY ALL
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time
  FROM consumer_offsets GROUP BY ALL),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM event_messages GROUP BY ALL)
SELECT l.*, e.log_end,
       CASE WHEN e.log_end IS NOT NULL THEN greatest(e.log_end - l.committed_offset, 0) END AS lag
FROM latest l LEFT JOIN ends e USING (topic, "partition")
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY commit_time, committed_offset) AS prev FROM c)
SELECT group_id, topic, "partition", commit_time, committed_offset, prev AS previous_offset,
       prev - committed_offset AS rewind
FROM p WHERE committed_offset < prev
"""

_CURRENT_CONTEXT_CTE = """
ctx AS (SELECT DISTINCT * FROM txn_context),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "transaction"
                                                   ORDER BY change_id DESC) AS rn FROM ctx)
        WHERE rn = 1 AND op <> 'd')"""

MERGE_CONTEXT_CDC_SQL = "WITH " + _CURRENT_CONTEXT_CTE + """
SELECT "transaction", change_id, merchant_id, account_id, channel, country, amount, currency,
       created_at, changed_at FROM cur
"""

CONTEXT_HISTORY_SQL = """
WITH ctx AS (SELECT DISTINCT * FROM txn_context)
SELECT "transaction", change_id,
       row_number() OVER (PARTITION BY "transaction" ORDER BY change_id) AS version, op,
       merchant_id, amount, currency, channel, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY "transaction" ORDER BY change_id) AS valid_to,
       change_id = max(change_id) OVER (PARTITION BY "transaction") AND op <> 'd' AS is_current
FROM ctx
"""

ENRICHED_CTE = CORRELATED_CTE + "," + _CURRENT_CONTEXT_CTE + """,
enriched AS (
  SELECT c.*, cur.merchant_id, cur.account_id, cur.channel, cur.country, cur.amount, cur.currency
  FROM correlated c LEFT JOIN cur ON split_part(c."transaction", '(', 1) = cur."transaction")"""

ENRICH_RESULTS_SQL = "WITH " + ENRICHED_CTE + """
SELECT * FROM enriched
"""

ENRICH_AS_OF_CLOSE_SQL = "WITH " + CORRELATED_CTE + """,
ctx AS (SELECT DISTINCT * FROM txn_context),
m AS (
  SELECT c."transaction", arg_max(x, x.change_id) AS w
  FROM correlated c JOIN (SELECT "transaction" AS t, changed_at,
                                 {'change_id': change_id, 'op': op, 'merchant_id': merchant_id,
                                  'channel': channel, 'amount': amount, 'currency': currency} AS x
                          FROM ctx) k
    ON split_part(c."transaction", '(', 1) = k.t AND k.changed_at <= c.last_seen
  GROUP BY ALL)
SELECT c."transaction", c.status, c.last_seen, m.w.change_id AS change_id,
       CASE WHEN m.w.op <> 'd' THEN m.w.merchant_id END AS merchant_id,
       CASE WHEN m.w.op <> 'd' THEN m.w.channel END AS channel,
       CASE WHEN m.w.op <> 'd' THEN m.w.amount END AS amount,
       CASE WHEN m.w.op <> 'd' THEN m.w.currency END AS currency
FROM correlated c LEFT JOIN m USING ("transaction")
WHERE c.status IN ('complete', 'expired')
"""

ORPHAN_TRANSACTIONS_SQL = "WITH " + CORRELATED_CTE + """,
ev AS (SELECT DISTINCT split_part("transaction", '(', 1) AS t FROM correlated),
cx AS (SELECT DISTINCT "transaction" AS t FROM txn_context)
SELECT t AS "transaction", 'no_context' AS side FROM ev WHERE t NOT IN (SELECT t FROM cx)
UNION ALL
SELECT t, 'no_events' FROM cx WHERE t NOT IN (SELECT t FROM ev)
"""

MERCHANT_OUTCOMES_SQL = "WITH " + ENRICHED_CTE + """
SELECT merchant_id, count(*) FILTER (status = 'complete') AS n_complete,
       count(*) FILTER (status = 'expired') AS n_expired,
       count(*) FILTER (status = 'pending') AS n_pending,
       n_complete / nullif(n_complete + n_expired, 0) AS completion_rate
FROM enriched GROUP BY ALL
"""

COUNTRY_CHANNEL_ROLLUP_SQL = "WITH " + ENRICHED_CTE + """
SELECT CASE grouping(country, channel) WHEN 0 THEN 'country_channel' WHEN 1 THEN 'country'
            ELSE 'all' END AS level,
       country, channel,
       count(*) FILTER (status = 'complete') AS n_complete,
       count(*) FILTER (status = 'expired') AS n_expired,
       count(*) FILTER (status = 'pending') AS n_pending,
       coalesce(sum(amount) FILTER (status = 'complete'), 0) AS complete_amount
FROM enriched GROUP BY ROLLUP (country, channel)
"""

EXPIRED_AMOUNT_BY_CURRENCY_SQL = "WITH " + ENRICHED_CTE + """
SELECT currency, count(*) AS n_expired, count(amount) AS n_with_amount,
       coalesce(sum(amount), 0) AS total_amount
FROM enriched WHERE status = 'expired' GROUP BY ALL
"""

_EMITTED_CTE = """
em AS (SELECT *, decode(value) AS txt FROM emitted_records),
ej AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS j FROM em),
dec AS (
  SELECT topic, "partition", "offset", "timestamp", json_extract_string(j, '$.transaction') AS "transaction",
         CASE topic WHEN 'Events_Aggregated' THEN 'complete' WHEN 'Events_Expired' THEN 'expired' END
           AS status,
         j
  FROM ej
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.transaction') = 'VARCHAR'
    AND json_extract_string(j, '$.transaction') <> ''),
slots AS (
  SELECT *,
    CASE WHEN json_type(j, '$."events-typea_value"') IS NOT NULL THEN '$."events-typea_value"'
         ELSE '$."events_typea_value"' END AS pa,
    CASE WHEN json_type(j, '$."events-typeb_value"') IS NOT NULL THEN '$."events-typeb_value"'
         ELSE '$."events_typeb_value"' END AS pb,
    CASE WHEN json_type(j, '$."events-typec_value"') IS NOT NULL THEN '$."events-typec_value"'
         ELSE '$."events_typec_value"' END AS pc,
    CASE WHEN json_type(j, '$."events-typed_value"') IS NOT NULL THEN '$."events-typed_value"'
         ELSE '$."events_typed_value"' END AS pd,
    CASE WHEN json_type(j, '$."events-typee_value"') IS NOT NULL THEN '$."events-typee_value"'
         ELSE '$."events_typee_value"' END AS pe
  FROM dec),
emitted AS (
  SELECT topic, "partition", "offset", "timestamp", "transaction", status,
    CASE json_type(j, pa) WHEN 'VARCHAR' THEN json_extract_string(j, pa) WHEN 'NULL' THEN NULL
         ELSE json_extract(j, pa)::VARCHAR END AS typea_value,
    CASE json_type(j, pb) WHEN 'VARCHAR' THEN json_extract_string(j, pb) WHEN 'NULL' THEN NULL
         ELSE json_extract(j, pb)::VARCHAR END AS typeb_value,
    CASE json_type(j, pc) WHEN 'VARCHAR' THEN json_extract_string(j, pc) WHEN 'NULL' THEN NULL
         ELSE json_extract(j, pc)::VARCHAR END AS typec_value,
    CASE json_type(j, pd) WHEN 'VARCHAR' THEN json_extract_string(j, pd) WHEN 'NULL' THEN NULL
         ELSE json_extract(j, pd)::VARCHAR END AS typed_value,
    CASE json_type(j, pe) WHEN 'VARCHAR' THEN json_extract_string(j, pe) WHEN 'NULL' THEN NULL
         ELSE json_extract(j, pe)::VARCHAR END AS typee_value,
    (json_type(j, pa) IS NOT NULL)::INT + (json_type(j, pb) IS NOT NULL)::INT
      + (json_type(j, pc) IS NOT NULL)::INT + (json_type(j, pd) IS NOT NULL)::INT
      + (json_type(j, pe) IS NOT NULL)::INT AS n_slots,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
         THEN timezone('UTC', TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMP)) END
      AS emitted_ts,
    TRY_CAST(json_extract(j, '$.completed') AS BOOLEAN) AS completed
  FROM slots),
first_emit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "transaction"
                                             ORDER BY "timestamp", topic, "partition", "offset") AS rn
                 FROM emitted) WHERE rn = 1)"""

DECODE_EMITTED_RECORDS_SQL = "WITH " + _EMITTED_CTE + """
SELECT topic, "partition", "offset", "transaction", status, typea_value, typeb_value, typec_value,
       typed_value, typee_value, n_slots, emitted_ts, completed
FROM emitted
"""

LEGACY_DOUBLE_EMITS_SQL = "WITH " + _EMITTED_CTE + """
SELECT "transaction", count(*) AS n_records,
       count(*) FILTER (topic = 'Events_Aggregated') AS n_aggregated,
       count(*) FILTER (topic = 'Events_Expired') AS n_expired,
       n_aggregated > 0 AND n_expired > 0 AS both_topics
FROM emitted GROUP BY ALL HAVING count(*) >= 2
"""

PERSIST_EMITTED_RECORDS_SQL = "WITH " + _EMITTED_CTE + """
SELECT "transaction", status, typea_value, typeb_value, typec_value, typed_value, typee_value,
       emitted_ts, topic || ':' || "partition" || ':' || "offset" AS stored_from
FROM first_emit
"""

RECONCILE_LEGACY_OUTPUTS_SQL = "WITH " + CORRELATED_CTE + "," + _EMITTED_CTE + """
SELECT coalesce(l."transaction", n."transaction") AS "transaction", l.status AS legacy_status,
       n.status AS new_status,
       CASE WHEN l.status IS NULL THEN 'new_only' WHEN n.status IS NULL THEN 'legacy_only'
            WHEN l.status = n.status THEN 'match' ELSE 'differs' END AS outcome
FROM first_emit l FULL OUTER JOIN correlated n ON l."transaction" = n."transaction"
"""


def _sweep_sql(timeouts_s) -> str:
    parts = []
    for s in timeouts_s:
        us = s * 1_000_000
        parts.append(f"""
SELECT {s} AS timeout_s,
       count(*) FILTER (st = 'complete') AS n_complete, count(*) FILTER (st = 'expired') AS n_expired,
       count(*) FILTER (st = 'pending') AS n_pending
FROM (
  SELECT "transaction",
         CASE WHEN count(DISTINCT event_type) = 5 THEN 'complete'
              WHEN (SELECT epoch_us(max(ts)) FROM decoded) - epoch_us(max(ts)) > {us} THEN 'expired'
              ELSE 'pending' END AS st
  FROM (
    SELECT *, sum(g) OVER w2 = 0 AND sum(is_new) OVER w2 - is_new < 5 AS ok
    FROM (SELECT *,
                 coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > {us}, false)::INT AS g,
                 (row_number() OVER (PARTITION BY "transaction", event_type
                                     ORDER BY ts, topic, "partition", "offset") = 1)::INT AS is_new,
                 row_number() OVER w AS pos
          FROM decoded WINDOW w AS (PARTITION BY "transaction" ORDER BY ts, topic, "partition", "offset"))
    WINDOW w2 AS (PARTITION BY "transaction" ORDER BY pos ROWS UNBOUNDED PRECEDING))
  WHERE ok GROUP BY "transaction")""")
    return "WITH " + DECODED_EVENTS_CTE + "\n" + "\nUNION ALL\n".join(parts)


# Outcome counts for timeouts of 30 s, 1 min, 2 min, 5 min, 10 min and 30 min.
TIMEOUT_SWEEP_SQL = _sweep_sql((30, 60, 120, 300, 600, 1800))

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH latest AS (
  SELECT topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS c
  FROM consumer_offsets WHERE group_id = 'EventAggregator' GROUP BY ALL),
starts AS (
  SELECT p.topic, p."partition", coalesce(l.c, p.first) AS start_offset
  FROM (SELECT topic, "partition", min("offset") AS first FROM event_messages GROUP BY ALL) p
  LEFT JOIN latest l USING (topic, "partition")),
unread AS (
  SELECT m.* FROM event_messages m JOIN starts s USING (topic, "partition")
  WHERE m."offset" >= s.start_offset)
""" + ", " + CORRELATED_CTE.replace("FROM event_messages", "FROM unread") + """
SELECT * FROM correlated
"""

# Waits of incomplete transactions until their next event, with the Kaplan-Meier estimate.
RESUME_WAIT_SURVIVAL_SQL = "WITH " + MARKED_EVENTS_CTE + """,
seen AS (
  SELECT *, sum(is_new) OVER w AS n_seen, lead(ts) OVER w AS next_ts
  FROM marked WINDOW w AS (PARTITION BY "transaction" ORDER BY pos)
), waits AS (
  SELECT (epoch_us(coalesce(next_ts, (SELECT max(ts) FROM decoded))) - epoch_us(ts)) // 1000 AS wait_ms,
         (next_ts IS NOT NULL)::INT AS resumed
  FROM seen WHERE n_seen < 5
), counted AS (
  SELECT wait_ms, sum(resumed)::BIGINT AS n_resumed, (sum(count(*)) OVER (ORDER BY wait_ms DESC))::BIGINT AS n_at_risk
  FROM waits GROUP BY wait_ms
)
SELECT wait_ms, n_resumed, n_at_risk, product(1 - n_resumed / n_at_risk) OVER (ORDER BY wait_ms) AS survival
FROM counted WHERE n_resumed > 0
"""
