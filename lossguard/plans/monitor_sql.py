"""Result statements (DuckDB SQL) for the monitor's queries.

Each constant states what one query returns, written the direct way: range
joins and plain aggregates over views named after the tables. The tests run
these statements in DuckDB and compare them with the Spark jobs. Times are
normalised to UTC wall-clock timestamps first, so results do not depend on
the DuckDB session zone.
"""

from __future__ import annotations

_CLASSIFIED = r"""
msgs AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS message_timestamp,
           key, value, decode(key) AS message_key,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS raw_value
    FROM loss_check_messages
),
typed AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(raw_value) THEN json_type(raw_value) = 'OBJECT' END, false) AS is_obj
    FROM msgs
),
fields AS (
    SELECT *,
           CASE WHEN is_obj THEN json_type(raw_value, '$.checkDateTime') END AS time_type,
           CASE WHEN is_obj THEN json_extract_string(raw_value, '$.checkDateTime') END AS time_text,
           CASE WHEN is_obj THEN json_extract_string(raw_value, '$.individualTaxNumber') END
               AS individual_tax_number
    FROM typed
),
classified AS (
    SELECT topic, "partition", "offset", message_key, raw_value, individual_tax_number,
           message_timestamp, check_date_time,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN NOT is_obj THEN 'bad_json'
                WHEN time_type IS NULL OR time_type = 'NULL' THEN 'missing_time'
                WHEN check_date_time IS NULL THEN 'bad_time' END AS reason
    FROM (
        SELECT *,
               CASE WHEN time_type = 'VARCHAR'
                     AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                    THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S') END AS check_date_time
        FROM fields
    )
),
decoded AS (
    SELECT DISTINCT topic, "partition", "offset", message_key, individual_tax_number,
           check_date_time, message_timestamp
    FROM classified WHERE reason IS NULL
),
rejected AS (
    SELECT DISTINCT topic, "partition", "offset", message_key, raw_value, reason, message_timestamp
    FROM classified WHERE reason IS NOT NULL
),
latest AS (
    SELECT message_key, individual_tax_number, check_date_time, "partition", "offset"
    FROM decoded
    QUALIFY row_number() OVER (PARTITION BY message_key
                               ORDER BY check_date_time DESC, "partition", "offset") = 1
),
limits_norm AS (
    SELECT DISTINCT individual_tax_number,
           nullif(bets_limit, 0) AS bets_limit, nullif(bets_time_window, 0) AS bets_time_window,
           nullif(deposits_limit, 0) AS deposits_limit,
           nullif(deposits_time_window, 0) AS deposits_time_window,
           nullif(losses_limit, 0) AS losses_limit, nullif(losses_time_window, 0) AS losses_time_window
    FROM individual_limits
),
last_alerts AS (
    SELECT individual_tax_number, max(timezone('UTC', to_date_time)) AS last_to_date_time,
           count(DISTINCT event_id) AS alert_count
    FROM big_loss_events GROUP BY individual_tax_number
),
rounds AS (
    SELECT individual_tax_number, timezone('UTC', result_date) AS result_date, amount
    FROM game_round_results WHERE result_date IS NOT NULL
)"""


_EFFECTIVE = """
effective AS (
    SELECT l.message_key, l.individual_tax_number, l.check_date_time,
           coalesce(n.losses_limit, 2000.0) AS loss_limit,
           n.losses_time_window AS window_hours,
           n.individual_tax_number IS NOT NULL AS has_limits_row
    FROM {checks} l LEFT JOIN limits_norm n ON l.individual_tax_number = n.individual_tax_number
)"""


def _decision(always_reset: bool = False, exact_cutoff: bool = False, bound_at_check: bool = False,
              checks: str = "latest", rounds: str = "rounds", extra: str = "",
              run_id: str = "batch") -> str:
    """The decision chain over the ``checks`` and ``rounds`` relations; ``extra`` adds CTEs."""
    start = "e.check_date_time - to_hours(CAST(coalesce(e.window_hours, 12) AS BIGINT))"
    reset = f"greatest({start}, coalesce(a.last_to_date_time, {start}))"
    raw = reset if always_reset else f"CASE WHEN e.window_hours IS NOT NULL THEN {reset} ELSE {start} END"
    cutoff = raw if exact_cutoff else f"date_trunc('second', {raw})"
    upper = " AND r.result_date <= c.check_date_time" if bound_at_check else ""
    effective = _EFFECTIVE.format(checks=checks)
    return f"""{_CLASSIFIED}{extra},{effective},
cutoffs AS (
    SELECT e.*, a.last_to_date_time, {cutoff} AS cutoff,
           e.window_hours IS NOT NULL AS uses_personal_window
    FROM effective e LEFT JOIN last_alerts a ON e.individual_tax_number = a.individual_tax_number
    WHERE e.individual_tax_number IS NOT NULL
),
periods AS (
    SELECT c.message_key, c.individual_tax_number, count(*) AS round_count,
           coalesce(sum(r.amount), 0) AS total,
           min(r.result_date) AS from_date_time, max(r.result_date) AS to_date_time
    FROM cutoffs c JOIN {rounds} r
      ON r.individual_tax_number = c.individual_tax_number AND r.result_date > c.cutoff{upper}
    GROUP BY c.message_key, c.individual_tax_number
),
period_results AS (
    SELECT message_key, individual_tax_number, round_count,
           CAST(CASE WHEN total < 0 THEN floor(total * 100) ELSE ceil(total * 100) END * 0.01
                AS DECIMAL(18,2)) AS net_amount,
           from_date_time, to_date_time
    FROM periods
),
evaluated AS (
    SELECT c.*, p.round_count, p.net_amount, p.from_date_time, p.to_date_time,
           coalesce(p.net_amount < 0 AND abs(p.net_amount) > c.loss_limit, false) AS breach
    FROM cutoffs c LEFT JOIN period_results p
      ON c.message_key IS NOT DISTINCT FROM p.message_key
),
hashed AS (
    SELECT *, md5(concat_ws(chr(31), 'v{run_id}', 'n', coalesce('v' || message_key, 'n'),
                            'v' || individual_tax_number, 'v' || epoch_us(check_date_time))) AS h
    FROM evaluated WHERE breach
),
alerts AS (
    SELECT message_key, individual_tax_number, check_date_time, net_amount AS amount,
           from_date_time, to_date_time,
           concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), '8' || substr(h, 14, 3),
                     substr('89ab', ((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1)
                         || substr(h, 18, 3),
                     substr(h, 21, 12)) AS event_id
    FROM hashed
)"""


_DEFAULT = _decision()

DECODED_CHECKS_SQL = f"WITH {_CLASSIFIED} SELECT * FROM decoded"
REJECTED_CHECKS_SQL = f"WITH {_CLASSIFIED} SELECT * FROM rejected"
LATEST_CHECKS_SQL = f"WITH {_CLASSIFIED} SELECT * FROM latest"
NORMALIZED_LIMITS_SQL = f"WITH {_CLASSIFIED} SELECT * FROM limits_norm"
EFFECTIVE_LIMITS_SQL = f"WITH {_CLASSIFIED},{_EFFECTIVE.format(checks='latest')} SELECT * FROM effective"
LAST_ALERTS_SQL = f"WITH {_CLASSIFIED} SELECT * FROM last_alerts"
CHECK_CUTOFFS_SQL = f"""WITH {_DEFAULT}
SELECT message_key, individual_tax_number, check_date_time, cutoff, uses_personal_window FROM cutoffs"""
PERIOD_RESULTS_SQL = f"WITH {_DEFAULT} SELECT * FROM period_results"
LOSS_ALERTS_SQL = f"WITH {_DEFAULT} SELECT * FROM alerts"
LOSS_ALERTS_ALWAYS_RESET_SQL = f"WITH {_decision(always_reset=True)} SELECT * FROM alerts"
LOSS_ALERTS_EXACT_CUTOFF_SQL = f"WITH {_decision(exact_cutoff=True)} SELECT * FROM alerts"
LOSS_ALERTS_BOUND_AT_CHECK_SQL = f"WITH {_decision(bound_at_check=True)} SELECT * FROM alerts"
LOSS_ALERTS_CORRECTED_SQL = f"WITH {_decision(True, True, True)} SELECT * FROM alerts"
CHECK_EVALUATIONS_SQL = f"""WITH {_DEFAULT}
SELECT message_key, individual_tax_number, check_date_time, loss_limit, window_hours, cutoff,
       coalesce(round_count, 0) AS round_count, net_amount, breach
FROM evaluated
UNION ALL
SELECT message_key, individual_tax_number, check_date_time, loss_limit, window_hours,
       NULL::TIMESTAMP, 0, NULL::DECIMAL(18,2), false
FROM effective WHERE individual_tax_number IS NULL"""
ALERT_MESSAGES_SQL = f"""WITH {_DEFAULT}
SELECT event_id, individual_tax_number AS key,
       '{{"eventId":' || to_json(event_id) || ',"individualTaxNumber":' || to_json(individual_tax_number)
       || ',"amount":' || CAST(amount AS VARCHAR)
       || ',"fromDateTime":"' || strftime(from_date_time, '%Y-%m-%d %H:%M:%S')
       || '","toDateTime":"' || strftime(to_date_time, '%Y-%m-%d %H:%M:%S') || '"}}' AS value
FROM alerts"""
KEY_PAYLOAD_MISMATCHES_SQL = f"""WITH {_CLASSIFIED}
SELECT "partition", "offset", message_key, individual_tax_number, check_date_time,
       CASE WHEN message_key IS NULL THEN 'null_key'
            WHEN individual_tax_number IS NULL THEN 'null_tax' ELSE 'different' END AS kind
FROM decoded
WHERE message_key IS NULL OR individual_tax_number IS NULL OR message_key <> individual_tax_number"""
CHECK_LATENESS_SQL = f"""WITH {_CLASSIFIED}
SELECT "partition", "offset", message_key, check_date_time, message_timestamp,
       (epoch_us(message_timestamp) - epoch_us(check_date_time)) / 1e6 AS lag_seconds
FROM decoded"""
LATEST_CHECKS_PER_BATCH_SQL = f"""WITH {_CLASSIFIED},
tagged AS (
    SELECT *, make_timestamp(epoch_us(message_timestamp) - epoch_us(message_timestamp) % 10000000)
              AS batch_start
    FROM decoded
)
SELECT batch_start, message_key, individual_tax_number, check_date_time, "partition", "offset"
FROM tagged
QUALIFY row_number() OVER (PARTITION BY batch_start, message_key
                           ORDER BY check_date_time DESC, "partition", "offset") = 1"""
PERSONS_WITHOUT_LIMITS_SQL = f"""WITH {_CLASSIFIED}
SELECT individual_tax_number, count(*) AS check_count, max(check_date_time) AS last_check_at
FROM decoded d
WHERE individual_tax_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM individual_limits l
                  WHERE l.individual_tax_number = d.individual_tax_number)
GROUP BY individual_tax_number"""
MESSAGE_REDELIVERIES_SQL = """
WITH positions AS (
    SELECT DISTINCT topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS ts
    FROM loss_check_messages
)
SELECT decode(key) AS message_key, decode(value) AS raw_value, count(*) AS deliveries,
       min(ts) AS first_at, max(ts) AS last_at
FROM positions GROUP BY key, value HAVING count(*) > 1"""
LIMITS_ANOMALIES_SQL = f"""WITH {_CLASSIFIED},
pairs AS (
    SELECT individual_tax_number, 'bets_limit' AS field, bets_limit AS field_value FROM limits_norm
    UNION ALL SELECT individual_tax_number, 'bets_time_window', bets_time_window FROM limits_norm
    UNION ALL SELECT individual_tax_number, 'deposits_limit', deposits_limit FROM limits_norm
    UNION ALL SELECT individual_tax_number, 'deposits_time_window', deposits_time_window FROM limits_norm
    UNION ALL SELECT individual_tax_number, 'losses_limit', losses_limit FROM limits_norm
    UNION ALL SELECT individual_tax_number, 'losses_time_window', losses_time_window FROM limits_norm
)
SELECT individual_tax_number, field, CAST(field_value AS DOUBLE) AS field_value
FROM pairs WHERE field_value < 0"""

_ALERTS = """
alerts_once AS (
    SELECT DISTINCT individual_tax_number, timezone('UTC', from_date_time) AS from_date_time,
           timezone('UTC', to_date_time) AS to_date_time, event_id, loss_amount
    FROM big_loss_events
)"""
ALERT_DAILY_SUMMARY_SQL = f"""WITH {_ALERTS}
SELECT CAST(to_date_time AS DATE) AS alert_day, count(*) AS alert_count,
       count(DISTINCT individual_tax_number) AS person_count,
       CAST(sum(loss_amount) AS DECIMAL(38,2)) AS total_loss, max(loss_amount) AS max_loss
FROM alerts_once GROUP BY 1"""
HISTORY_DUPLICATES_SQL = """
SELECT event_id, min(individual_tax_number) AS individual_tax_number, count(*) AS copies
FROM big_loss_events GROUP BY event_id HAVING count(*) > 1"""
HISTORY_OVERLAPS_SQL = f"""WITH {_ALERTS}
SELECT a.individual_tax_number, a.event_id AS event_id_a, b.event_id AS event_id_b,
       (epoch_us(least(a.to_date_time, b.to_date_time))
        - epoch_us(greatest(a.from_date_time, b.from_date_time))) / 1e6 AS overlap_seconds
FROM alerts_once a JOIN alerts_once b
  ON a.individual_tax_number = b.individual_tax_number AND a.event_id < b.event_id
 AND a.from_date_time <= b.to_date_time AND b.from_date_time <= a.to_date_time"""
HISTORY_MESSAGES_SQL = f"""WITH {_ALERTS}
SELECT event_id, individual_tax_number AS key,
       '{{"eventId":' || to_json(event_id) || ',"individualTaxNumber":' || to_json(individual_tax_number)
       || ',"amount":' || CAST(-loss_amount AS VARCHAR)
       || ',"fromDateTime":"' || strftime(from_date_time, '%Y-%m-%d %H:%M:%S')
       || '","toDateTime":"' || strftime(to_date_time, '%Y-%m-%d %H:%M:%S') || '"}}' AS value
FROM alerts_once"""

# The streamed checks table ends equal to the batch decoding.
STREAM_DECODED_CHECKS_SQL = DECODED_CHECKS_SQL

ALERT_HISTORY_ROWS_SQL = f"""WITH {_DEFAULT}
SELECT individual_tax_number, from_date_time, to_date_time, event_id,
       CAST(abs(amount) AS DECIMAL(18,2)) AS loss_amount
FROM alerts"""
ALERT_HISTORY_MERGE_SQL = f"""WITH {_DEFAULT}{_ALERTS.replace('alerts_once AS', ', alerts_once AS', 1)}
SELECT individual_tax_number, from_date_time, to_date_time, event_id, loss_amount FROM alerts_once
WHERE event_id NOT IN (SELECT event_id FROM alerts)
UNION ALL
SELECT individual_tax_number, from_date_time, to_date_time, event_id,
       CAST(abs(amount) AS DECIMAL(18,2)) FROM alerts"""


def _batched(batch_start: str, run_id: str) -> str:
    """Alerts of batches decided in order with feedback, batches given by ``batch_start``.

    Every alert a run stores for a person ends at that person's latest round,
    so a check sees either the stored history alone or the stored history plus
    that round, depending on whether the person alerted in an earlier batch.
    """
    start = "c.check_date_time - to_hours(CAST(coalesce(c.window_hours, 12) AS BIGINT))"
    reset = f"greatest({start}, coalesce(c.last_to, {start}))"
    cutoff = f"date_trunc('second', CASE WHEN c.window_hours IS NOT NULL THEN {reset} ELSE {start} END)"
    return f"""{_CLASSIFIED},
batch_checks AS (
    SELECT {batch_start} AS batch_start, message_key, individual_tax_number, check_date_time
    FROM decoded
    QUALIFY row_number() OVER (PARTITION BY {batch_start}, message_key
                               ORDER BY check_date_time DESC, "partition", "offset") = 1
),
effective AS (
    SELECT l.batch_start, l.message_key, l.individual_tax_number, l.check_date_time,
           coalesce(n.losses_limit, 2000.0) AS loss_limit, n.losses_time_window AS window_hours
    FROM batch_checks l LEFT JOIN limits_norm n ON l.individual_tax_number = n.individual_tax_number
    WHERE l.individual_tax_number IS NOT NULL
),
stored AS (SELECT individual_tax_number, max(timezone('UTC', to_date_time)) AS stored_last
           FROM big_loss_events GROUP BY 1),
latest_round AS (SELECT individual_tax_number, max(result_date) AS latest FROM rounds GROUP BY 1),
variants AS (
    SELECT e.*, false AS after, s.stored_last AS last_to
    FROM effective e LEFT JOIN stored s ON s.individual_tax_number = e.individual_tax_number
    UNION ALL
    SELECT e.*, true AS after,
           CASE WHEN s.stored_last IS NULL THEN r.latest WHEN r.latest IS NULL THEN s.stored_last
                ELSE greatest(s.stored_last, r.latest) END AS last_to
    FROM effective e LEFT JOIN stored s ON s.individual_tax_number = e.individual_tax_number
    LEFT JOIN latest_round r ON r.individual_tax_number = e.individual_tax_number
),
cut AS (SELECT c.*, {cutoff} AS cutoff FROM variants c),
sums AS (
    SELECT c.batch_start, c.message_key, c.after, count(*) AS n, coalesce(sum(r.amount), 0) AS total,
           min(r.result_date) AS from_date_time, max(r.result_date) AS to_date_time
    FROM cut c JOIN rounds r ON r.individual_tax_number = c.individual_tax_number AND r.result_date > c.cutoff
    GROUP BY c.batch_start, c.message_key, c.after
),
decided AS (
    SELECT c.*, s.from_date_time, s.to_date_time,
           CAST(CASE WHEN s.total < 0 THEN floor(s.total * 100) ELSE ceil(s.total * 100) END * 0.01
                AS DECIMAL(18,2)) AS amount
    FROM cut c JOIN sums s ON s.batch_start = c.batch_start AND s.after = c.after
     AND s.message_key IS NOT DISTINCT FROM c.message_key
),
flagged AS (SELECT *, amount < 0 AND abs(amount) > loss_limit AS breach FROM decided),
first_alert AS (SELECT individual_tax_number, min(batch_start) AS b1 FROM flagged
                WHERE breach AND NOT after GROUP BY 1),
chosen AS (
    SELECT f.* FROM flagged f LEFT JOIN first_alert a ON a.individual_tax_number = f.individual_tax_number
    WHERE f.breach AND CASE WHEN f.window_hours IS NULL OR a.b1 IS NULL OR f.batch_start <= a.b1
                            THEN NOT f.after ELSE f.after END
),
hashed AS (
    SELECT *, md5(concat_ws(chr(31), 'v{run_id}', 'v' || CAST(batch_start AS VARCHAR),
                            coalesce('v' || message_key, 'n'), 'v' || individual_tax_number,
                            'v' || epoch_us(check_date_time))) AS h
    FROM chosen
)
SELECT batch_start, message_key, individual_tax_number, check_date_time, amount, from_date_time,
       to_date_time,
       concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), '8' || substr(h, 14, 3),
                 substr('89ab', ((strpos('0123456789abcdef', substr(h, 17, 1)) - 1) % 4) + 1, 1)
                     || substr(h, 18, 3),
                 substr(h, 21, 12)) AS event_id
FROM hashed"""


DAILY_BACKFILL_ALERTS_SQL = "WITH " + _batched("date_trunc('day', message_timestamp)", "daily_backfill")
LOSS_MONITOR_STREAM_SQL = "WITH " + _batched(
    "make_timestamp(epoch_us(message_timestamp) - epoch_us(message_timestamp) % 10000000)", "loss_monitor")
