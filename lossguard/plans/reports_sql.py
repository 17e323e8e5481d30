"""Result statements (DuckDB SQL) for the report queries; see ``monitor_sql`` for conventions."""

from __future__ import annotations

from lossguard.plans.monitor_sql import _CLASSIFIED, _decision

_DATED = """
dated AS (
    SELECT individual_tax_number, game_round_id, provider_id, result_type,
           timezone('UTC', result_date) AS result_date, amount
    FROM game_round_results WHERE result_date IS NOT NULL
)"""

DAILY_PERSON_RESULTS_SQL = f"""WITH {_DATED}
SELECT individual_tax_number, CAST(result_date AS DATE) AS result_day, count(*) AS round_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS net_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,6)) AS loss_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(38,6)) AS win_amount,
       min(result_date) AS first_at, max(result_date) AS last_at
FROM dated GROUP BY 1, 2"""

PROVIDER_DAILY_RESULTS_SQL = f"""WITH {_DATED}
SELECT provider_id, CAST(result_date AS DATE) AS result_day, count(*) AS round_count,
       count(DISTINCT individual_tax_number) AS player_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS net_amount
FROM dated GROUP BY 1, 2"""

TOP_NET_LOSERS_SQL = """
WITH per_person AS (
    SELECT individual_tax_number, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,6)) AS net_amount,
           count(*) AS round_count
    FROM game_round_results GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY net_amount, individual_tax_number) AS INTEGER) AS loss_rank,
       individual_tax_number, net_amount, round_count
FROM per_person ORDER BY net_amount, individual_tax_number LIMIT 100"""

ROLLING_12H_NET_SQL = f"""WITH {_DATED},
numbered AS (SELECT row_number() OVER () AS rid, * FROM dated)
SELECT a.individual_tax_number, a.game_round_id, a.result_date, a.amount,
       CAST(coalesce(sum(b.amount), 0) AS DECIMAL(38,6)) AS trailing_net, count(*) AS trailing_count
FROM numbered a JOIN dated b
  ON b.individual_tax_number = a.individual_tax_number
 AND b.result_date > a.result_date - INTERVAL 12 HOUR AND b.result_date <= a.result_date
GROUP BY a.rid, a.individual_tax_number, a.game_round_id, a.result_date, a.amount"""

LEDGER_DUPLICATES_SQL = """
SELECT individual_tax_number, game_round_id, provider_id, result_type,
       timezone('UTC', result_date) AS result_date, amount, count(*) AS copies
FROM game_round_results GROUP BY ALL HAVING count(*) > 1"""

LEDGER_REJECTS_SQL = """
SELECT * FROM (
    SELECT individual_tax_number, game_round_id, provider_id, result_type,
           timezone('UTC', result_date) AS result_date, amount,
           CASE WHEN result_date IS NULL THEN 'null_date'
                WHEN amount IS NULL THEN 'null_amount'
                WHEN result_type IS NULL OR result_type NOT IN ('win', 'loss') THEN 'bad_type'
                WHEN (result_type = 'win' AND amount < 0) OR (result_type = 'loss' AND amount > 0)
                    THEN 'sign_mismatch' END AS reason
    FROM game_round_results
) WHERE reason IS NOT NULL"""

LEDGER_QUALITY_REPORT_SQL = """
WITH grouped AS (
    SELECT CAST(timezone('UTC', result_date) AS DATE) AS result_day, individual_tax_number,
           game_round_id, provider_id, result_type, result_date, amount, count(*) AS c
    FROM game_round_results GROUP BY ALL
)
SELECT result_day, sum(c) AS rows,
       sum(CASE WHEN amount IS NULL THEN c ELSE 0 END) AS null_amount,
       sum(CASE WHEN provider_id IS NULL THEN c ELSE 0 END) AS null_provider,
       sum(CASE WHEN result_type IS NULL THEN c ELSE 0 END) AS null_type,
       sum(CASE WHEN amount IS NOT NULL AND amount * 100 <> floor(amount * 100) THEN c ELSE 0 END)
           AS sub_cent,
       sum(c - 1) AS extra_copies
FROM grouped GROUP BY result_day"""

LATEST_ROUND_CHECKS_SQL = """
SELECT individual_tax_number, max(timezone('UTC', result_date)) AS check_date_time
FROM game_round_results WHERE result_date IS NOT NULL GROUP BY 1"""

LATEST_ROUND_LOSS_ALERTS_SQL = "WITH " + _decision(
    checks="round_checks", run_id="latest_round", extra=""",
round_checks AS (
    SELECT individual_tax_number AS message_key, individual_tax_number,
           max(timezone('UTC', result_date)) AS check_date_time
    FROM game_round_results WHERE result_date IS NOT NULL GROUP BY individual_tax_number
)""") + " SELECT * FROM alerts"

_WALLET_ROUNDS = """
wallet_once AS (SELECT DISTINCT * FROM wallet_transactions),
wallet_rounds AS (
    SELECT customer_id, game_round_reference, coalesce(bool_or(is_final), false) AS finished,
           sum(amount) AS amount, max(timezone('UTC', transaction_date)) AS result_date,
           min(timezone('UTC', transaction_date)) AS first_at,
           min(provider_name) AS pmin, max(provider_name) AS pmax, count(*) AS transaction_count
    FROM wallet_once WHERE game_round_reference IS NOT NULL GROUP BY 1, 2
),
settled AS (
    SELECT customer_id AS individual_tax_number, game_round_reference AS game_round_id,
           CASE WHEN pmin = pmax THEN pmin END AS provider_name,
           CASE WHEN amount > 0 THEN 'win' ELSE 'loss' END AS result_type,
           result_date, CAST(amount AS DECIMAL(24,6)) AS amount, transaction_count
    FROM wallet_rounds WHERE finished
)"""

SETTLED_ROUNDS_SQL = f"WITH {_WALLET_ROUNDS} SELECT * FROM settled"

UNFINISHED_ROUNDS_SQL = f"""WITH {_WALLET_ROUNDS}
SELECT customer_id AS individual_tax_number, game_round_reference AS game_round_id,
       CAST(amount AS DECIMAL(24,6)) AS amount, transaction_count, first_at, result_date AS last_at
FROM wallet_rounds WHERE NOT finished"""

WALLET_LEDGER_RECONCILIATION_SQL = f"""WITH {_WALLET_ROUNDS},
booked AS (
    SELECT individual_tax_number, game_round_id, min(amount) AS ledger_amount,
           max(amount) AS max_amount
    FROM (SELECT DISTINCT * FROM game_round_results) GROUP BY 1, 2
),
matched AS (
    SELECT w.customer_id AS individual_tax_number, w.game_round_reference AS game_round_id,
           CAST(w.amount AS DECIMAL(24,6)) AS wallet_amount, b.ledger_amount,
           CASE WHEN w.finished AND b.game_round_id IS NULL THEN 'missing_in_ledger'
                WHEN w.finished AND (b.ledger_amount IS NULL
                                     OR b.ledger_amount IS DISTINCT FROM w.amount
                                     OR b.max_amount IS DISTINCT FROM w.amount) THEN 'amount_differs'
                WHEN NOT w.finished AND b.game_round_id IS NOT NULL THEN 'unfinished_in_wallet'
           END AS status
    FROM wallet_rounds w LEFT JOIN booked b
      ON b.individual_tax_number = w.customer_id AND b.game_round_id = w.game_round_reference
)
SELECT * FROM matched WHERE status IS NOT NULL"""

DAILY_WALLET_FLOWS_SQL = """
WITH payments AS (
    SELECT DISTINCT * FROM wallet_transactions WHERE transaction_type IN ('deposit', 'withdrawal')
),
flows AS (
    SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS flow_day,
           CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS DECIMAL(38,6))
               AS deposits,
           CAST(coalesce(sum(abs(amount)) FILTER (WHERE transaction_type = 'withdrawal'), 0)
                AS DECIMAL(38,6)) AS withdrawals,
           count(*) AS payment_count
    FROM payments GROUP BY 1, 2
)
SELECT customer_id, flow_day, deposits, withdrawals,
       CAST(deposits - withdrawals AS DECIMAL(38,6)) AS net_flow, payment_count
FROM flows"""


def _personal_limit_sql(kind: str, limit_col: str, window_col: str) -> str:
    return f"""WITH {_CLASSIFIED},
rules AS (
    SELECT individual_tax_number, {limit_col} AS limit_value, {window_col} AS h FROM limits_norm
    WHERE {limit_col} IS NOT NULL AND {window_col} IS NOT NULL
),
checks AS (
    SELECT l.message_key, l.individual_tax_number, l.check_date_time, r.limit_value,
           l.check_date_time - to_hours(CAST(r.h AS BIGINT)) AS window_start
    FROM latest l JOIN rules r ON l.individual_tax_number = r.individual_tax_number
),
moves AS (
    SELECT DISTINCT transaction_id, customer_id, timezone('UTC', transaction_date) AS transaction_date,
           abs(amount) AS amount
    FROM wallet_transactions WHERE transaction_type = '{kind}'
)
SELECT c.message_key, c.individual_tax_number, c.check_date_time,
       CAST(sum(m.amount) AS DECIMAL(24,6)) AS total, c.limit_value,
       min(m.transaction_date) AS first_at, max(m.transaction_date) AS last_at
FROM checks c JOIN moves m
  ON m.customer_id = c.individual_tax_number AND m.transaction_date > c.window_start
GROUP BY c.message_key, c.individual_tax_number, c.check_date_time, c.limit_value
HAVING sum(m.amount) > c.limit_value"""


BET_LIMIT_ALERTS_SQL = _personal_limit_sql("bet", "bets_limit", "bets_time_window")
DEPOSIT_LIMIT_ALERTS_SQL = _personal_limit_sql("deposit", "deposits_limit", "deposits_time_window")

SETTLED_LOSS_ALERTS_SQL = "WITH " + _decision(
    rounds="settled_rounds_view", run_id="settled", extra="," + _WALLET_ROUNDS + """,
settled_rounds_view AS (SELECT individual_tax_number, result_date, amount FROM settled)""") \
    + " SELECT * FROM alerts"

PROVIDER_LOSS_ALERTS_SQL = f"""WITH {_CLASSIFIED},
thresholds AS (
    SELECT provider_id, window_seconds, loss_threshold FROM provider_thresholds
    WHERE window_seconds IS NOT NULL AND loss_threshold IS NOT NULL
),
sums AS (
    SELECT c.message_key, c.individual_tax_number, t.provider_id, c.check_date_time, t.loss_threshold,
           coalesce(sum(r.amount), 0) AS total, min(timezone('UTC', r.result_date)) AS from_date_time,
           max(timezone('UTC', r.result_date)) AS to_date_time
    FROM latest c JOIN game_round_results r ON r.individual_tax_number = c.individual_tax_number
    JOIN thresholds t ON r.provider_id = t.provider_id
    WHERE timezone('UTC', r.result_date)
          > c.check_date_time - to_seconds(CAST(t.window_seconds AS BIGINT))
    GROUP BY c.message_key, c.individual_tax_number, t.provider_id, c.check_date_time, t.loss_threshold
),
rounded AS (
    SELECT *, CAST(CASE WHEN total < 0 THEN floor(total * 100) ELSE ceil(total * 100) END * 0.01
                   AS DECIMAL(18,2)) AS amount
    FROM sums
)
SELECT message_key, individual_tax_number, provider_id, check_date_time, amount, from_date_time,
       to_date_time
FROM rounded WHERE amount < 0 AND abs(amount) > loss_threshold"""

PERSON_SUMMARY_SQL = f"""WITH {_CLASSIFIED},
people AS (
    SELECT individual_tax_number FROM game_round_results
    UNION SELECT individual_tax_number FROM individual_limits
    UNION SELECT individual_tax_number FROM big_loss_events
    UNION SELECT individual_tax_number FROM decoded
),
r AS (SELECT individual_tax_number, count(*) AS rc, coalesce(sum(amount), 0) AS net,
             max(timezone('UTC', result_date)) AS lr FROM game_round_results GROUP BY 1),
h AS (SELECT individual_tax_number, count(DISTINCT event_id) AS ac FROM big_loss_events GROUP BY 1),
c AS (SELECT individual_tax_number, count(*) AS cc, max(check_date_time) AS lc FROM decoded GROUP BY 1)
SELECT p.individual_tax_number, coalesce(r.rc, 0) AS round_count,
       CAST(coalesce(r.net, 0) AS DECIMAL(38,6)) AS net_amount,
       EXISTS (SELECT 1 FROM individual_limits l WHERE l.individual_tax_number = p.individual_tax_number)
           AS has_limits,
       coalesce(h.ac, 0) AS alert_count, coalesce(c.cc, 0) AS check_count,
       r.lr AS last_round_at, c.lc AS last_check_at
FROM people p
LEFT JOIN r ON r.individual_tax_number = p.individual_tax_number
LEFT JOIN h ON h.individual_tax_number = p.individual_tax_number
LEFT JOIN c ON c.individual_tax_number = p.individual_tax_number
WHERE p.individual_tax_number IS NOT NULL"""

# The streamed round table ends equal to the batch settlement.
STREAM_SETTLED_ROUNDS_SQL = SETTLED_ROUNDS_SQL

LEDGER_BY_DAY_SQL = """
SELECT individual_tax_number, game_round_id, provider_id, result_type,
       timezone('UTC', result_date) AS result_date, amount,
       CAST(timezone('UTC', result_date) AS DATE) AS result_day
FROM game_round_results"""

_TRAILING = f"""{_CLASSIFIED},
rules AS (
    SELECT p.individual_tax_number, coalesce(n.losses_limit, 2000.0) AS loss_limit,
           CASE WHEN n.losses_time_window > 0 THEN n.losses_time_window ELSE 12 END AS window_hours
    FROM (SELECT DISTINCT individual_tax_number FROM game_round_results) p
    LEFT JOIN limits_norm n ON n.individual_tax_number = p.individual_tax_number
),
points AS (SELECT DISTINCT individual_tax_number, result_date AS d FROM rounds),
sums AS (
    SELECT p.individual_tax_number, p.d, r.loss_limit, r.window_hours, coalesce(sum(x.amount), 0) AS total
    FROM points p JOIN rules r ON r.individual_tax_number = p.individual_tax_number
    JOIN rounds x ON x.individual_tax_number = p.individual_tax_number
     AND x.result_date > p.d - to_hours(CAST(r.window_hours AS BIGINT)) AND x.result_date <= p.d
    GROUP BY p.individual_tax_number, p.d, r.loss_limit, r.window_hours
),
rounded AS (
    SELECT *, CAST(CASE WHEN total < 0 THEN floor(total * 100) ELSE ceil(total * 100) END * 0.01
                   AS DECIMAL(18,2)) AS net
    FROM sums
),
first_breach AS (
    SELECT individual_tax_number, d AS first_breach_at, net AS trailing_net, loss_limit,
           CAST(window_hours AS INTEGER) AS window_hours
    FROM rounded WHERE net < 0 AND abs(net) > loss_limit
    QUALIFY row_number() OVER (PARTITION BY individual_tax_number ORDER BY d) = 1
)"""

FIRST_BREACH_TIMES_SQL = f"WITH {_TRAILING} SELECT * FROM first_breach"

UNCHECKED_BREACHES_SQL = f"""WITH {_TRAILING},
last_check AS (
    SELECT individual_tax_number, max(check_date_time) AS last_check_at
    FROM decoded WHERE individual_tax_number IS NOT NULL GROUP BY 1
)
SELECT b.individual_tax_number, b.d AS first_breach_at, b.net AS trailing_net, b.loss_limit, c.last_check_at
FROM rounded b LEFT JOIN last_check c ON c.individual_tax_number = b.individual_tax_number
WHERE b.net < 0 AND abs(b.net) > b.loss_limit AND (c.last_check_at IS NULL OR b.d > c.last_check_at)
QUALIFY row_number() OVER (PARTITION BY b.individual_tax_number ORDER BY b.d) = 1"""
