WITH entries AS (
    SELECT account_id, currency, CAST(strftime(posted_at, '%Y%m') AS int) AS period, coalesce(amount, 0) AS amount
    FROM ledger_entries WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
), closed AS (
    SELECT DISTINCT account_id, currency, period FROM entries WHERE period BETWEEN 202307 AND 202412
)
SELECT closed.account_id, closed.currency, closed.period,
       count(*) FILTER (entries.period = closed.period) AS entry_count,
       coalesce(sum(amount) FILTER (entries.period < closed.period), 0) AS opening,
       sum(amount) FILTER (entries.period = closed.period) AS movement, sum(amount) AS closing,
       CASE WHEN closed.period < 202401 THEN 1 ELSE 2 END AS call_no
FROM closed JOIN entries ON entries.account_id = closed.account_id
    AND entries.currency IS NOT DISTINCT FROM closed.currency AND entries.period <= closed.period
GROUP BY ALL
