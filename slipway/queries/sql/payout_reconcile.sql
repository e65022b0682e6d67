WITH assigned AS (
    SELECT reporting_category = 'payout' AS is_payout, (amount - fee) * 0.01 AS net,
           CASE WHEN reporting_category = 'payout' THEN created
                ELSE (SELECT min(run.created) FROM balance_txns run
                      WHERE run.reporting_category = 'payout' AND run.created >= txn.available_on)
           END AS run
    FROM (SELECT DISTINCT * FROM balance_txns) txn
)
SELECT make_timestamp(run * 1000000) AS run_at, count(*) FILTER (is_payout) AS payouts,
       sum(if(is_payout, -net, 0)) AS paid_out, count(*) FILTER (NOT is_payout) AS txns,
       sum(if(is_payout, 0, net)) AS net_due, sum(net) AS difference
FROM assigned GROUP BY run
