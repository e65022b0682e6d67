SELECT source_id,
       CASE WHEN starts_with(description, 'Charge for') THEN description[11:] END AS email,
       description, strftime(make_timestamp(created * 1000000), '%B %d %Y') AS paid_on,
       amount * 0.01 AS total, fee * 0.01 AS processing_fees, (amount - fee) * 0.01 AS net_payment,
       reporting_category AS category, txn_type, id AS txn_id
FROM balance_txns WHERE year(make_timestamp(created * 1000000)) = 2023
