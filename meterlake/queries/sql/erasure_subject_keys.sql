SELECT account_id, meter_id, request_count, first_requested_at,
       account_id IN (SELECT account_id FROM customers) AS is_customer
FROM (SELECT account_id, count(*) AS request_count,
             make_timestamp(epoch_us(min(requested_at))) AS first_requested_at
      FROM erasure_requests
      WHERE account_id IS NOT NULL
      GROUP BY account_id)
LEFT JOIN meters USING (account_id)
