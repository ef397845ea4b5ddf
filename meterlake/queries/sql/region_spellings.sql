-- uses: silver_customers
SELECT region, sum(accounts)::BIGINT AS customer_count, count(spelling) AS spelling_count,
       first(spelling ORDER BY accounts DESC, spelling) AS commonest_spelling
FROM (SELECT s.region, c.region AS spelling, count(*) AS accounts
      FROM customers c JOIN silver_customers s USING (account_id)
      GROUP BY ALL)
GROUP BY region
