-- uses: silver_customers
SELECT principal, account_id,
       CASE WHEN is_privileged OR email IS NULL THEN email
            WHEN regexp_matches(email, '(?s)^.+@') THEN regexp_replace(email, '(?s)^(.)[^@]*@', '\1***@')
            ELSE '***' END AS email,
       CASE WHEN is_privileged OR postcode IS NULL THEN postcode
            WHEN postcode LIKE '% %' THEN split_part(postcode, ' ', 1) || ' ***'
            ELSE '***' END AS postcode,
       region
FROM (SELECT *, principal IN (SELECT principal FROM access_grants
                              WHERE grant_type = 'group' AND grant_value = 'pii_readers') AS is_privileged
      FROM (SELECT unnest(['privacy_officer', 'analyst_01']) AS principal, * FROM silver_customers))
