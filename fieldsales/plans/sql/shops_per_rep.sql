SELECT a.user_id, CAST(coalesce(c.n, 0) AS BIGINT) AS shop_count
FROM accounts a
LEFT JOIN (SELECT rep_id, count(*) AS n FROM shops GROUP BY rep_id) c ON c.rep_id = a.user_id
