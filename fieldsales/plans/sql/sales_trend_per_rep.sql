WITH m AS (
  SELECT s.rep_id AS user_id, year(i.created_at) * 12 + month(i.created_at) - 1 AS mi, sum(i.amount) AS y
  FROM invoices i JOIN shops s ON i.client_id = s.client_id
  JOIN accounts a ON s.rep_id = a.user_id
  WHERE i.is_deleted = false AND i.created_at IS NOT NULL
  GROUP BY 1, 2),
b AS (SELECT user_id, min(mi) AS m0, max(mi) AS m1 FROM m GROUP BY user_id),
series AS (
  SELECT b.user_id, g.x, coalesce(m.y, 0) AS y
  FROM b, range(0, b.m1 - b.m0 + 1) g(x)
  LEFT JOIN m ON m.user_id = b.user_id AND m.mi = b.m0 + g.x)
SELECT user_id, CAST(count(*) AS BIGINT) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM series GROUP BY user_id HAVING count(*) >= 2
