SELECT CAST(count(*) AS BIGINT) AS shop_count,
       CAST(greatest(1, ceil(count(*) / 20.0)) AS BIGINT) AS pages
FROM shops
