SELECT CAST(count(*) AS BIGINT) AS shop_count FROM shops
