-- Products in total and by exact status.
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE p_status = 'Active') AS BIGINT) AS active,
       CAST(COUNT(*) FILTER (WHERE p_status = 'Pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE p_status = 'Reported') AS BIGINT) AS reported
FROM products
