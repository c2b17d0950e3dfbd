-- Products per category, empty ones included, ranked by binary name order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c.c_name NULLS FIRST, c.c_id) AS INTEGER) AS rank,
       c.c_id, c.c_name AS category_name, CAST(COUNT(p.p_id) AS BIGINT) AS product_count
FROM categories c LEFT JOIN products p ON p.c_id = c.c_id
GROUP BY c.c_id, c.c_name
