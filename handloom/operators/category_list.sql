-- Categories in binary name order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY c_name NULLS FIRST, c_id) AS INTEGER) AS rank, c_id, c_name, c_image
FROM categories
