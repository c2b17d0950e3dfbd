-- Products with five or fewer units, ranked within the seller.
SELECT seller_id, p_id, p_name, p_stock,
       CAST(ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY p_stock, p_id) AS INTEGER) AS rank
FROM products WHERE p_stock <= 5
