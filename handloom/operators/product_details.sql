-- Every product as stored with its shop and category names.
WITH shop AS (SELECT u_id, arg_min_null(shop_name, sp_id) AS shop_name FROM seller_profiles WHERE u_id IS NOT NULL GROUP BY u_id)
SELECT p.p_id, p.seller_id, p.c_id, p.p_name, p.p_description, p.p_price, p.p_old_price, p.p_stock, p.p_occasion,
       p.p_status, p.created_at, p.p_material, p.p_filling, p.p_dimensions, p.p_weight, p.p_care, p.p_perfect_for,
       shop.shop_name, c.c_name AS category_name
FROM products p LEFT JOIN shop ON shop.u_id = p.seller_id LEFT JOIN categories c ON c.c_id = p.c_id
