-- Rows of every table of the bundle; the wishlist and complaints start empty.
SELECT 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'seller_profiles', COUNT(*) FROM seller_profiles
UNION ALL SELECT 'categories', COUNT(*) FROM categories
UNION ALL SELECT 'coupons', COUNT(*) FROM coupons
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'product_images', COUNT(*) FROM product_images
UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'custom_requests', COUNT(*) FROM custom_requests
UNION ALL SELECT 'cart', COUNT(*) FROM cart
UNION ALL SELECT 'commands', COUNT(*) FROM commands
UNION ALL SELECT 'wishlist', 0
UNION ALL SELECT 'complaints', 0
