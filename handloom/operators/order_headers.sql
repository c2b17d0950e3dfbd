-- Every order as stored, ranked within its buyer newest first.
SELECT u_id, order_id, total_amount, discount_amount, coupon_used, order_status, created_at,
       shipping_address, payment_method,
       CAST(ROW_NUMBER() OVER (PARTITION BY u_id ORDER BY created_at DESC NULLS LAST, order_id) AS INTEGER) AS rank
FROM shop_orders
