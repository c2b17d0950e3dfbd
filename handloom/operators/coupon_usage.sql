-- Orders, discount and amount per coupon code, stored coupons included when unused.
WITH used AS (
  SELECT coupon_used, COUNT(*) AS n, SUM(discount_amount) AS d, SUM(total_amount) AS paid
  FROM shop_orders WHERE coupon_used IS NOT NULL GROUP BY coupon_used
)
SELECT COALESCE(c.cp_code, used.coupon_used) AS code, c.cp_discount_perc, c.cp_status,
       CAST(COALESCE(used.n, 0) AS BIGINT) AS orders,
       CAST(COALESCE(used.d, 0) AS DECIMAL(38,4)) AS discount_total,
       CAST(COALESCE(used.paid, 0) AS DECIMAL(38,4)) AS paid_total
FROM coupons c FULL OUTER JOIN used ON used.coupon_used = c.cp_code
