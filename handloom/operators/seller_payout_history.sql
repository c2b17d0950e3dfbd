WITH lines AS (
  SELECT i.order_id, coalesce(p.seller_id, r.seller_id) AS seller_id,
         sum(coalesce(i.price * i.quantity, 0)) AS amount
  FROM order_items i
  LEFT JOIN products p ON p.p_id = i.p_id
  LEFT JOIN custom_requests r ON r.cr_id = i.custom_request_id
  GROUP BY ALL
), shares AS (
  SELECT l.seller_id, strftime(o.created_at, '%Y-%m') AS month, l.amount,
         CAST(coalesce(o.discount_amount, 0) * 10000 AS HUGEINT) AS discount,
         CAST(coalesce(o.total_amount, 0) * 10000 AS HUGEINT) AS total,
         CAST(l.amount * 100 AS HUGEINT) AS part,
         CAST(sum(l.amount) OVER (PARTITION BY o.order_id, o.rowid_) * 100 AS HUGEINT) AS whole
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM shop_orders) o
  JOIN lines l ON l.order_id = o.order_id
  WHERE o.order_status <> 'cancelled'
), sums AS (
  SELECT seller_id, month, sum(amount) AS gross_revenue,
         sum(CASE WHEN whole = 0 THEN 0 ELSE sign(discount * part) * sign(whole)
             * ((2 * abs(discount * part) + abs(whole)) // (2 * abs(whole))) END) / 10000 AS coupon_charge,
         sum(CASE WHEN whole = 0 THEN 0 ELSE sign(total * part) * sign(whole)
             * ((2 * abs(total * part) + abs(whole)) // (2 * abs(whole))) END) / 10000 AS buyers_paid
  FROM shares GROUP BY ALL
)
SELECT seller_id, month, gross_revenue, round(gross_revenue * 0.10, 4) AS commission,
       round(coupon_charge, 4) AS coupon_charge,
       round(gross_revenue * 0.90 - coupon_charge, 4) AS payout,
       round(buyers_paid, 4) AS buyers_paid,
       round(buyers_paid - gross_revenue + coupon_charge, 4) AS difference
FROM sums
