-- Reorder view for all SKUs per cost in force and latest stock row.
WITH l AS (
  SELECT c.* FROM costed_lines_strict c, settled_as_of w WHERE c.order_datetime > w.now_ts - INTERVAL 180 DAY
), s AS (
  SELECT sku, cost, min(order_datetime) AS oldest_order, count(DISTINCT source_order_id)::BIGINT AS order_count,
         sum(CASE WHEN type = 'Refund' THEN -quantity ELSE quantity END)::BIGINT AS unit_count,
         sum(product_sales)::DECIMAL(33,2) AS product_sales,
         sum(shipping_credits + gift_wrap_credits + promotional_rebates + sales_tax_collected
             + marketplace_facilitator_tax + transaction_fees + other + selling_fees)::DECIMAL(38,2) AS selling_fees,
         sum(fba_fees)::DECIMAL(33,2) AS fba_fees,
         sum(CASE WHEN type = 'Refund' THEN cost * quantity ELSE -cost * quantity END)::DECIMAL(38,2) AS cogs
  FROM l GROUP BY sku, cost
), j AS (
  SELECT s.*, coalesce(i.source_name, 'N/A') AS source_name, coalesce(i.condition_name, 'N/A') AS condition_name,
         coalesce(i.quantity, 0)::BIGINT AS quantity, unit_count / (180 / 7.0) AS weekly_velocity
  FROM s LEFT JOIN latest_inventory i ON s.sku = i.sku
)
SELECT oldest_order, sku, cost, source_name, condition_name, quantity, (quantity * cost)::DECIMAL(34,2) AS value,
       order_count, unit_count, weekly_velocity,
       CASE WHEN weekly_velocity <> 0 THEN quantity / weekly_velocity END AS woc,
       product_sales, selling_fees, fba_fees, cogs,
       (product_sales + selling_fees + fba_fees + cogs)::DECIMAL(38,2) AS contrib_margin
FROM j
