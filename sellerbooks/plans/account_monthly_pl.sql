-- Monthly margin per seller account of each line's settlement group.
WITH l AS (
  SELECT g.source_name, s.posted_dt AS order_datetime, s.source_order_id, s.event_type AS type, s.quantity,
         s.product_charges AS product_sales,
         s.shipping_charges + s.giftwrap_charges + s.promotional_rebates + s.product_charges_tax
           + s.shipping_charges_tax + s.giftwrap_charges_tax + s.marketplace_facilitator_tax
           + s.other_fees + s.selling_fees + s.fba_fees AS fees,
         c.cost
  FROM settlement_ledger s
  JOIN current_headers g ON s.group_id = g.group_id
  JOIN sku_cost_load c ON s.sku = c.sku AND CAST(c.start_date AS TIMESTAMP) < s.posted_dt
   AND (c.end_date IS NULL OR CAST(c.end_date AS TIMESTAMP) > s.posted_dt)
  WHERE s.event_type IN ('Order', 'Refund')
), m AS (
  SELECT source_name, strftime(order_datetime, '%Y') AS year, strftime(order_datetime, '%m') AS month,
         count(DISTINCT source_order_id)::BIGINT AS order_count, sum(quantity)::BIGINT AS unit_count,
         sum(product_sales) AS product_sales, sum(fees) AS selling_fees,
         sum(CASE WHEN type = 'Refund' THEN cost * quantity ELSE -cost * quantity END) AS cogs
  FROM l GROUP BY ALL
)
SELECT source_name, year, month, order_count, unit_count, product_sales::DECIMAL(33,2) AS product_sales,
       selling_fees::DECIMAL(38,2) AS selling_fees, cogs::DECIMAL(38,2) AS cogs,
       (product_sales + selling_fees + cogs)::DECIMAL(38,2) AS margin
FROM m
