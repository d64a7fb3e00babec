-- Monthly margin per vendor over strictly costed lines.
WITH l AS (
  SELECT c.*, s.vendor_name FROM costed_lines_strict c JOIN ensure_skus s ON c.sku = s.sku
), m AS (
  SELECT vendor_name, strftime(order_datetime, '%Y') AS year, strftime(order_datetime, '%m') AS month,
         count(DISTINCT sku)::BIGINT AS sku_count, count(DISTINCT source_order_id)::BIGINT AS order_count,
         sum(CASE WHEN type = 'Refund' THEN -quantity ELSE quantity END)::BIGINT AS unit_count,
         sum(product_sales) AS product_sales,
         sum(shipping_credits + gift_wrap_credits + promotional_rebates + sales_tax_collected
             + marketplace_facilitator_tax + transaction_fees + other + selling_fees + fba_fees) AS selling_fees,
         sum(CASE WHEN type = 'Refund' THEN cost * quantity ELSE -cost * quantity END) AS cogs
  FROM l GROUP BY ALL
)
SELECT vendor_name, year, month, sku_count, order_count, unit_count, product_sales::DECIMAL(33,2) AS product_sales,
       selling_fees::DECIMAL(38,2) AS selling_fees, cogs::DECIMAL(38,2) AS cogs,
       (product_sales + selling_fees + cogs)::DECIMAL(38,2) AS margin
FROM m
