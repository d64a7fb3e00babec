-- Margin per SKU and month over strictly costed lines.
SELECT strftime(order_datetime, '%Y') AS year, strftime(order_datetime, '%m') AS month, sku,
       count(DISTINCT source_order_id)::BIGINT AS order_count, sum(quantity)::BIGINT AS unit_count,
       sum(product_sales)::DECIMAL(33,2) AS product_sales,
       sum(shipping_credits + gift_wrap_credits + promotional_rebates + sales_tax_collected
           + marketplace_facilitator_tax + transaction_fees + other + selling_fees)::DECIMAL(38,2) AS selling_fees,
       sum(fba_fees)::DECIMAL(33,2) AS fba_fees,
       sum(CASE WHEN type = 'Refund' THEN cost * quantity ELSE -cost * quantity END)::DECIMAL(38,2) AS cogs,
       (sum(product_sales) + sum(shipping_credits + gift_wrap_credits + promotional_rebates + sales_tax_collected
           + marketplace_facilitator_tax + transaction_fees + other + selling_fees) + sum(fba_fees)
        + sum(CASE WHEN type = 'Refund' THEN cost * quantity ELSE -cost * quantity END))::DECIMAL(38,2) AS net_income
FROM costed_lines_strict GROUP BY ALL
