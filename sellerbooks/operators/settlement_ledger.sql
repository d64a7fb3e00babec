-- Compacted ledger: lines summed per group, order, type and SKU; date and marketplace of the first line.
WITH l AS (
  SELECT * FROM classified_lines
  WHERE sku IS NOT NULL AND group_id NOT IN (SELECT group_id FROM currency_violations)
), firsts AS (
  SELECT group_id, source_order_id, event_type, sku,
         date_trunc('second', timezone('UTC', posted_date)) AS posted_dt, marketplace,
         row_number() OVER (PARTITION BY group_id, source_order_id, event_type, sku
                            ORDER BY CASE WHEN list_kind = 'ChargebackEventList' THEN 1 ELSE 0 END,
                                     page_no, pos, item_pos) AS rn
  FROM l
), sums AS (
  SELECT group_id, source_order_id, event_type, sku, sum(quantity)::BIGINT AS quantity,
         any_value(currency_code) AS currency_code,
         sum(product_charges)::DECIMAL(23,2) AS product_charges,
         sum(product_charges_tax)::DECIMAL(23,2) AS product_charges_tax,
         sum(shipping_charges)::DECIMAL(23,2) AS shipping_charges,
         sum(shipping_charges_tax)::DECIMAL(23,2) AS shipping_charges_tax,
         sum(giftwrap_charges)::DECIMAL(23,2) AS giftwrap_charges,
         sum(giftwrap_charges_tax)::DECIMAL(23,2) AS giftwrap_charges_tax,
         sum(marketplace_facilitator_tax)::DECIMAL(23,2) AS marketplace_facilitator_tax,
         sum(promotional_rebates)::DECIMAL(23,2) AS promotional_rebates,
         sum(selling_fees)::DECIMAL(23,2) AS selling_fees,
         sum(fba_fees)::DECIMAL(23,2) AS fba_fees,
         sum(other_fees)::DECIMAL(23,2) AS other_fees,
         sum(total)::DECIMAL(23,2) AS total
  FROM l GROUP BY ALL
)
SELECT s.group_id, s.event_type, f.posted_dt, s.source_order_id, f.marketplace, s.sku, s.quantity,
       s.currency_code, s.product_charges, s.product_charges_tax, s.shipping_charges,
       s.shipping_charges_tax, s.giftwrap_charges, s.giftwrap_charges_tax,
       s.marketplace_facilitator_tax, s.promotional_rebates, s.selling_fees, s.fba_fees,
       s.other_fees, s.total
FROM sums s JOIN firsts f
  ON s.group_id = f.group_id AND s.source_order_id = f.source_order_id
 AND s.event_type = f.event_type AND s.sku = f.sku AND f.rn = 1
