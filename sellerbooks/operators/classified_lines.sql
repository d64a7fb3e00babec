-- Classified lines of the current pulls with their item position, before compaction.
WITH it AS (
  SELECT group_id, pull_id, page_no, pos, event_list, order_id, posted_date, marketplace_name,
         currency_code, unnest(generate_series(1, len(items))) AS item_pos, items
  FROM current_events
), item AS (
  SELECT * EXCLUDE (items), items[item_pos] AS item FROM it
), bucketed AS (
  SELECT pull_id, page_no, pos, item_pos, coalesce(amount, 0) AS amount,
         CASE
           WHEN kind = 'fee' THEN CASE
             WHEN ctype LIKE 'FBA%' THEN 'fba_fees'
             WHEN ctype = 'Commission' THEN 'selling_fees'
             WHEN ctype = 'ShippingChargeback' AND event_list = 'ShipmentEventList' THEN 'other_fees'
             WHEN ctype = 'ShippingChargeback' THEN 'fba_fees'
             WHEN ctype = 'RefundCommission' AND event_list = 'ShipmentEventList' THEN 'other_fees'
             WHEN ctype = 'RefundCommission' THEN 'selling_fees'
             ELSE 'other_fees' END
           WHEN kind = 'charge' THEN CASE
             WHEN ctype = 'Principal' THEN 'product_charges'
             WHEN ctype = 'Tax' THEN 'product_charges_tax'
             WHEN ctype = 'ShippingCharge' THEN 'shipping_charges'
             WHEN ctype = 'ShippingTax' THEN 'shipping_charges_tax'
             WHEN ctype = 'GiftWrap' THEN 'giftwrap_charges'
             WHEN ctype = 'GiftWrapTax' THEN 'giftwrap_charges_tax'
             WHEN ctype = 'ReturnShipping' AND event_list = 'ShipmentEventList' THEN 'product_charges'
             WHEN ctype = 'ReturnShipping' THEN 'shipping_charges'
             ELSE 'product_charges' END
           WHEN kind = 'promotion' THEN 'promotional_rebates'
           WHEN kind = 'tax' AND event_list <> 'ChargebackEventList' THEN 'marketplace_facilitator_tax'
         END AS bucket
  FROM event_components
), sums AS (
  SELECT pull_id, page_no, pos, item_pos,
    sum(CASE WHEN bucket = 'product_charges' THEN amount ELSE 0 END) AS product_charges,
    sum(CASE WHEN bucket = 'product_charges_tax' THEN amount ELSE 0 END) AS product_charges_tax,
    sum(CASE WHEN bucket = 'shipping_charges' THEN amount ELSE 0 END) AS shipping_charges,
    sum(CASE WHEN bucket = 'shipping_charges_tax' THEN amount ELSE 0 END) AS shipping_charges_tax,
    sum(CASE WHEN bucket = 'giftwrap_charges' THEN amount ELSE 0 END) AS giftwrap_charges,
    sum(CASE WHEN bucket = 'giftwrap_charges_tax' THEN amount ELSE 0 END) AS giftwrap_charges_tax,
    sum(CASE WHEN bucket = 'marketplace_facilitator_tax' THEN amount ELSE 0 END) AS marketplace_facilitator_tax,
    sum(CASE WHEN bucket = 'promotional_rebates' THEN amount ELSE 0 END) AS promotional_rebates,
    sum(CASE WHEN bucket = 'selling_fees' THEN amount ELSE 0 END) AS selling_fees,
    sum(CASE WHEN bucket = 'fba_fees' THEN amount ELSE 0 END) AS fba_fees,
    sum(CASE WHEN bucket = 'other_fees' THEN amount ELSE 0 END) AS other_fees
  FROM bucketed GROUP BY ALL
), event_lines AS (
  SELECT i.group_id, i.pull_id, i.page_no, i.pos, i.item_pos, i.event_list AS list_kind,
         CASE WHEN i.event_list = 'ShipmentEventList' THEN 'Order' ELSE 'Refund' END AS event_type,
         i.posted_date, i.order_id AS source_order_id, i.marketplace_name AS marketplace,
         i.item.seller_sku AS sku, i.item.quantity AS quantity, i.currency_code,
         coalesce(s.product_charges, 0) AS product_charges,
         coalesce(s.product_charges_tax, 0) AS product_charges_tax,
         coalesce(s.shipping_charges, 0) AS shipping_charges,
         coalesce(s.shipping_charges_tax, 0) AS shipping_charges_tax,
         coalesce(s.giftwrap_charges, 0) AS giftwrap_charges,
         coalesce(s.giftwrap_charges_tax, 0) AS giftwrap_charges_tax,
         coalesce(s.marketplace_facilitator_tax, 0) AS marketplace_facilitator_tax,
         coalesce(s.promotional_rebates, 0) AS promotional_rebates,
         coalesce(s.selling_fees, 0) AS selling_fees,
         coalesce(s.fba_fees, 0) AS fba_fees,
         coalesce(s.other_fees, 0) AS other_fees
  FROM item i LEFT JOIN sums s
    ON i.pull_id = s.pull_id AND i.page_no = s.page_no AND i.pos = s.pos AND i.item_pos = s.item_pos
), adj AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, h.original_total.currency AS currency_code,
           row_number() OVER (PARTITION BY a.pull_id, a.page_no, a.pos) AS rn
    FROM adjustment_events a
    JOIN current_headers h ON a.group_id = h.group_id AND a.pull_id = h.pull_id
  ) WHERE rn = 1
), adj_it AS (
  SELECT group_id, pull_id, page_no, pos, adjustment_type, posted_date, currency_code,
         unnest(generate_series(1, len(items))) AS item_pos, items
  FROM adj WHERE items IS NOT NULL
), adj_lines AS (
  SELECT group_id, pull_id, page_no, pos, item_pos, 'AdjustmentEventList' AS list_kind,
         adjustment_type AS event_type, posted_date, 'NO_ORDER' AS source_order_id,
         'Amazon.com' AS marketplace, items[item_pos].seller_sku AS sku,
         items[item_pos].quantity AS quantity, currency_code,
         0 AS product_charges, 0 AS product_charges_tax, 0 AS shipping_charges,
         0 AS shipping_charges_tax, 0 AS giftwrap_charges, 0 AS giftwrap_charges_tax,
         0 AS marketplace_facilitator_tax, 0 AS promotional_rebates, 0 AS selling_fees,
         0 AS fba_fees, coalesce(items[item_pos].total_amount, 0) AS other_fees
  FROM adj_it
), unioned AS (
  SELECT * FROM event_lines UNION ALL SELECT * FROM adj_lines
)
SELECT group_id, pull_id, page_no, pos, item_pos, list_kind, event_type, posted_date, source_order_id,
       marketplace, sku, quantity, currency_code,
       product_charges::DECIMAL(23,2) AS product_charges,
       product_charges_tax::DECIMAL(23,2) AS product_charges_tax,
       shipping_charges::DECIMAL(23,2) AS shipping_charges,
       shipping_charges_tax::DECIMAL(23,2) AS shipping_charges_tax,
       giftwrap_charges::DECIMAL(23,2) AS giftwrap_charges,
       giftwrap_charges_tax::DECIMAL(23,2) AS giftwrap_charges_tax,
       marketplace_facilitator_tax::DECIMAL(23,2) AS marketplace_facilitator_tax,
       promotional_rebates::DECIMAL(23,2) AS promotional_rebates,
       selling_fees::DECIMAL(23,2) AS selling_fees,
       fba_fees::DECIMAL(23,2) AS fba_fees,
       other_fees::DECIMAL(23,2) AS other_fees,
       (product_charges + product_charges_tax + shipping_charges + shipping_charges_tax + giftwrap_charges
        + giftwrap_charges_tax + marketplace_facilitator_tax + promotional_rebates + selling_fees
        + fba_fees + other_fees)::DECIMAL(23,2) AS total
FROM unioned
