-- Rows of the derived tables that break a declared key, reference, not-null, length or sign rule.
WITH skus AS (SELECT * FROM ensure_skus),
kv_skus AS (SELECT *, coalesce(CAST(sku AS VARCHAR), '') AS kv FROM skus),
kv_costs AS (SELECT *, concat_ws('|', coalesce(CAST(sku AS VARCHAR), ''), coalesce(CAST(start_date AS VARCHAR), '')) AS kv
             FROM sku_cost_load),
kv_inv AS (SELECT *, concat_ws('|', coalesce(source_name, ''), coalesce(sku, '')) AS kv FROM inventory_load),
kv_led AS (SELECT *, concat_ws('|', coalesce(group_id, ''), coalesce(source_order_id, ''), coalesce(event_type, ''),
                               coalesce(sku, '')) AS kv FROM settlement_ledger),
kv_exp AS (SELECT *, concat_ws('|', coalesce(feg_id, ''), coalesce(strftime(expense_dt, '%Y-%m-%d %H:%M:%S'), ''),
                               coalesce(type, '')) AS kv FROM settlement_expense_events),
kv_items AS (SELECT *, concat_ws('|', coalesce(inbound_shipment_id, ''), coalesce(sku, '')) AS kv FROM inbound_items),
checks AS (
  SELECT 'skus' AS table_name, 'length' AS rule, 'sku' AS column_name, kv AS key_value FROM kv_skus WHERE length(sku) > 20
  UNION ALL SELECT 'ledger', 'length', 'sku', kv FROM kv_led WHERE length(sku) > 20
  UNION ALL SELECT 'skus', 'length', 'title', kv FROM kv_skus WHERE length(title) > 150
  UNION ALL SELECT 'skus', 'length', 'description', kv FROM kv_skus WHERE length(description) > 500
  UNION ALL SELECT 'sku_costs', 'foreign_key', 'sku', kv FROM kv_costs WHERE sku NOT IN (SELECT sku FROM skus)
  UNION ALL SELECT 'realtime_inventory', 'foreign_key', 'sku', kv FROM kv_inv WHERE sku NOT IN (SELECT sku FROM skus)
  UNION ALL SELECT 'ledger', 'foreign_key', 'sku', kv FROM kv_led WHERE sku NOT IN (SELECT sku FROM skus)
  UNION ALL SELECT 'inbound_items', 'foreign_key', 'sku', kv FROM kv_items
            WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM skus)
  UNION ALL SELECT 'ledger', 'non_negative', 'quantity', kv FROM kv_led WHERE quantity < 0
  UNION ALL SELECT 'realtime_inventory', 'non_negative', 'quantity_instock', kv FROM kv_inv WHERE quantity_instock < 0
  UNION ALL SELECT 'realtime_inventory', 'non_negative', 'quantity_total', kv FROM kv_inv WHERE quantity_total < 0
  UNION ALL SELECT 'inbound_items', 'non_negative', 'quantity_shipped', kv FROM kv_items WHERE quantity_shipped < 0
  UNION ALL SELECT 'inbound_items', 'non_negative', 'quantity_in_case', kv FROM kv_items WHERE quantity_in_case < 0
  UNION ALL SELECT 'inbound_items', 'non_negative', 'quantity_received', kv FROM kv_items WHERE quantity_received < 0
  UNION ALL SELECT 'sku_costs', 'non_negative', 'cost', kv FROM kv_costs WHERE cost < 0
  UNION ALL SELECT 'ledger', 'unique', 'posted_dt,event_type,source_order_id,sku', kv FROM (
    SELECT kv, count(*) OVER (PARTITION BY posted_dt, event_type, source_order_id, sku) AS n FROM kv_led
    WHERE posted_dt IS NOT NULL AND event_type IS NOT NULL AND source_order_id IS NOT NULL AND sku IS NOT NULL
  ) WHERE n > 1
  UNION ALL SELECT 'expense_events', 'unique', 'feg_id,expense_dt,type', kv FROM (
    SELECT kv, count(*) OVER (PARTITION BY feg_id, expense_dt, type) AS n FROM kv_exp
    WHERE feg_id IS NOT NULL AND expense_dt IS NOT NULL AND type IS NOT NULL
  ) WHERE n > 1
  UNION ALL SELECT 'ledger', 'not_null', 'marketplace', kv FROM kv_led WHERE marketplace IS NULL
  UNION ALL SELECT 'ledger', 'not_null', 'quantity', kv FROM kv_led WHERE quantity IS NULL
  UNION ALL SELECT 'inbound_items', 'not_null', 'sku', kv FROM kv_items WHERE sku IS NULL
  UNION ALL SELECT 'inbound_items', 'not_null', 'quantity_shipped', kv FROM kv_items WHERE quantity_shipped IS NULL
  UNION ALL SELECT 'inbound_items', 'not_null', 'quantity_in_case', kv FROM kv_items WHERE quantity_in_case IS NULL
  UNION ALL SELECT 'inbound_items', 'not_null', 'quantity_received', kv FROM kv_items WHERE quantity_received IS NULL
)
SELECT DISTINCT table_name, rule, column_name, key_value FROM checks
