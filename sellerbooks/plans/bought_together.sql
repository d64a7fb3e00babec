-- Pairs of SKUs in the same order, and how far above chance.
WITH held AS (
  SELECT DISTINCT source_order_id AS o, sku FROM ledger_lines WHERE event_type = 'Order' AND sku IS NOT NULL AND source_order_id IS NOT NULL
), single AS (SELECT sku, count(*) AS n FROM held GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both, max(x.n) AS orders_a, max(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM held) / (max(x.n)::DOUBLE * max(y.n)) AS lift
FROM held a JOIN held b ON a.o = b.o AND a.sku < b.sku JOIN single x ON x.sku = a.sku JOIN single y ON y.sku = b.sku
GROUP BY a.sku, b.sku
