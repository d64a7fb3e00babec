-- Every fee, charge, promotion and withheld-tax component of every item of the current pulls.
WITH it AS (
  SELECT group_id, pull_id, page_no, pos, event_list, currency_code,
         unnest(generate_series(1, len(items))) AS item_pos, items
  FROM current_events
), item AS (
  SELECT * EXCLUDE (items), items[item_pos] AS item FROM it
)
SELECT group_id, pull_id, page_no, pos, item_pos, event_list, currency_code, 'fee' AS kind,
       c.fee_type AS ctype, c.amount AS amount, c.currency AS currency
FROM (SELECT *, unnest(item.fees) AS c FROM item)
UNION ALL
SELECT group_id, pull_id, page_no, pos, item_pos, event_list, currency_code, 'charge',
       c.charge_type, c.amount, c.currency
FROM (SELECT *, unnest(item.charges) AS c FROM item)
UNION ALL
SELECT group_id, pull_id, page_no, pos, item_pos, event_list, currency_code, 'promotion',
       c.promotion_type, c.amount, c.currency
FROM (SELECT *, unnest(item.promotions) AS c FROM item)
UNION ALL
SELECT group_id, pull_id, page_no, pos, item_pos, event_list, currency_code, 'tax',
       c.tax_type, c.amount, c.currency
FROM (SELECT *, unnest(item.taxes_withheld) AS c FROM item)
