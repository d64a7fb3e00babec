-- Groups whose item components use a currency other than the group total's.
SELECT group_id, any_value(currency_code) AS group_currency, currency AS bad_currency,
       count(*)::BIGINT AS component_count
FROM event_components
WHERE currency IS NULL OR currency_code IS NULL OR currency <> currency_code
GROUP BY group_id, currency
