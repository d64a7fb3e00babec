-- Stock-report rows of the latest report date.
SELECT sku, report_date, source_name, condition_name, quantity FROM stock_reports
WHERE report_date = (SELECT max(report_date) FROM stock_reports)
