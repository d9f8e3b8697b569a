-- The profiles of all three layers.
-- uses: bronze_quality_report, silver_quality_report, gold_quality_report
SELECT 'bronze' AS layer, * FROM bronze_quality_report
UNION ALL
SELECT 'silver', * FROM silver_quality_report
UNION ALL
SELECT 'gold', * FROM gold_quality_report
