SELECT 'click_spend_mismatch' AS check_name, * FROM fact_marketing_performance
WHERE [sign(spend), sign(clicks)] IN ([1, 0], [0, 1])
UNION ALL
SELECT 'roi_outlier', * FROM fact_marketing_performance
WHERE sign(revenue - 50 * spend::DECIMAL(28,4)) * sign(spend) = 1
