-- Least-squares line, correlation and R² of spend against visits.
SELECT count(*) AS n, regr_slope(spend_90d, visits_90d) AS slope, regr_intercept(spend_90d, visits_90d) AS intercept,
       corr(visits_90d, spend_90d) AS r, corr(visits_90d, spend_90d) * corr(visits_90d, spend_90d) AS r2
FROM buyer_profiles WHERE visits_90d IS NOT NULL AND spend_90d IS NOT NULL
