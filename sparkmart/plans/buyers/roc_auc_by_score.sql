-- ROC points per distinct recency score against churn, and the area under the curve.
WITH v AS (SELECT days_since_last AS s, churned AS y FROM buyer_profiles WHERE days_since_last IS NOT NULL),
t AS (SELECT sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS P, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS N FROM v),
g AS (SELECT s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS neg FROM v GROUP BY s),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM g),
a AS (SELECT sum(neg / N * (2 * cp - pos) / (2.0 * P)) AS auc FROM c CROSS JOIN t)
SELECT s AS threshold, cn / N AS fpr, cp / P AS tpr, auc FROM c CROSS JOIN t CROSS JOIN a WHERE P > 0 AND N > 0
