WITH amounts AS (
    SELECT landed_on, transaction_amount AS amount, landed_on < DATE '2024-01-01' AS is_baseline
    FROM landed_transactions WHERE transaction_amount IS NOT NULL
),
sorted AS (SELECT list(amount ORDER BY amount) AS baseline FROM amounts WHERE is_baseline HAVING count(*) > 0),
edges AS (SELECT [baseline[(k * len(baseline) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted),
binned AS (SELECT *, len([edge FOR edge IN edges IF edge < amount]) AS bin FROM amounts, edges),
shares AS (
    SELECT if(is_baseline, NULL, landed_on) AS day, k, count(*) AS value_count,
           greatest(count(*) FILTER (bin = k) / count(*), 0.0001) AS share
    FROM (SELECT *, unnest(range(10)) AS k FROM binned)
    GROUP BY ALL
)
SELECT p.day AS landed_on, p.value_count, sum((p.share - q.share) * ln(p.share / q.share) ORDER BY k) AS psi,
       psi > 0.2 AS drifted
FROM shares p JOIN shares q USING (k)
WHERE p.day IS NOT NULL AND q.day IS NULL
GROUP BY p.day, p.value_count
