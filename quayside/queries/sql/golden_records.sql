SELECT cluster_id, cluster_size,
       any_value(COLUMNS('customer_name|region|email|phone') ORDER BY landed_on DESC, customer_id DESC)
FROM standard_customers JOIN clusters USING (customer_id)
GROUP BY cluster_id, cluster_size
