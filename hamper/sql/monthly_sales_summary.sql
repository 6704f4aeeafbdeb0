-- What each product name sold in each calendar month. Edit this file to change the published summary.
-- It reads the conformed tables orders, order_items and products.
WITH sold AS (
    SELECT CAST(date_trunc('MONTH', order_date) AS DATE) AS month, product_name, order_id, quantity,
           quantity * order_items.price_usd AS line_revenue
    FROM order_items
    JOIN orders USING (order_id)
    JOIN products USING (product_id)
),
totals AS (
    SELECT month, product_name, sum(line_revenue) AS revenue, count(DISTINCT order_id) AS orders, sum(quantity) AS units
    FROM sold
    GROUP BY month, product_name
)
SELECT month, product_name,
       CAST(revenue AS DECIMAL(38, 2)) AS total_revenue,
       orders AS order_count,
       CAST(revenue AS DOUBLE) / orders AS avg_order_value,
       CAST(units AS BIGINT) AS total_items_sold
FROM totals
