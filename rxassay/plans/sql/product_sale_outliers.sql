WITH sales AS (
    SELECT row_no, product_id, total_sale FROM till_receipts WHERE product_id IS NOT NULL AND isfinite(total_sale)
),
fences AS (
    SELECT
        product_id,
        quantile_cont(total_sale, 0.25) AS q1,
        quantile_cont(total_sale, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 8) AS lower_bound,
        round(q3 + 1.5 * (q3 - q1), 8) AS upper_bound
    FROM sales
    GROUP BY product_id
)
SELECT row_no, product_id, total_sale, lower_bound, upper_bound
FROM sales JOIN fences USING (product_id)
WHERE total_sale NOT BETWEEN lower_bound AND upper_bound
