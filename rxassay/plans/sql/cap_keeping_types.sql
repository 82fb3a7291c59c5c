-- Quartiles of whole numbers are taken four times over, and their fences eight times, so that all stay whole.
WITH wholes AS (
    SELECT
        name,
        number::HUGEINT AS number,
        row_number() OVER (PARTITION BY name ORDER BY number) - 1 AS place,
        count(*) OVER (PARTITION BY name) - 1 AS last_place
    FROM till_receipts UNPIVOT (number FOR name IN (product_id, quantity_sold))
),
quartiles AS (
    SELECT
        name,
        sum(number * greatest(4 - abs(4 * place - last_place), 0)) AS q1,
        sum(number * greatest(4 - abs(4 * place - 3 * last_place), 0)) AS q3,
        5 * q1 - 3 * q3 AS low,
        5 * q3 - 3 * q1 AS high
    FROM wholes
    GROUP BY name
),
fences AS (
    SELECT name, low // 8 + (low % 8 > 0)::INT AS lowest, high // 8 - (high % 8 < 0)::INT AS highest
    FROM quartiles
),
sales AS (
    SELECT
        quantile_cont(total_sale, 0.25) AS q1,
        quantile_cont(total_sale, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 8) AS lowest,
        round(q3 + 1.5 * (q3 - q1), 8) AS highest
    FROM till_receipts
    WHERE isfinite(total_sale)
)
SELECT
    row_no,
    least(greatest(product_id, products.lowest), products.highest)::BIGINT AS product_id,
    least(greatest(quantity_sold, quantities.lowest), quantities.highest)::BIGINT AS quantity_sold,
    if(isfinite(total_sale), least(greatest(total_sale, sales.lowest), sales.highest), NULL) AS total_sale
FROM till_receipts
LEFT JOIN fences AS products ON products.name = 'product_id' AND product_id IS NOT NULL
LEFT JOIN fences AS quantities ON quantities.name = 'quantity_sold' AND quantity_sold IS NOT NULL
LEFT JOIN sales ON isfinite(total_sale)
