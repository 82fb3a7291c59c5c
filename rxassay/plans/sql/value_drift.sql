WITH dated AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start,
        COLUMNS(* EXCLUDE (row_no, created_at, modified_at))::VARCHAR
    FROM encounters
    WHERE created_at IS NOT NULL
), cells AS (
    SELECT month_start, column_name,
        column_name IN ('pharmacy_code', 'qty', 'patient_id', 'patient_phone', 'age') AS is_whole,
        is_whole OR column_name IN ('unit_price', 'copay', 'claim_amount') AS is_numeric,
        CASE WHEN is_numeric THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN is_whole THEN try_cast(cell AS BIGINT) END AS whole,
        CASE WHEN NOT is_numeric THEN cell END AS text
    FROM (UNPIVOT dated ON COLUMNS(* EXCLUDE (month_start)) INTO NAME column_name VALUE cell)
    WHERE isfinite(number) OR NOT regexp_full_match(text, '[\p{Z}\t-\r\x{85}]*|NA|NaN|None')
), paired AS (
    SELECT (month_start + to_months(later))::DATE AS month_start, column_name, is_numeric, number, whole, text,
        sum(1 - later) AS now, sum(later) AS before
    FROM (SELECT *, unnest([0, 1]) AS later FROM cells)
    GROUP BY ALL
), gaps AS (
    SELECT *, now * sum(before) OVER compared - before * sum(now) OVER compared AS gap
    FROM paired
    WINDOW compared AS (PARTITION BY month_start, column_name)
), running AS (
    SELECT *, sum(gap) OVER (PARTITION BY month_start, column_name ORDER BY number, whole) AS lead FROM gaps
)
SELECT month_start, column_name, sum(now) AS value_count, sum(before) AS previous_count,
    count_if(before = 0) AS new_values,
    CASE WHEN is_numeric THEN max(abs(lead)) ELSE sum(abs(gap)) / 2 END / (value_count * previous_count) AS distance
FROM running
GROUP BY month_start, column_name, is_numeric
HAVING value_count > 0 AND previous_count > 0
