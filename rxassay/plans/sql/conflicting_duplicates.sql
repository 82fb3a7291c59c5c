SELECT
    prescription_id,
    count(*) AS row_count,
    min(row_no) AS first_row_no,
    count(DISTINCT (customer_id, medication_id, dosage, date_issued, prescribed_by)) AS variants,
    flatten([
        if(count(DISTINCT [customer_id]) > 1, ['customer_id'], []),
        if(count(DISTINCT [medication_id]) > 1, ['medication_id'], []),
        if(count(DISTINCT [dosage]) > 1, ['dosage'], []),
        if(count(DISTINCT [date_issued]) > 1, ['date_issued'], []),
        if(count(DISTINCT [prescribed_by]) > 1, ['prescribed_by'], [])
    ]) AS differing_columns
FROM prescriptions
WHERE NOT coalesce(regexp_full_match(prescription_id, '[\s\pZ\x0B\x85]*|NA|NaN|None'), true)
GROUP BY prescription_id
HAVING count(*) > 1
