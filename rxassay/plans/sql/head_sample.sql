SELECT
    row_no,
    pharmacy_code,
    row_number() OVER (PARTITION BY pharmacy_code ORDER BY row_no) AS sample_no,
    encounter_number, encounter_date, drug_name, qty
FROM encounters
QUALIFY sample_no <= 100
