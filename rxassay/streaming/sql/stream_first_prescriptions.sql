SELECT *
FROM prescriptions
QUALIFY row_no = min(row_no) OVER (PARTITION BY prescription_id)
