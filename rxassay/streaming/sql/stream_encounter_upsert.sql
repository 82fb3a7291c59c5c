SELECT encounter_number, row_no, pharmacy_code, claim_number, claim_status, modified_at
FROM encounters
WHERE NOT coalesce(regexp_full_match(encounter_number, '[\s\pZ\x0B\x85]*|NA|NaN|None'), true)
QUALIFY row_number() OVER (PARTITION BY encounter_number ORDER BY modified_at DESC NULLS LAST, row_no) = 1
