SELECT row_no, amount_tendered, coalesce(regexp_full_match(bare, '[0-9]{1,3}(,[0-9]{3})*(\.[0-9]{2})?'), true) AS is_valid
FROM (
    SELECT *, translate(regexp_replace(amount_tendered, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g'), '$€£₹', '') AS bare
    FROM till_receipts
)
