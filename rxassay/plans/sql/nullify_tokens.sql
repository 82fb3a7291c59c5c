WITH spelled AS (
    SELECT *, [
        '', 'NA', 'NaN', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', '-nan', '-NaN', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ] AS tokens
    FROM patients
)
SELECT
    row_no,
    if(list_contains(tokens, customer_id), NULL, customer_id) AS customer_id,
    if(list_contains(tokens, full_name), NULL, full_name) AS full_name,
    if(isnan(age), NULL, age) AS age,
    if(list_contains(tokens, gender), NULL, gender) AS gender,
    if(list_contains(tokens, phone_number), NULL, phone_number) AS phone_number,
    if(list_contains(tokens, email), NULL, email) AS email
FROM spelled
