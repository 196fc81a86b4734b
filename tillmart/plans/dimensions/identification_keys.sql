-- Each identification as typed, with its number and the business key that this gives.
SELECT DISTINCT
    numero_identificacion,
    regexp_replace(
        split_part(numero_identificacion, '-', 1),
        '\A[\t-\r\x1C-\x1F\x{85}\p{Z}]+|[\t-\r\x1C-\x1F\x{85}\p{Z}]+\z',
        '',
        'g'
    ) AS bare_number,
    upper(bare_number) AS business_key
FROM cuenta
WHERE numero_identificacion IS NOT NULL
