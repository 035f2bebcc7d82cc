SELECT f[1] AS user_id, f[2] AS customer_name, f[3] AS dob, f[4] AS gender, f[5] AS email, f[6] AS phone,
    f[7] AS address, f[8] AS city, f[9] AS state, f[10] AS region, f[11] AS kyc_status, f[12] AS registration_date,
    f[13] AS is_student, f[14] AS corporate_id, COLUMNS('^_')
FROM csv_records
WHERE entity = 'users' AND reason IS NULL
