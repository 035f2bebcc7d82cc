-- The validated riders as each run sees them.
WITH winners AS (
    SELECT * EXCLUDE (_metadata_filename, _metadata_file_row_number, _load_timestamp, run_at, horizon),
        (2026 - year(dob))::INTEGER AS age
    FROM user_profiles JOIN runs ON $utc(_load_timestamp) < horizon
    QUALIFY row_number() OVER (PARTITION BY run, user_id ORDER BY registration_date DESC NULLS LAST, $arrival(DESC)) = 1
), judged AS (
    SELECT *, coalesce(
        if(user_id IS NULL, 'MISSING_ID', NULL),
        if(customer_name IS NULL, 'MISSING_NAME', NULL),
        if(dob IS NULL, 'MISSING_DOB', NULL),
        if(age <= 10, 'INVALID_AGE', NULL),
        if(email IS NULL, 'INVALID_EMAIL', NULL),
        if(phone IS NULL, 'INVALID_PHONE', NULL),
        if(kyc_status = 'UNKNOWN', 'INVALID_KYC', NULL)
    ) AS defect
    FROM winners
)
SELECT * EXCLUDE (defect), if(defect IS NULL, 'VALID', 'INVALID') AS dq_status, coalesce(defect, 'OK') AS dq_reason,
    if(corporate_id IS NULL, 0, 1) AS corporate_user_flag, if(is_student, 1, 0) AS student_flag
FROM judged
