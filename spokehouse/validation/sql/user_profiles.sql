-- Every raw rider row, cleaned.
SELECT * REPLACE (
    trim(customer_name, ' ') AS customer_name,
    $date(dob) AS dob,
    coalesce(MAP {'male': 'MALE', 'm': 'MALE', 'female': 'FEMALE', 'f': 'FEMALE'}[lower(gender)], 'OTHER') AS gender,
    if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), lower(email), NULL) AS email,
    right($whole(phone)::VARCHAR, 10) AS phone,
    coalesce(MAP {
        'verified': 'VERIFIED', 'approved': 'VERIFIED', 'pending': 'PENDING',
        'rejected': 'REJECTED', 'failed': 'REJECTED'
    }[lower(kyc_status)], 'UNKNOWN') AS kyc_status,
    $date(registration_date) AS registration_date,
    $boolean(is_student) AS is_student
)
FROM raw_users
