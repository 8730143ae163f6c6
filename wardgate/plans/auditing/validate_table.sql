SELECT content['patient_id']::BIGINT AS patient_id, content['first_name'] AS first_name,
    content['last_name'] AS last_name, content['dob']::DATE AS dob, content['gender'] AS gender,
    content['address'] AS address, content['nurse_id']::BIGINT AS nurse_id, violations
FROM audited_rows WHERE table_name = 'patients'
