-- The model, declared apart from the Python one so that a slip in either shows. After a column's name
-- and type, ! means required, U unique, (n) its width and >t that it refers to table t.
declared_tables(table_name, load_level, key_size, columns) AS (VALUES
    ('departments', 0, 1, ['dept_id bigint !', 'department_name string (100)']),
    ('doctors', 0, 1, ['doctor_id bigint !', 'first_name string (100)!', 'last_name string (100)!',
        'specialization string (100)!', 'phone_number bigint !U', 'email string (100)!U']),
    ('insurance_providers', 0, 1, ['provider_id bigint !', 'provider_name string (100)!', 'email string (100)!U',
        'insurance_type string (50)!', 'phone_number string (20)!U']),
    ('payment_methods', 0, 1, ['payment_id bigint !', 'credit_card string (20)', 'transaction_date date',
        'amount decimal(10,2)', 'pending boolean', 'failed boolean', 'completed boolean', 'cash boolean',
        'insurance boolean']),
    ('staff', 1, 1, ['staff_id bigint !', 'staff_name string (100)!', 'accountant boolean', 'admin boolean',
        'receptionist boolean', 'phone_number string (20)U', 'dept_id bigint >departments']),
    ('nurse', 1, 1, ['id_nurse bigint !', 'name_nurse string (100)!', 'email string (100)!U',
        'phone_number string (20)!U', 'gender string (10)!', 'dob date !', 'department_id bigint !>departments']),
    ('department_doctor', 1, 2, ['dept_id bigint !>departments', 'doctor_id bigint !>doctors']),
    ('department_location', 1, 2, ['dept_id bigint !>departments', 'location_name string (100)!']),
    ('patients', 2, 1, ['patient_id bigint !', 'first_name string (100)!', 'last_name string (100)!', 'dob date !',
        'gender string (10)!', 'address string (200)', 'nurse_id bigint >nurse']),
    ('patients_doctors', 3, 2, ['patient_id bigint !>patients', 'doctor_id bigint !>doctors']),
    ('patient_phone', 3, 2, ['patient_id bigint !>patients', 'phone_number string (20)!']),
    ('medical_records', 3, 1, ['medical_record_id bigint !', 'patient_id bigint !>patients', 'visit_date date !',
        'symptoms string', 'diagnosis string (255)']),
    ('insurance_providers_patient', 3, 2, ['patient_id bigint !>patients', 'provider_id bigint !>insurance_providers']),
    ('appointments', 3, 1, ['appointment_id bigint !', 'appointment_time time', 'appointment_date date',
        'patient_id bigint >patients', 'doctor_id bigint >doctors', 'confirmed boolean', 'completed boolean',
        'canceled boolean']),
    ('prescriptions', 3, 1, ['prescription_id bigint !', 'doctor_id bigint >doctors', 'patient_id bigint >patients',
        'date_prescribed date', 'medication_name string (255)', 'expiry_date date', 'dosage string (100)',
        'instructions string']),
    ('reviews', 3, 1, ['review_id bigint !', 'date_submitted date', 'rating int', 'patient_id bigint >patients']),
    ('patient_payment', 3, 1, ['payment_id bigint !>payment_methods', 'patient_id bigint >patients']),
    ('medic_doctors', 4, 2, ['medic_record_id bigint !>medical_records', 'doctor_id bigint !>doctors']),
    ('prescriptions_patient', 4, 2, ['prescription_id bigint !>prescriptions', 'patient_id bigint !>patients']),
    ('reviews_comment', 4, 2, ['review_id bigint !>reviews', 'comment_text string (1000)!'])
);
declared_columns AS (
    SELECT table_name, load_level, key_size, column_position,
        split_part(spec, ' ', 1) AS column_name,
        split_part(spec, ' ', 2) AS kind,
        contains(spec, '!') AS is_required,
        contains(spec, 'U') AS is_unique,
        try_cast(regexp_extract(spec, ' \((\d+)\)', 1) AS INT) AS width,
        nullif(split_part(spec, '>', 2), '') AS parent_table,
        CASE WHEN key_size = 2 AND contains(columns[2], '>') THEN 'bridge'
            WHEN key_size = 1 AND column_position = 1 THEN 'shared key' ELSE 'one to many' END AS relationship
    FROM (SELECT *, unnest(columns) AS spec, generate_subscripts(columns, 1)::INT AS column_position
        FROM declared_tables)
);

-- Every row with a number and its key, and every single value.
numbered_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, table_name, content, map_values(content)[:key_size] AS row_key
    FROM text_rows JOIN declared_tables USING (table_name)
);
column_values AS (
    SELECT row_id, row_key, c.*, content[column_name] AS value, lower(rtrim(value, ' ')) AS folded
    FROM numbered_rows JOIN declared_columns c USING (table_name)
);

-- The checks, and all rules.
declared_checks(table_name, rule, columns) AS (VALUES
    ('staff', 'ck_role', ['accountant', 'admin', 'receptionist']),
    ('appointments', 'chk_status', ['confirmed', 'completed', 'canceled']),
    ('doctors', 'ck_email', ['email']),
    ('insurance_providers', 'ck_email', ['email']),
    ('patients', 'ck_gender', ['gender']),
    ('nurse', 'ck_gender', ['gender']),
    ('patients', 'ck_dob', ['dob']),
    ('nurse', 'ck_dob', ['dob']),
    ('prescriptions', 'chk_expiry_date', ['date_prescribed', 'expiry_date']),
    ('reviews', 'ck_rating', ['rating']),
    ('payment_methods', 'chk_amount', ['amount']),
    ('payment_methods', 'chk_credit_card_length', ['credit_card'])
);
declared_rules(table_name, rule) AS (
    SELECT table_name, 'pk' FROM declared_tables
    UNION ALL SELECT table_name, rule FROM declared_checks
    UNION ALL SELECT table_name, 'nn_' || column_name FROM declared_columns WHERE is_required
    UNION ALL SELECT table_name, 'uq_' || column_name FROM declared_columns WHERE is_unique
    UNION ALL SELECT table_name, 'len_' || column_name FROM declared_columns WHERE width IS NOT NULL
    UNION ALL SELECT table_name, 'fk_' || column_name FROM declared_columns WHERE parent_table IS NOT NULL
    UNION ALL SELECT table_name, 'type_' || column_name FROM declared_columns WHERE kind = 'time'
);

-- The outcome of every check for every row.
check_results AS (
    SELECT row_id, table_name, row_key, rule, v AS checked_values,
        CASE rule
            WHEN 'ck_role' THEN (v[1] = 'true')::INT + (v[2] = 'true')::INT + (v[3] = 'true')::INT = 1
            WHEN 'chk_status' THEN (v[1] = 'true')::INT + (v[2] = 'true')::INT + (v[3] = 'true')::INT <= 1
            WHEN 'ck_email' THEN contains(v[1], '@')
            WHEN 'ck_gender' THEN lower(rtrim(v[1], ' ')) IN ('male', 'female')
            WHEN 'ck_dob' THEN try_cast(v[1] AS TIMESTAMP) < TIMESTAMP '2025-01-01 12:00:00'
            WHEN 'chk_expiry_date' THEN try_cast(v[2] AS DATE) > try_cast(v[1] AS DATE)
            WHEN 'ck_rating' THEN try_cast(v[1] AS INT) BETWEEN 1 AND 5
            WHEN 'chk_amount' THEN try_cast(v[1] AS DECIMAL(10, 2)) > 0
            WHEN 'chk_credit_card_length' THEN v[1] IS NULL OR length(rtrim(v[1], ' ')) = 16
        END AS outcome
    FROM (
        SELECT *, [content[name] FOR name IN columns] AS v FROM numbered_rows JOIN declared_checks USING (table_name)
    )
);

-- The value that each row claims under each of its table's keys.
key_claims AS (
    SELECT row_id, table_name, 'pk' AS rule, [lower(rtrim(part, ' ')) FOR part IN row_key] AS key_values,
        list_count(row_key) = len(row_key) AS can_collide
    FROM numbered_rows
    UNION ALL
    SELECT row_id, table_name, 'uq_' || column_name, [folded], value IS NOT NULL OR NOT is_required
    FROM column_values WHERE is_unique
);

-- References that are null or that no parent row answers.
unmatched_references AS (
    FROM column_values v
    WHERE parent_table IS NOT NULL
        AND NOT EXISTS (FROM parent_rows p WHERE p.parent_table = v.parent_table AND p.id::VARCHAR = v.value)
);

-- The rules that a row breaks by itself, and all that it breaks.
own_violations(row_id, rule) AS (
    SELECT row_id, 'nn_' || column_name FROM column_values WHERE is_required AND value IS NULL
    UNION ALL SELECT row_id, 'len_' || column_name FROM column_values WHERE length(rtrim(value, ' ')) > width
    UNION ALL SELECT row_id, rule FROM check_results WHERE NOT outcome
    UNION ALL SELECT row_id, 'type_' || column_name FROM column_values
    WHERE kind = 'time' AND NOT regexp_full_match(value, ' *([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)? *')
);
all_violations AS (
    FROM own_violations
    UNION ALL SELECT row_id, 'fk_' || column_name FROM unmatched_references WHERE value IS NOT NULL
    UNION ALL SELECT row_id, rule FROM key_claims WHERE can_collide
    QUALIFY count(*) OVER (PARTITION BY table_name, rule, key_values) > 1
);
audited_rows AS (
    SELECT r.*, coalesce(violations, []) AS violations
    FROM numbered_rows r
    LEFT JOIN (SELECT row_id, list(rule ORDER BY rule) AS violations FROM all_violations GROUP BY ALL) USING (row_id)
);
audited_appointments AS (
    SELECT *, list_filter([
        CASE WHEN confirmed::INT + completed::INT + canceled::INT > 1 THEN 'chk_status' END,
        CASE WHEN doctor_id IS NOT NULL AND NOT EXISTS (FROM doctors d WHERE d.doctor_id = a.doctor_id)
            THEN 'fk_doctor_id' END,
        CASE WHEN patient_id IS NOT NULL AND NOT EXISTS (FROM patients p WHERE p.patient_id = a.patient_id)
            THEN 'fk_patient_id' END,
        CASE WHEN appointment_id IS NULL THEN 'nn_appointment_id' END,
        CASE WHEN count(appointment_id) OVER (PARTITION BY appointment_id) > 1 THEN 'pk' END,
        CASE WHEN appointment_time IS NOT NULL AND time_micros IS NULL THEN 'type_appointment_time' END
    ], lambda rule: rule IS NOT NULL) AS violations
    FROM timed_appointments a
);
