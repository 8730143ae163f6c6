-- The ten tables that arrive stacked.
departments AS (SELECT dept_id, department_name FROM pair_rows WHERE table_name = 'departments');
department_location AS (SELECT dept_id, location_name FROM pair_rows WHERE table_name = 'department_location');
department_doctor AS (SELECT dept_id, doctor_id FROM pair_rows WHERE table_name = 'department_doctor');
patients_doctors AS (SELECT patient_id, doctor_id FROM pair_rows WHERE table_name = 'patients_doctors');
patient_phone AS (SELECT patient_id, phone_number FROM pair_rows WHERE table_name = 'patient_phone');
insurance_providers_patient AS (
    SELECT patient_id, provider_id FROM pair_rows WHERE table_name = 'insurance_providers_patient'
);
medic_doctors AS (SELECT medic_record_id, doctor_id FROM pair_rows WHERE table_name = 'medic_doctors');
prescriptions_patient AS (SELECT prescription_id, patient_id FROM pair_rows WHERE table_name = 'prescriptions_patient');
patient_payment AS (SELECT payment_id, patient_id FROM pair_rows WHERE table_name = 'patient_payment');
reviews_comment AS (SELECT review_id, comment_text FROM pair_rows WHERE table_name = 'reviews_comment');

-- Appointments with their time converted, and payments with the labels of their flags.
timed_appointments AS (
    SELECT *,
        CASE WHEN regexp_full_match(appointment_time, ' *([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)? *')
            THEN datediff('microsecond', TIME '00:00', try_cast(trim(appointment_time, ' ')[:15] AS TIME))
        END AS time_micros
    FROM appointments
);
labelled_payments AS (
    SELECT *,
        CASE WHEN cash AND insurance THEN 'multiple' WHEN cash IS NULL OR insurance IS NULL THEN 'unknown'
            WHEN cash THEN 'cash' WHEN insurance THEN 'insurance' ELSE 'none' END AS method,
        CASE WHEN pending AND failed OR pending AND completed OR failed AND completed THEN 'multiple'
            WHEN pending IS NULL OR failed IS NULL OR completed IS NULL THEN 'unknown'
            WHEN pending THEN 'pending' WHEN failed THEN 'failed' WHEN completed THEN 'completed'
            ELSE 'none' END AS status
    FROM payment_methods
);

-- Rows whose id is neither null nor repeated.
keyed_departments AS (FROM departments QUALIFY count(dept_id) OVER (PARTITION BY dept_id) = 1);
keyed_doctors AS (FROM doctors QUALIFY count(doctor_id) OVER (PARTITION BY doctor_id) = 1);
keyed_insurers AS (FROM insurance_providers QUALIFY count(provider_id) OVER (PARTITION BY provider_id) = 1);
keyed_staff AS (FROM staff QUALIFY count(staff_id) OVER (PARTITION BY staff_id) = 1);
keyed_nurses AS (FROM nurse QUALIFY count(id_nurse) OVER (PARTITION BY id_nurse) = 1);
keyed_patients AS (FROM patients QUALIFY count(patient_id) OVER (PARTITION BY patient_id) = 1);
keyed_appointments AS (FROM timed_appointments QUALIFY count(appointment_id) OVER (PARTITION BY appointment_id) = 1);
keyed_visits AS (
    SELECT *, nullif(lower(rtrim(diagnosis, ' ')), '') AS folded_diagnosis
    FROM medical_records QUALIFY count(medical_record_id) OVER (PARTITION BY medical_record_id) = 1
);
keyed_prescriptions AS (
    SELECT *, nullif(lower(rtrim(medication_name, ' ')), '') AS medication
    FROM prescriptions QUALIFY count(prescription_id) OVER (PARTITION BY prescription_id) = 1
);
keyed_payments AS (FROM labelled_payments QUALIFY count(payment_id) OVER (PARTITION BY payment_id) = 1);
keyed_payers AS (FROM patient_payment QUALIFY count(payment_id) OVER (PARTITION BY payment_id) = 1);
keyed_reviews AS (FROM reviews QUALIFY count(review_id) OVER (PARTITION BY review_id) = 1);

-- The id of every row that others can refer to, with the column that describes the row.
parent_rows(parent_table, id, description) AS (
    SELECT 'departments', dept_id, department_name FROM departments
    UNION ALL SELECT 'doctors', doctor_id, last_name FROM doctors
    UNION ALL SELECT 'insurance_providers', provider_id, provider_name FROM insurance_providers
    UNION ALL SELECT 'nurse', id_nurse, NULL FROM nurse
    UNION ALL SELECT 'patients', patient_id, last_name FROM patients
    UNION ALL SELECT 'medical_records', medical_record_id, diagnosis FROM medical_records
    UNION ALL SELECT 'prescriptions', prescription_id, medication_name FROM prescriptions
    UNION ALL SELECT 'payment_methods', payment_id, NULL FROM payment_methods
    UNION ALL SELECT 'reviews', review_id, NULL FROM reviews
);

-- Every row of the five many-to-many links.
bridge_rows(table_name, left_table, right_table, left_id, right_id) AS (
    SELECT 'department_doctor', 'departments', 'doctors', * FROM department_doctor
    UNION ALL SELECT 'patients_doctors', 'patients', 'doctors', * FROM patients_doctors
    UNION ALL SELECT 'insurance_providers_patient', 'patients', 'insurance_providers', *
    FROM insurance_providers_patient
    UNION ALL SELECT 'medic_doctors', 'medical_records', 'doctors', * FROM medic_doctors
    UNION ALL SELECT 'prescriptions_patient', 'prescriptions', 'patients', * FROM prescriptions_patient
);

-- Every row of the model as a map from column names to text.
text_rows(table_name, content) AS (
    SELECT table_name, content::MAP(VARCHAR, VARCHAR) FROM (
        SELECT 'departments' AS table_name, to_json(t) AS content FROM departments t
        UNION ALL SELECT 'doctors', to_json(t) FROM doctors t
        UNION ALL SELECT 'insurance_providers', to_json(t) FROM insurance_providers t
        UNION ALL SELECT 'payment_methods', to_json(t) FROM (SELECT * EXCLUDE (received_at) FROM payment_methods) t
        UNION ALL SELECT 'staff', to_json(t) FROM staff t
        UNION ALL SELECT 'nurse', to_json(t) FROM nurse t
        UNION ALL SELECT 'department_doctor', to_json(t) FROM department_doctor t
        UNION ALL SELECT 'department_location', to_json(t) FROM department_location t
        UNION ALL SELECT 'patients', to_json(t) FROM (SELECT * EXCLUDE (form_phones) FROM patients) t
        UNION ALL SELECT 'patients_doctors', to_json(t) FROM patients_doctors t
        UNION ALL SELECT 'patient_phone', to_json(t) FROM patient_phone t
        UNION ALL SELECT 'medical_records', to_json(t) FROM medical_records t
        UNION ALL SELECT 'insurance_providers_patient', to_json(t) FROM insurance_providers_patient t
        UNION ALL SELECT 'appointments', to_json(t) FROM (SELECT * EXCLUDE (booked_at) FROM appointments) t
        UNION ALL SELECT 'prescriptions', to_json(t) FROM prescriptions t
        UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
        UNION ALL SELECT 'patient_payment', to_json(t) FROM patient_payment t
        UNION ALL SELECT 'medic_doctors', to_json(t) FROM medic_doctors t
        UNION ALL SELECT 'prescriptions_patient', to_json(t) FROM prescriptions_patient t
        UNION ALL SELECT 'reviews_comment', to_json(t) FROM reviews_comment t
    )
);
