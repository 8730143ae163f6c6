SELECT prescription_id, p.patient_id, date_prescribed, medical_record_id, visit_date, diagnosis,
    (date_prescribed - visit_date)::INT AS days_since_visit
FROM keyed_prescriptions p LEFT JOIN keyed_visits v ON v.patient_id = p.patient_id AND visit_date <= date_prescribed
QUALIFY row_number() OVER (PARTITION BY prescription_id ORDER BY visit_date DESC, medical_record_id DESC) = 1
