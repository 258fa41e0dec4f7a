SELECT person_id, ancestry_pred AS ancestry, sex_at_birth, dob, age_at_consent
FROM study_people
WHERE has_srwgs = 1 AND has_ehr_data = 1 AND ancestry_pred IS NOT NULL AND sex_at_birth IN ('Male', 'Female')
