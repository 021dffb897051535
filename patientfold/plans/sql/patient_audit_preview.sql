-- uses: patient_audit_view
SELECT * FROM patient_audit_view ORDER BY master_id LIMIT 20
