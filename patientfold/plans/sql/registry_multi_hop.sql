-- uses: redirect_chain_resolution
WITH identifiants_ipp AS (
    SELECT source_id AS ipp, 'DEPRECIE' AS statut, master_id AS ipp_principal, NULL::VARCHAR AS date_modification
    FROM redirect_chain_resolution
    WHERE master_id IN (SELECT $trimmed(ipp) FROM patients))
SELECT * FROM ($statement(patient_documents))
