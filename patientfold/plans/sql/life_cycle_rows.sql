SELECT $trimmed(ipp) AS source_id,
       $status(statut) AS status,
       CASE WHEN status = 'DEPRECIE' THEN $trimmed(ipp_principal) END AS target_id,
       $date(date_modification) AS modified_on
FROM identifiants_ipp
WHERE $trimmed(ipp) IS NOT NULL
