-- uses: distinct_messages
SELECT extract_name, date_trunc('hour', sent_at) AS hour_start,
       count(*) AS n_messages,
       count(*) FILTER ($trimmed(ipp) IS NULL) AS n_missing_id,
       count(*) FILTER (CASE extract_name
           WHEN 'patients' THEN $unreadable(date_naissance) OR $unreadable(date_deces) OR $unreadable(date_fin_validite)
           WHEN 'identifiants_ipp' THEN $unreadable(date_modification)
           WHEN 'adresses' THEN $unreadable(date_debut) OR $unreadable(date_fin)
           WHEN 'opposition_recherche' THEN $unreadable(date_recueil) END) AS n_unreadable_date,
       count(*) FILTER (received_at - sent_at > INTERVAL 1 HOUR) AS n_late
FROM distinct_messages
GROUP BY ALL
