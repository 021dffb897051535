SELECT $trimmed(ipp) AS source_id, $answer(opposition) AS opted_out, $date(date_recueil) AS recorded_on, *
FROM opposition_recherche
