-- uses: patient_traits
SELECT master_id, min(master_id) OVER alike AS group_id, count(*) OVER alike AS group_size
FROM patient_traits
WINDOW alike AS (PARTITION BY family, given, birth_date)
QUALIFY group_size > 1
