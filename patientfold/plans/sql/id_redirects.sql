-- uses: life_cycle_rows
SELECT DISTINCT source_id, target_id FROM life_cycle_rows WHERE target_id IS NOT NULL
