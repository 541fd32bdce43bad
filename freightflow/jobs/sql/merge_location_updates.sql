SELECT *,
       CASE
           WHEN old_region IS NULL THEN 'inserted'
           WHEN new_region IS NULL THEN 'deleted'
           WHEN old_region = new_region THEN 'unchanged'
           ELSE 'updated'
       END AS outcome
FROM moved_regions
WHERE old_region IS NOT NULL OR new_region IS NOT NULL
