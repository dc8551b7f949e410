-- Polls and message names of parking messages (keyword in title or description, any case).
SELECT DISTINCT poll_id, name FROM traffic_infos
WHERE contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'falschparker')
