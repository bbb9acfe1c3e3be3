-- Every action line as written by the labelled text sink.
SELECT 'actions> ' || value AS line FROM action_lines
