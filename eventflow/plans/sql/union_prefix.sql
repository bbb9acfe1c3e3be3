-- Both line streams with every line prefixed, duplicates kept.
SELECT 'action' AS source, seq, 'p_' || value AS value FROM action_lines
UNION ALL
SELECT 'profile', seq, 'p_' || value FROM profile_lines
