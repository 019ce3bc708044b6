-- Code-to-display-name map: first 'Currency' section, no blanks or variant
-- ids, the last entry of a repeated id wins.
WITH first_section AS (
    SELECT min(section_pos) AS section_pos
    FROM currency_catalogue
    WHERE section_label = 'Currency'
), entries AS (
    SELECT c.entry_id, c.entry_text, c.entry_pos
    FROM currency_catalogue c
    JOIN first_section f ON c.section_pos = f.section_pos
    WHERE c.entry_id IS NOT NULL AND c.entry_id <> ''
      AND c.entry_text IS NOT NULL AND c.entry_text <> ''
      AND NOT starts_with(c.entry_id, 'greater-')
      AND NOT starts_with(c.entry_id, 'perfect-')
      AND NOT starts_with(c.entry_id, 'lesser-')
      AND NOT ends_with(c.entry_id, 'shard')
)
SELECT entry_id AS code, arg_max(entry_text, entry_pos) AS display_name
FROM entries
GROUP BY entry_id
