SELECT id, regexp_replace(description, '<[^>\n]*>', '', 'g') AS description FROM plants
