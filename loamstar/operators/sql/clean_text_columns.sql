SELECT page_id, u.once AS url, h.once AS html
FROM pages
LEFT JOIN text_forms u ON u.raw = url
LEFT JOIN text_forms h ON h.raw = html
