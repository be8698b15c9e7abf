-- Names at most one edit apart share a variant with at most one code point deleted. Of equal length, they also differ
-- in at most one place.
WITH records AS (
    SELECT DISTINCT partner_type, partner_id, partner_name, translate(ascii_lower(partner_name), ' -.,', '') AS plain
    FROM partners_raw
    WHERE partner_type IS NOT NULL AND partner_id IS NOT NULL AND plain <> ''
), variants AS (
    SELECT *, unnest([plain[:cut - 1] || plain[cut + 1:] FOR cut IN range(1, length(plain) + 2)]) AS variant
    FROM records
)
SELECT DISTINCT
    partner_type, a.partner_id AS id_a, a.partner_name AS name_a, b.partner_id AS id_b, b.partner_name AS name_b,
    (a.plain <> b.plain)::INT AS distance
FROM variants a
JOIN variants b USING (partner_type, variant)
WHERE (a.partner_id, a.partner_name) < (b.partner_id, b.partner_name) AND (
    length(a.plain) <> length(b.plain)
    OR length([place FOR place IN range(1, length(a.plain) + 1) IF a.plain[place] <> b.plain[place]]) <= 1
)
