SELECT * REPLACE (trim(raw_value, ' ') AS raw_value, trim(standard_value, ' ') AS standard_value)
FROM taxonomy_lookup_raw
WHERE active_flag = 'Y'
