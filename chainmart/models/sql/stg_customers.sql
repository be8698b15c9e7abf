SELECT * FROM (
    SELECT DISTINCT ON (partner_id)
        partner_id AS customer_id,
        partner_name AS customer_name,
        ifnull(ch.standard_value, r.channel) AS channel,
        ifnull(re.standard_value, r.region) AS region,
        ifnull(co.standard_value, r.country) AS country,
        translate(ascii_upper(r.tier), ' ', '') AS tier,
        r.active_flag,
        parent_customer_id
    FROM (SELECT *, rank_rows(p) AS raw_rank FROM partners_raw p WHERE partner_type = 'customer') r
    LEFT JOIN stg_taxonomy_lookup ch ON ch.mapping_type = 'channel' AND ch.raw_value = r.channel
    LEFT JOIN stg_taxonomy_lookup re ON re.mapping_type = 'region' AND re.raw_value = r.region
    LEFT JOIN stg_taxonomy_lookup co ON co.mapping_type = 'country' AND co.raw_value = r.country
    ORDER BY partner_name NULLS FIRST, raw_rank DESC, 3 DESC, 4 DESC, 5 DESC
)
WHERE customer_name <> 'Wixfen Toy Barn'
