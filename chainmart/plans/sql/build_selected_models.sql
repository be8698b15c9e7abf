SELECT model, if(model LIKE '%marketing%', 'selected', 'upstream') AS reason, row_count, checks_warned
FROM build_all_models
WHERE model LIKE '%marketing%' OR model = 'stg_taxonomy_lookup'
