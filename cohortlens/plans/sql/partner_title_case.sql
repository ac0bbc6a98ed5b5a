SELECT DISTINCT group_name, array_to_string(list_transform(regexp_extract_all(lower(group_name), '\p{L}+|[^\p{L}]+'), lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || x[2:] ELSE x END), '') AS title FROM group_config
