SELECT gen_id, gen_full_name, regexp_replace(gen_full_name, (SELECT padding FROM white_space), '', 'g') AS trimmed
FROM generators
