SELECT m.*, g.capacity FROM metered_output m LEFT JOIN farms g ON g.gen_id = m.gen_id
