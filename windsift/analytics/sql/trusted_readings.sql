SELECT * FROM clean_history WHERE capacity > 0 AND gen_mw <= capacity
