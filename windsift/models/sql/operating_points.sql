SELECT * FROM curve_points WHERE ws < 25 AND capacity > 0 AND gen_mw <= capacity
