SELECT *, CAST(floor(ws * 2) AS INTEGER) AS ws_bin
FROM clean_history
WHERE ws >= 0 AND ws < 50 AND gen_mw IS NOT NULL
