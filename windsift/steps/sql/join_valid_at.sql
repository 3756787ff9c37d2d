SELECT * FROM resolve_periods JOIN units USING (bmu_id) WHERE gmt_prd_dtm BETWEEN datetime_from AND datetime_to
