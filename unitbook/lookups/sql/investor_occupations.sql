SELECT investor_id, occupation FROM investors LEFT JOIN occupations USING (occupation_id)
