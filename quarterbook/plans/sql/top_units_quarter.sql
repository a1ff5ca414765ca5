-- The ten units with the highest quarter project value (ties by name).
-- depends: enriched_companies enriched_units project_facts project_report unit_indicators
SELECT CAST(row_number() OVER (ORDER BY ind_embrapii_06_valor_proj_trim DESC, ind_embrapii_01_nome_ict) AS INTEGER) AS rank,
       ind_embrapii_01_nome_ict AS unit, ind_embrapii_06_valor_proj_trim AS value_quarter,
       ind_embrapii_04_proj_contrat_trim AS projects_quarter
FROM unit_indicators ORDER BY ind_embrapii_06_valor_proj_trim DESC, ind_embrapii_01_nome_ict LIMIT 10
