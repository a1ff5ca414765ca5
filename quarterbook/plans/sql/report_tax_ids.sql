-- Each reported project's unit, contract date and the tax ids of its fact rows (its tax-id list).
-- depends: enriched_companies enriched_units project_facts project_report
SELECT r.embrapii_01_cod_projeto AS code, r.embrapii_02_nome_ict AS unit, r.uf AS uf,
       r.embrapii_10_dt_contrato AS dc, f.cnpj
FROM project_report r JOIN project_facts f ON f.codigo_projeto = r.embrapii_01_cod_projeto
