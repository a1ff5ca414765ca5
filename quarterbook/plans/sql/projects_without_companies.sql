-- Portfolio rows whose code has no bridge row, with the raw and parsed contract date.
-- depends:
SELECT codigo_projeto, unidade_embrapii, data_contrato,
       CASE WHEN regexp_full_match(data_contrato, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(data_contrato, '%d/%m/%Y') AS DATE) END AS contract_date
FROM portfolio p
WHERE NOT EXISTS (SELECT 1 FROM projetos_empresas b WHERE b.codigo_projeto = p.codigo_projeto)
