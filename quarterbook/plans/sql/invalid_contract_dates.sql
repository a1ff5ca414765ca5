-- Portfolio rows whose contract date is null or not exactly a real d/m/yyyy date.
-- depends:
SELECT codigo_projeto, unidade_embrapii, data_contrato,
       CASE WHEN data_contrato IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM portfolio
WHERE data_contrato IS NULL OR NOT regexp_full_match(data_contrato, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
   OR try_strptime(data_contrato, '%d/%m/%Y') IS NULL
