-- Project-by-company fact as of 2024-09-30: bridge x portfolio x registry x unit, with filing counts.
-- depends: enriched_companies enriched_units project_facts
SELECT _row, codigo_projeto, cnpj, unidade_embrapii, data_contrato, data_termino, valor_embrapii, valor_total,
       tipo_ict, pedidos_pi, emp_empresa, emp_municipio, emp_cod_municipio_gaia, emp_cnae_subclasse,
       emp_nome_subclasse, ict_cod_ibge, ict_nome, ict_cod_uf
FROM project_facts
