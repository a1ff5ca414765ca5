-- Rows breaking each input rule, per table and rule.
-- depends:
SELECT 'portfolio' AS table_name, 'data_contrato_unparsed' AS rule, count(*) AS failing FROM portfolio
  WHERE data_contrato IS NOT NULL AND (NOT regexp_full_match(data_contrato, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        OR try_strptime(data_contrato, '%d/%m/%Y') IS NULL)
UNION ALL SELECT 'portfolio', 'codigo_projeto_repeated', count(*) FROM portfolio
  WHERE codigo_projeto IN (SELECT codigo_projeto FROM portfolio GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'projetos_empresas', 'cnpj_null', count(*) FROM projetos_empresas WHERE cnpj IS NULL
UNION ALL SELECT 'projetos_empresas', 'project_unknown', count(*) FROM projetos_empresas
  WHERE codigo_projeto NOT IN (SELECT codigo_projeto FROM portfolio WHERE codigo_projeto IS NOT NULL)
UNION ALL SELECT 'projetos_empresas', 'company_unknown', count(*) FROM projetos_empresas
  WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM informacoes_empresas WHERE cnpj IS NOT NULL)
UNION ALL SELECT 'informacoes_empresas', 'cnpj_repeated', count(*) FROM informacoes_empresas
  WHERE cnpj IN (SELECT cnpj FROM informacoes_empresas GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'info_unidades_embrapii', 'unit_repeated', count(*) FROM info_unidades_embrapii
  WHERE unidade_embrapii IN (SELECT unidade_embrapii FROM info_unidades_embrapii GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'pedidos_pi', 'data_pedido_null', count(*) FROM pedidos_pi WHERE data_pedido IS NULL
UNION ALL SELECT 'pedidos_pi', 'project_unknown', count(*) FROM pedidos_pi
  WHERE codigo_projeto IS NOT NULL AND codigo_projeto NOT IN (SELECT codigo_projeto FROM portfolio WHERE codigo_projeto IS NOT NULL)
