-- Bridge rows whose project code matches no portfolio code exactly.
-- depends:
SELECT _row, codigo_projeto, cnpj FROM projetos_empresas b
WHERE NOT EXISTS (SELECT 1 FROM portfolio p WHERE p.codigo_projeto = b.codigo_projeto)
