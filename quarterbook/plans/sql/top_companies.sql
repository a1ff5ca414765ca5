-- Top 20 companies by distinct projects (ties by tax id) with their least registry name.
-- depends: enriched_companies enriched_units project_facts project_report company_participation
SELECT CAST(row_number() OVER (ORDER BY projects DESC, cnpj) AS INTEGER) AS rank, cnpj,
       (SELECT min(empresa) FROM informacoes_empresas e WHERE e.cnpj = p.cnpj) AS empresa, projects, units
FROM company_participation p
ORDER BY projects DESC, cnpj LIMIT 20
