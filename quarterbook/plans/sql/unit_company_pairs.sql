-- Per (unit, company) of the fact: distinct projects, first and last contract.
-- depends: enriched_companies enriched_units project_facts project_report
SELECT unidade_embrapii AS unit, cnpj, count(DISTINCT codigo_projeto) AS projects,
       min(data_contrato) AS first_contract, max(data_contrato) AS last_contract
FROM project_facts WHERE unidade_embrapii IS NOT NULL AND cnpj IS NOT NULL GROUP BY 1, 2
