-- Non-null company industry codes absent from the classification: registry rows and distinct tax ids.
-- depends:
SELECT cnae_subclasse, count(*) AS companies, count(DISTINCT cnpj) AS distinct_cnpj
FROM informacoes_empresas e
WHERE cnae_subclasse IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cnae_ibge k WHERE k.subclasse2 = e.cnae_subclasse)
GROUP BY cnae_subclasse
