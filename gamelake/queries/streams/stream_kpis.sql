SELECT * FROM gold_kpis
