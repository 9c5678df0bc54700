SELECT * RENAME (scope AS month_start) FROM kpis__games_by_month_end
