-- The games of $source cleaned, as a single scope for the KPIs.
SELECT *, 'all' AS scope FROM cleaned__$source
