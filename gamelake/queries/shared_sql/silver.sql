-- Every game of $source with all silver columns.
SELECT * FROM classified__cleaned__$source
