SELECT *, max(ply_count) OVER () + 1 AS max_depth FROM entries__opening_lines
