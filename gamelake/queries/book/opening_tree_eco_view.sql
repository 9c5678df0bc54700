WITH RECURSIVE qualifying AS (
    SELECT * FROM opening_tree_nodes
    WHERE eco = 'B10' OR path IN (SELECT parent_path FROM opening_tree_nodes WHERE eco = 'B10')
),
shown AS (
    SELECT * FROM qualifying WHERE depth = 1
    UNION ALL
    SELECT child.* FROM qualifying AS child JOIN shown ON child.parent_path = shown.path
)
SELECT path, parent_path, depth, move,
    if(shown.eco = 'B10', shown.eco, NULL) AS eco, if(shown.eco = 'B10', shown.name, NULL) AS name
FROM shown
