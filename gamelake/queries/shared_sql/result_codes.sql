SELECT 'win' AS code, 'win' AS outcome
UNION ALL SELECT unnest(['checkmated', 'timeout', 'resigned']), 'loss'
UNION ALL SELECT unnest(['agreed', 'repetition', 'stalemate', 'insufficient', '50move']), 'draw'
